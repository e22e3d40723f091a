"""Spark jobs that cluster web shop invoice lines from a workbook and load them into serving tables."""

__version__ = "0.1.0"
