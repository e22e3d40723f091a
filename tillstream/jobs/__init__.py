"""Batch jobs that load, publish, merge and repair tables."""
