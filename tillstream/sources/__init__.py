"""Data sources and sinks: topics, sales files, folder tables and databases."""
