"""Data sources and sinks: topics, folders, table stores and databases."""
