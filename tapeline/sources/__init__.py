"""Data sources and sinks: tables, topics and shared storage."""
