"""Structured Streaming jobs. Each runs indefinitely, or with ``interval=CATCH_UP`` until all available data is read."""
