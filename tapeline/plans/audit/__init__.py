"""Health reports for the feed, topics and tables."""
