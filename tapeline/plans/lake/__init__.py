"""Jobs that build and maintain the data lake tables. All are safe to interrupt and rerun."""
