"""Market analytics computed from archived trades and quotes."""
