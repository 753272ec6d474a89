"""Jobs that publish trades to topics and consume them."""
