"""Jobs that train models on historical checkouts."""
