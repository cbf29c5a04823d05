"""Jobs that process checkouts and their baskets."""
