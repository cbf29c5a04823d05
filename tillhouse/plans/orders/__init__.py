"""Jobs over the orders, line items and customers tables."""
