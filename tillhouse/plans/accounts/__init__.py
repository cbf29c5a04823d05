"""Jobs that process the account change feed."""
