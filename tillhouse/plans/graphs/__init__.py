"""Graph jobs over accounts, categories and products."""
