"""Jobs that process the app event log."""
