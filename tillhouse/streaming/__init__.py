"""Structured Streaming jobs for the app event feed."""
