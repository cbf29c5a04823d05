"""Batch jobs, grouped by subject. A job takes a session and a data folder."""
