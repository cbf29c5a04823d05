"""Batch, incremental and streaming e-commerce analytics on Spark."""

__version__ = "0.1.0"
