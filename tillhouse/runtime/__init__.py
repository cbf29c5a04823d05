"""Cluster utilities for operators and tables: file access, scratch storage and size estimates."""
