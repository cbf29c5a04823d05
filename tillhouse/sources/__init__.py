"""Readers for the shop's input tables, and fault-tolerant, idempotent table writers."""
