"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that, once selected, downstream filters and projections reuse its value.

    During predicate pushdown, Catalyst inlines a projected expression into each filter condition.
    It never inlines a generator, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(expr))
