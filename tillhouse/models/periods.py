"""Time-based split between the training and prediction periods."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.clock import moment

DEFAULT_CUTOFF = date(2024, 3, 18)


def placed_before(cutoff: date) -> Column:
    """Return a predicate for checkouts placed before midnight at the start of ``cutoff``."""
    return F.col("placed_ts") < moment(cutoff)
