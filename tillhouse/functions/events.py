"""App event expressions shared by the batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_amounts

CLOCK_TOLERANCE_HOURS = 2
SESSION_GAP = "30 minutes"


def normalize_event_type() -> Column:
    """Trim and lowercase the event type, leaving null and empty values unchanged."""
    return F.lower(F.trim("event_type"))


def received_date() -> Column:
    """Return the arrival date as ``received_date``. Duplicates share the original row's date."""
    return F.col("received_ts").cast("date").alias("received_date")


def is_within_clock_tolerance() -> Column:
    """Check whether the event time is within two hours of the arrival time; never null."""
    tolerance = F.expr(f"INTERVAL {CLOCK_TOLERANCE_HOURS} HOURS")
    return F.coalesce(
        F.abs(F.col("event_ts") - F.col("received_ts")) <= tolerance, F.lit(False)
    )


def has_account_and_timestamp() -> Column:
    """Check whether an event has the account ID and timestamp required for account history."""
    return F.col("account_id").isNotNull() & F.col("event_ts").isNotNull()


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize a session."""
    return [
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count("*").alias("event_count"),
        sum_amounts("amount").alias("amount_total"),
    ]
