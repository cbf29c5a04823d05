"""Jobs that process each account's or device's events in event-time order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import hour_start, micros_between
from tillhouse.functions.events import (
    SESSION_GAP,
    normalize_event_type,
    has_account_and_timestamp,
    session_aggregates,
)
from tillhouse.functions.money import MONEY_TYPE, sum_amounts
from tillhouse.operators.asof import asof_join
from tillhouse.operators.ordered import KeyRangePartitioner
from tillhouse.sources.tables import read_table


def account_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's row number, running total and time since the prior event, per account.

    Events are deduplicated, and those with a null account or timestamp are excluded.
    """
    events = _read_timeline_events(spark, data_dir)
    partitioner = KeyRangePartitioner(events, ["account_id"], ["event_ts", "event_id"])
    return partitioner.scan(
        events.distinct(),
        totals={"event_number": F.lit(1), "running_amount": F.col("amount")},
        previous={"previous_ts": F.col("event_ts")},
    ).select(
        "event_id",
        "account_id",
        "event_ts",
        "event_number",
        F.col("running_amount").cast(MONEY_TYPE),
        micros_between(F.col("previous_ts"), F.col("event_ts")).alias("gap_micros"),
    )


def purchase_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its account's latest click strictly before it, if there is one.

    Timestamp ties are broken by the highest click ID.
    """
    events = read_table(spark, data_dir, "activity_log")
    purchases = events.filter(normalize_event_type() == "purchase").select(
        F.col("event_id").alias("purchase_id"), "account_id", "amount", "event_ts"
    )
    clicks = events.filter(normalize_event_type() == "click").select(
        "account_id",
        F.col("event_id").alias("click_id"),
        F.col("event_ts").alias("click_ts"),
    )
    attributed = asof_join(
        purchases,
        clicks,
        ["account_id"],
        left_order=("event_ts", "purchase_id"),
        right_order=("click_ts", "click_id"),
        inclusive=False,
        drop_copies=True,
    )
    lag = micros_between(F.col("click_ts"), F.col("event_ts")).alias("lag_micros")
    return attributed.select("purchase_id", "account_id", "amount", "click_id", lag)


def signed_out_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each signed-out event to its device's latest account as of the event time, if any.

    ``idle_micros`` is the time since that account used the device; larger values mean lower
    confidence.
    """
    events = read_table(spark, data_dir, "activity_log")
    signed_out = events.filter(F.col("account_id").isNull())
    signed_in = events.filter(F.col("account_id").isNotNull()).withColumnsRenamed(
        {"account_id": "likely_account_id", "event_id": "use_id", "event_ts": "use_ts"}
    )
    attributed = asof_join(
        signed_out.select("event_id", "device_id", "event_ts"),
        signed_in.select("device_id", "likely_account_id", "use_id", "use_ts"),
        ["device_id"],
        left_order=("event_ts", "event_id"),
        right_order=("use_ts", "use_id"),
        inclusive=True,
        drop_copies=True,
    )
    idle_time = micros_between(F.col("use_ts"), F.col("event_ts")).alias("idle_micros")
    return attributed.select("event_id", "device_id", "likely_account_id", idle_time)


def restated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events, including those that arrived too late for streaming.

    A session ends after more than 30 minutes of inactivity. The schema matches the streaming
    output, so this result can replace it once late events have arrived.

    Events in the same 30-minute tumbling window always share a session and are pre-aggregated.
    This limits even the busiest account to one row per half hour.
    """
    half_hour = hour_start(F.col("event_ts")), F.minute("event_ts") >= 30
    account_window = Window.partitionBy("account_id").orderBy("first_ts")
    session_expiry = F.lag("last_ts").over(account_window) + F.expr(
        f"INTERVAL {SESSION_GAP}"
    )
    return (
        _read_timeline_events(spark, data_dir)
        .distinct()
        .groupBy("account_id", *half_hour)
        .agg(*session_aggregates())
        .withColumn("starts_session", F.col("first_ts") > session_expiry)
        .withColumn("session", F.count_if("starts_session").over(account_window))
        .groupBy("account_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("event_count").alias("event_count"),
            sum_amounts("amount_total").alias("amount_total"),
        )
        .drop("session")
    )


def _read_timeline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "activity_log").filter(
        has_account_and_timestamp()
    )
    return events.select("event_id", "account_id", "event_ts", "amount")
