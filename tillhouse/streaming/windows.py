"""Windowed counts of on-time events. Each window is written once, after it is finalized."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.events import (
    SESSION_GAP,
    is_within_clock_tolerance,
    session_aggregates,
)
from tillhouse.functions.money import sum_amounts
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.sources.tables import read_table
from tillhouse.streaming.feed import (
    EVENT_TIME,
    EventFeed,
    from_event_time,
    deduplicate_events,
)
from tillhouse.streaming.ledgers import event_writer
from tillhouse.streaming.running import replay, table_writer


def hourly_counts(feed: EventFeed, output_dir: str) -> list[DataStreamWriter]:
    """Write hourly event counts and amount totals per kind to ``windows``.

    Events outside the clock tolerance are routed to ``untimely``.
    """
    counts = (
        deduplicate_events(feed.timely_events(), "kind", "amount")
        .groupBy(F.window(EVENT_TIME, "1 hour"), "kind")
        .agg(
            F.count("*").alias("event_count"),
            sum_amounts("amount").alias("amount_total"),
        )
        .select(*_window_bounds(), "kind", "event_count", "amount_total")
    )
    out_of_tolerance_events = feed.events().filter(~is_within_clock_tolerance())
    return [
        table_writer(counts, output_dir, "windows"),
        event_writer(out_of_tolerance_events, output_dir, "untimely"),
    ]


def trailing_hour_counts(feed: EventFeed, output_dir: str) -> list[DataStreamWriter]:
    """Write event and error counts per 1-hour window, sliding every 15 minutes, to ``windows``."""
    counts = (
        deduplicate_events(feed.timely_events(), "kind")
        .groupBy(F.window(EVENT_TIME, "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("kind") == "error").alias("error_count"),
        )
        .select(*_window_bounds(), "event_count", "error_count")
    )
    return [table_writer(counts, output_dir, "windows")]


def account_sessions(feed: EventFeed, output_dir: str) -> list[DataStreamWriter]:
    """Write per-account sessions, split on inactivity gaps over 30 minutes, to ``sessions``."""
    signed_in_events = feed.timely_events().filter(F.col("account_id").isNotNull())
    sessions = (
        deduplicate_events(signed_in_events, "account_id", "event_ts", "amount")
        .groupBy("account_id", F.session_window(EVENT_TIME, SESSION_GAP))
        .agg(*session_aggregates())
        .drop("session_window")
    )
    return [table_writer(sessions, output_dir, "sessions")]


def stream_tumbling_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log as a stream and count on-time events per hour and kind."""
    output_dir = output_dir or new_scratch_path(spark, "hourly-counts")
    replay(hourly_counts, read_table(spark, data_dir, "activity_log"), output_dir)
    return spark.read.parquet(f"{output_dir}/windows")


def stream_sliding_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log as a stream and count events per 1-hour window (15-minute slide)."""
    output_dir = output_dir or new_scratch_path(spark, "trailing-counts")
    events = read_table(spark, data_dir, "activity_log").drop("payload")
    replay(trailing_hour_counts, events, output_dir)
    return spark.read.parquet(f"{output_dir}/windows")


def stream_session_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log as a stream and sessionize on-time events by account."""
    output_dir = output_dir or new_scratch_path(spark, "sessions")
    events = read_table(spark, data_dir, "activity_log").drop("payload")
    replay(account_sessions, events, output_dir)
    return spark.read.parquet(f"{output_dir}/sessions")


def _window_bounds() -> list[Column]:
    window = F.col("window")
    return [
        from_event_time(window[bound]).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
