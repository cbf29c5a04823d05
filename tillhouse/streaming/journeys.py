"""Stream-stream joins that match click and cart events to purchases in the following hour.

Both join on account and product. Events for non-skewed keys are stored in state only once. The
few designated hot keys are salted: their clicks or carts are distributed across several salt
values, and only their purchases are replicated to each salt.
"""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.skew import find_hot_keys
from tillhouse.runtime import files
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.sources.tables import read_table
from tillhouse.streaming.feed import (
    EVENT_TIME,
    EventFeed,
    from_event_time,
    deduplicate_events,
)
from tillhouse.streaming.running import replay, table_writer

# Maps each hot (account_id, sku) key to the number of salts its events are spread across.
SaltCounts = Mapping[tuple[int, str], int]

_HOUR_MICROS = 3_600_000_000
_HOUR = "INTERVAL 1 HOUR"


def compute_salt_counts(events_df: DataFrame) -> SaltCounts:
    """Return a salt count for each hot key in a stored log, proportional to its event volume."""
    hot_keys_df = find_hot_keys(
        events_df.select("account_id", "sku").dropna(), ["account_id", "sku"]
    )
    return (
        {(account_id, sku): count for account_id, sku, count in hot_keys_df.collect()}
        if hot_keys_df
        else {}
    )


def click_purchase_pairs(
    feed: EventFeed, output_dir: str, salts: SaltCounts | None = None
) -> list[DataStreamWriter]:
    """Join clicks to purchases in the next hour by account and product, and write to ``pairs``."""
    events_df = feed.timely_events()
    num_salts = _salt_count(feed.spark, output_dir, salts)
    # Hot keys are also bucketed by hour, so a purchase is compared only with nearby clicks.
    hour_bucket = F.when(
        num_salts > 1, F.floor(F.unix_micros(EVENT_TIME) / _HOUR_MICROS)
    ).otherwise(0)
    clicks_df = deduplicate_events(
        _filter_product_events(events_df, "click"), "account_id", "sku"
    ).select(
        "account_id",
        "sku",
        hour_bucket.alias("click_hour"),
        _hash_salt(num_salts),
        F.col("event_id").alias("click_id"),
        F.col(EVENT_TIME).alias("click_time"),
    )
    purchases_df = (
        deduplicate_events(
            _filter_product_events(events_df, "purchase"), "account_id", "sku", "amount"
        )
        .withColumn(
            "click_hour",
            F.explode(
                F.sequence(hour_bucket - (num_salts > 1).cast("int"), hour_bucket)
            ),
        )
        .select(
            "account_id",
            "sku",
            "click_hour",
            _explode_salts(num_salts),
            F.col("event_id").alias("purchase_id"),
            F.col(EVENT_TIME).alias("purchase_time"),
            "amount",
        )
    )
    click_time = F.col("click_time")
    purchase_time = F.col("purchase_time")
    lag_micros = (F.unix_micros(purchase_time) - F.unix_micros(click_time)).alias(
        "lag_micros"
    )
    pairs_df = (
        clicks_df.join(purchases_df, ["account_id", "sku", "click_hour", "salt"])
        .filter(
            (purchase_time >= click_time)
            & (purchase_time <= click_time + F.expr(_HOUR))
        )
        .select("click_id", "purchase_id", "account_id", "sku", "amount", lag_micros)
    )
    return [table_writer(pairs_df, output_dir, "pairs")]


def abandoned_cart_alerts(
    feed: EventFeed, output_dir: str, salts: SaltCounts | None = None
) -> list[DataStreamWriter]:
    """Write a cart to ``alerts`` once the watermark rules out an on-time purchase within an hour.

    Only the last purchase in the cart's clock hour and the first in the next hour matter, so each
    cart is joined to a single aggregate of those two hours rather than to individual purchases.
    """
    events_df = feed.timely_events()
    num_salts = _salt_count(feed.spark, output_dir, salts)
    event_ts = F.col("event_ts")
    one_hour = F.expr(_HOUR)
    sliding_window = F.window(EVENT_TIME, "2 hours", "1 hour")
    in_first_hour = event_ts < from_event_time(F.col("window.start")) + one_hour
    carts_df = (
        deduplicate_events(
            _filter_product_events(events_df, "cart"), "account_id", "sku", "event_ts"
        )
        .select(
            "account_id",
            "sku",
            "event_id",
            "event_ts",
            _hash_salt(num_salts),
            sliding_window,
        )
        .filter(in_first_hour)
    )
    purchases_df = (
        _filter_product_events(events_df, "purchase")
        .select("account_id", "sku", "event_ts", sliding_window)
        .groupBy("account_id", "sku", "window")
        .agg(
            F.max(F.when(in_first_hour, event_ts)).alias("last_of_hour"),
            F.min(F.when(~in_first_hour, event_ts)).alias("first_of_next_hour"),
        )
        .select("*", _explode_salts(num_salts))
    )
    is_purchased = (F.col("last_of_hour") >= event_ts) | (
        F.col("first_of_next_hour") <= event_ts + one_hour
    )
    alerts_df = (
        carts_df.join(purchases_df, ["account_id", "sku", "window", "salt"], "left")
        .filter(~F.coalesce(is_purchased, F.lit(False)))
        .select(
            F.col("event_id").alias("cart_id"),
            "account_id",
            "sku",
            event_ts.alias("cart_ts"),
        )
    )
    return [table_writer(alerts_df, output_dir, "alerts")]


def stream_click_purchase_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salts: SaltCounts | None = None,
) -> DataFrame:
    """Replay the event log as a stream and join purchases to clicks from the preceding hour."""
    output_dir = output_dir or new_scratch_path(spark, "click-purchases")
    events_df = read_table(spark, data_dir, "activity_log").drop("payload")
    salts = compute_salt_counts(events_df) if salts is None else salts
    replay(partial(click_purchase_pairs, salts=salts), events_df, output_dir)
    return spark.read.parquet(f"{output_dir}/pairs")


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salts: SaltCounts | None = None,
) -> DataFrame:
    """Replay the event log as a stream and return the carts with no purchase within an hour."""
    output_dir = output_dir or new_scratch_path(spark, "abandoned-carts")
    events_df = read_table(spark, data_dir, "activity_log").drop("payload")
    salts = compute_salt_counts(events_df) if salts is None else salts
    replay(partial(abandoned_cart_alerts, salts=salts), events_df, output_dir)
    return spark.read.parquet(f"{output_dir}/alerts")


def _filter_product_events(events_df: DataFrame, event_type: str) -> DataFrame:
    has_join_keys = F.col("account_id").isNotNull() & F.col("sku").isNotNull()
    return events_df.filter(has_join_keys & (F.col("kind") == event_type))


def _salt_count(
    spark: SparkSession, output_dir: str, salts: SaltCounts | None
) -> Column:
    """Return each event's salt count. State depends on these, so restarts reuse the originals."""
    path = f"{output_dir}/salts.json"
    if not files.exists(spark, path):
        files.write_text(spark, path, json.dumps(sorted((salts or {}).items())))
    cases = (
        F.when(
            (F.col("account_id") == account_id) & (F.col("sku") == sku), max(count, 1)
        )
        for (account_id, sku), count in json.loads(files.read_text(spark, path))
    )
    return F.coalesce(*cases, F.lit(1))


def _hash_salt(num_salts: Column) -> Column:
    return F.pmod(F.hash("event_id"), num_salts).alias("salt")


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
