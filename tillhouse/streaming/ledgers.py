"""Streaming jobs that count each event exactly once, however late it or its duplicates arrive.

A watermark would drop late events, and without one the state store would grow unbounded. These
jobs deduplicate against the target table instead: a duplicate has the same arrival date as the
original, so each batch only needs to check the IDs in its own date partitions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.events import normalize_event_type, received_date
from tillhouse.functions.money import sum_amounts
from tillhouse.runtime.scratch import ScratchTable, new_scratch_path
from tillhouse.sources.dated import DatedTable
from tillhouse.sources.tables import SCHEMAS, read_table
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.feed import EventFeed
from tillhouse.streaming.running import checkpointed_writer, replay

_EVENTS_SCHEMA = f"{SCHEMAS['activity_log']}, received_date date"
_PURCHASES_SCHEMA = (
    "event_id bigint, event_ts timestamp_ntz, sku string, amount decimal(12,2), batch bigint, "
    "received_date date"
)
_TOTALS_SCHEMA = "brand string, purchase_count bigint, amount_total decimal(38,2), last_event_ts timestamp_ntz"


def event_table(
    spark: SparkSession, output_dir: str, table_name: str = "events"
) -> DatedTable:
    """Return the target table of :func:`event_writer`."""
    return DatedTable(
        spark, f"{output_dir}/{table_name}", _EVENTS_SCHEMA, "received_date"
    )


def event_writer(
    events_df: DataFrame, output_dir: str, table_name: str = "events"
) -> DataStreamWriter:
    """Return a stream writer that appends deduplicated events to :func:`event_table`."""
    table = event_table(events_df.sparkSession, output_dir, table_name)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.append_new(
            batch_df.dropDuplicates(["event_id"]), "event_id", table.dates_in(batch_df)
        )

    return checkpointed_writer(
        events_df.select("*", received_date()), output_dir, table_name
    ).foreachBatch(write_batch)


def totals_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the target table of :func:`running_brand_totals`."""
    return VersionedTable(spark, f"{output_dir}/brand_totals", _TOTALS_SCHEMA, "brand")


def unique_events(feed: EventFeed, output_dir: str) -> list[DataStreamWriter]:
    """Write deduplicated events to :func:`event_table`."""
    return [event_writer(feed.events(), output_dir)]


def running_brand_totals(
    feed: EventFeed, output_dir: str, products: DataFrame
) -> list[DataStreamWriter]:
    """Merge each batch's new purchases into the per-brand totals in :func:`totals_table`.

    Each purchase is recorded in ``purchases`` with the ID of the batch that first contained it.
    Retries are idempotent: a replayed batch reads the same purchases and is upserted only once.
    """
    purchases_table = DatedTable(
        feed.spark, f"{output_dir}/purchases", _PURCHASES_SCHEMA, "received_date"
    )
    totals = totals_table(feed.spark, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = purchases_table.dates_in(batch_df)
        deduplicated_df = batch_df.dropDuplicates(["event_id"])
        tagged_df = deduplicated_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        purchases_table.append_new(tagged_df, "event_id", dates)
        new_purchases_df = purchases_table.read(dates).filter(
            F.col("batch") == batch_id
        )
        batch_totals = ScratchTable(
            _aggregate_by_brand(new_purchases_df, products), "brand-gains"
        )
        totals.upsert(batch_id, batch_totals.rows, partial(_aggregate_totals, "brand"))
        batch_totals.discard()

    purchases_df = (
        feed.events()
        .filter(normalize_event_type() == "purchase")
        .select("event_id", "event_ts", "sku", "amount", received_date())
    )
    return [
        checkpointed_writer(purchases_df, output_dir, "brand_totals").foreachBatch(
            upsert_batch
        )
    ]


def stream_dedup_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log as a stream into a deduplicated event table."""
    output_dir = output_dir or new_scratch_path(spark, "unique-events")
    replay(unique_events, read_table(spark, data_dir, "activity_log"), output_dir)
    return event_table(spark, output_dir).read().drop("received_date")


def stream_brand_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log as a stream and return the purchase count and total amount per brand."""
    output_dir = output_dir or new_scratch_path(spark, "brand-totals")
    job = partial(
        running_brand_totals, products=read_table(spark, data_dir, "products")
    )
    replay(job, read_table(spark, data_dir, "activity_log").drop("payload"), output_dir)
    return totals_table(spark, output_dir).read()


def _aggregate_by_brand(purchases_df: DataFrame, products: DataFrame) -> DataFrame:
    metrics_df = purchases_df.select(
        "sku",
        F.lit(1).alias("purchase_count"),
        F.col("amount").alias("amount_total"),
        F.col("event_ts").alias("last_event_ts"),
    )
    return _aggregate_totals(
        "brand", _aggregate_totals("sku", metrics_df).join(products, "sku", "left")
    )


def _aggregate_totals(key: str, totals: DataFrame) -> DataFrame:
    return totals.groupBy(key).agg(
        F.sum("purchase_count").alias("purchase_count"),
        sum_amounts("amount_total").alias("amount_total"),
        F.max("last_event_ts").alias("last_event_ts"),
    )
