"""Backfill helpers that split a stored feed into batches in arrival order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import epoch_micros
from tillhouse.runtime import files
from tillhouse.sources.layout import check_replaceable
from tillhouse.sources.once import write_once

# More batches mean less rework after a failure, but each needs a key lookup in the target table.
DEFAULT_BATCHES = 2
_BATCH_SIZE_TOLERANCE = 0.1


def write_arrival_batches(
    feed_df: DataFrame, batches_dir: str, num_batches: int
) -> dict[int, str]:
    """Write ``feed_df`` as up to ``num_batches`` similarly sized batches in ``received_ts`` order.

    Returns a mapping of batch ID to path for every batch in ``batches_dir``, ordered by ID. A
    restarted backfill reuses the batches written by the first run.
    """
    spark = feed_df.sparkSession
    write_once(
        feed_df,
        f"{batches_dir}/_source",
        lambda df: _write_batches(df, batches_dir, num_batches),
    )
    batch_ids = sorted(
        int(name.removeprefix("batch="))
        for name in files.list_names(spark, batches_dir)
    )
    return {batch_id: f"{batches_dir}/batch={batch_id}" for batch_id in batch_ids}


def backfill(
    feed_df: DataFrame,
    batches_dir: str,
    num_batches: int,
    load_batch: Callable[[int, DataFrame], None],
) -> None:
    """Call ``load_batch`` with the ID and rows of each batch from :func:`write_arrival_batches`."""
    for batch_id, path in write_arrival_batches(
        feed_df, batches_dir, num_batches
    ).items():
        load_batch(
            batch_id, feed_df.sparkSession.read.schema(feed_df.schema).parquet(path)
        )


def _write_batches(feed_df: DataFrame, batches_dir: str, num_batches: int) -> None:
    check_replaceable(feed_df.sparkSession, batches_dir, "batch")
    arrivals_df = feed_df.withColumn("_arrival", epoch_micros(F.col("received_ts")))
    probabilities = [index / num_batches for index in range(1, num_batches)]
    upper_bounds = arrivals_df.approxQuantile(
        "_arrival", probabilities, _BATCH_SIZE_TOLERANCE / num_batches
    )
    batched_df = arrivals_df.withColumn(
        "batch", _batch_number(upper_bounds, 0, len(upper_bounds))
    )
    writer = batched_df.drop("_arrival").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(batches_dir, mode="overwrite", partitionBy="batch")


def _batch_number(upper_bounds: list[float], low: int, high: int) -> Column:
    """Build a binary search for the first batch whose upper bound is at least ``_arrival``."""
    if low == high:
        return F.lit(low)
    mid = (low + high) // 2
    lower_half = F.when(
        F.col("_arrival") <= upper_bounds[mid], _batch_number(upper_bounds, low, mid)
    )
    return lower_half.otherwise(_batch_number(upper_bounds, mid + 1, high))
