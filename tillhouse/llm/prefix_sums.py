"""Running totals over groups of any size, using only DataFrame functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_on
from tillhouse.runtime.scratch import ScratchTable

RANGE_COLUMN = "_range"


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in ``totals``, summing its value over preceding rows of the same key.

    Rows are range-partitioned into roughly equal partitions, identified by ``RANGE_COLUMN``, so a
    skewed key spans many tasks. They are materialized because Spark would otherwise recompute the
    range boundaries on each use. Only a key that crosses a boundary needs an offset from earlier
    partitions, so the broadcast offsets have at most one row per shuffle partition.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        RANGE_COLUMN, F.spark_partition_id()
    )
    materialized = ScratchTable(partitioned, "ranges").rows
    frame = Window.unboundedPreceding, -1
    preceding_ranges = (
        Window.partitionBy(*keys).orderBy(RANGE_COLUMN).rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, RANGE_COLUMN).orderBy(*order).rowsBetween(*frame)
    )
    offsets = (
        materialized.groupBy(*keys, RANGE_COLUMN)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .withColumns({name: F.sum(name).over(preceding_ranges) for name in totals})
        .dropna(how="all", subset=list(totals))
    )
    return join_on(
        materialized,
        F.broadcast(offsets),
        [*keys, RANGE_COLUMN],
        "left",
        null_safe=True,
    ).withColumns(
        {
            name: F.zeroifnull(name) + F.zeroifnull(F.sum(value).over(preceding_rows))
            for name, value in totals.items()
        }
    )
