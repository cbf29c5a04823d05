"""Exact order statistics for groups that are too large to sort or hold in one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_on
from tillhouse.operators.ordered import BLOCK, KeyRangePartitioner

Position = Callable[[Column], Column]


def values_at_positions(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return each key's ``row_count`` and the values at given positions of sorted ``value_col``.

    ``positions`` maps each output column to a function from the key's row count to a zero-based
    index. Values are counted in range-partitioned blocks, and the block sizes identify the few
    blocks that contain a requested index. Only those are sorted. ``df`` is read more than once,
    so materialize it first if it is expensive to compute.
    """
    block_cols = [*key_cols, BLOCK]
    value_counts = (
        KeyRangePartitioner(df, key_cols, [value_col])
        .with_blocks(df)
        .groupBy(*block_cols, value_col)
        .count()
    )
    indices = {
        name: position_fn(F.col("row_count")) for name, position_fn in positions.items()
    }

    def contains_index(index: Column) -> Column:
        return (F.col("_before") <= index) & (index < F.col("_before") + F.col("count"))

    def count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum("count").over(window) - F.col("count")

    target_blocks = (
        value_counts.groupBy(*block_cols)
        .agg(F.sum("count").alias("count"))
        .withColumn("_before", count_preceding_rows(key_cols, BLOCK))
        .withColumn("row_count", F.sum("count").over(Window.partitionBy(*key_cols)))
        .filter(reduce(or_, map(contains_index, indices.values())))
        .drop("count")
    )
    return (
        join_on(value_counts, target_blocks, block_cols, "inner", null_safe=True)
        .withColumn(
            "_before", F.col("_before") + count_preceding_rows(block_cols, value_col)
        )
        .groupBy(*key_cols, "row_count")
        .agg(
            *[
                F.max(F.when(contains_index(index), F.col(value_col))).alias(name)
                for name, index in indices.items()
            ]
        )
    )


def exact_percentiles(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``row_count`` and linearly interpolated percentiles per key. Values must be finite."""

    def quantile_index(
        quantile: float, round_fn: Position, row_count: Column
    ) -> Column:
        return round_fn((row_count - 1) * quantile)

    def interpolate(name: str, quantile: float) -> Column:
        low = F.col(f"{name}_low")
        high = F.col(f"{name}_high")
        weight = ((F.col("row_count") - 1) * quantile) % 1
        return F.least(high, F.greatest(low, low * (1 - weight) + high * weight)).alias(
            name
        )

    positions = {
        f"{name}_{bound}": partial(quantile_index, quantile, round_fn)
        for name, quantile in quantiles.items()
        for bound, round_fn in (("low", F.floor), ("high", F.ceil))
    }
    bounds = values_at_positions(df, key_cols, value_col, positions)
    return bounds.select(
        *key_cols, "row_count", *map(interpolate, quantiles, quantiles.values())
    )
