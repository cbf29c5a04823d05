"""Skew detection: find hot keys that have too many rows for one task.

A *block* is the target number of rows per task for a single key: a fraction of the average
partition size. Regardless of input size, there are only a few blocks per shuffle partition, so a
table with one row per block is bounded by the session config and safe to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import min_block_rows, shuffle_partitions

SPLITS = "_splits"

_BLOCKS_PER_PARTITION = 2
_SAMPLES_PER_BLOCK = 20
_SEED = 1


@dataclass(frozen=True)
class BlockSample:
    """A sample in which ``per_block`` rows represent one block of the input."""

    rows: DataFrame
    per_block: int


def sample_blocks(df: DataFrame, total_rows: int | None = None) -> BlockSample | None:
    """Sample ``df`` to plan its partitioning, or return None if it fits in one block.

    The sample and ``total_rows`` affect only how work is distributed, never the results.
    ``total_rows`` may be approximate; if omitted, ``df`` is counted.
    """
    if total_rows is None:
        total_rows = df.count()
    block_size = _rows_per_block(df.sparkSession, total_rows)
    if total_rows <= block_size:
        return None
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_size)
    return BlockSample(
        df.sample(samples_per_block / block_size, _SEED), samples_per_block
    )


def materialize_block_table(blocks_df: DataFrame) -> DataFrame | None:
    """Materialize a per-block table so all uses and retries see the same rows; None if empty."""
    arrow_table = blocks_df.toArrow()
    if not arrow_table.num_rows:
        return None
    return blocks_df.sparkSession.createDataFrame(arrow_table, blocks_df.schema)


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame | None:
    """Return keys that exceed one block, with their block count in ``SPLITS``; None if none do."""
    return find_hot_keys_for_each(df, [key_cols])[0]


def find_hot_keys_from_counts(
    counts: DataFrame, key_cols: Sequence[str], total_rows: int
) -> DataFrame | None:
    """Like :func:`find_hot_keys`, but use ``total_rows`` and each key's ``count``, not a sample."""
    block_size = _rows_per_block(counts.sparkSession, total_rows)
    num_blocks = F.ceil(F.col("count") / block_size).cast("int").alias(SPLITS)
    return materialize_block_table(
        counts.filter(F.col("count") > block_size).select(*key_cols, num_blocks)
    )


def find_hot_keys_for_each(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[DataFrame | None]:
    """Return the :func:`find_hot_keys` result for each of ``key_sets``, sampling ``df`` once."""
    columns = list(dict.fromkeys(name for key_cols in key_sets for name in key_cols))
    sample = sample_blocks(df.select(*columns))
    if sample is None:
        return [None] * len(key_sets)
    num_blocks = F.ceil(F.count("*") / sample.per_block).cast("int").alias(SPLITS)
    block_counts = sample.rows.groupingSets(key_sets, *columns).agg(
        num_blocks, F.grouping_id().alias("_set")
    )
    all_hot_keys = materialize_block_table(block_counts.filter(F.col(SPLITS) > 1))

    def select_hot_keys(key_cols: Sequence[str]) -> DataFrame | None:
        grouping_id = sum(
            2**bit for bit, name in enumerate(reversed(columns)) if name not in key_cols
        )
        hot_keys = all_hot_keys.filter(F.col("_set") == grouping_id).select(
            *key_cols, SPLITS
        )
        return None if hot_keys.isEmpty() else hot_keys

    return [all_hot_keys and select_hot_keys(key_cols) for key_cols in key_sets]


def _rows_per_block(spark: SparkSession, total_rows: int) -> int:
    return max(
        min_block_rows(spark),
        total_rows // (_BLOCKS_PER_PARTITION * shuffle_partitions(spark)),
    )
