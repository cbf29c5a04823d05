"""Exact support of all short subsequences, for sequences of any length over a small alphabet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import BLOCK, KeyRangePartitioner
from tillhouse.session import shuffle_partitions


def subsequence_support(
    df: DataFrame, partitioner: KeyRangePartitioner, n_symbols: int, max_length: int
) -> DataFrame:
    """Count the ``support`` of each pattern of up to ``max_length`` ``symbols``.

    Each key of ``partitioner`` defines one sequence: its rows' ordered ``symbol`` values, which are
    zero-based integers. A sequence supports a pattern if it contains the pattern's symbols in
    order, with gaps allowed. Every sequence supports the empty pattern.

    Long sequences are pruned block by block, and identical sequences are expanded only once.
    """
    block_sequence = F.sort_array(
        F.collect_list(F.struct(*partitioner.order, "symbol"))
    )["symbol"]
    merged_sequence = F.flatten(
        F.sort_array(F.collect_list(F.struct(BLOCK, "rest")))["rest"]
    )
    patterns = (
        partitioner.with_blocks(df)
        .groupBy(*partitioner.key, BLOCK)
        .agg(_prune_sequence(block_sequence, n_symbols, max_length).alias("rest"))
        .groupBy(*partitioner.key)
        .agg(_prune_sequence(merged_sequence, n_symbols, max_length).alias("rest"))
        .groupBy("rest")
        .agg(
            F.count("*").alias("support"), F.array().cast("array<int>").alias("symbols")
        )
        .repartition(shuffle_partitions(df.sparkSession), "rest")
    )
    # Using only a symbol's first occurrence generates each subsequence once. Null terminates it.
    suffix = F.slice(
        "rest", F.array_position("rest", F.col("next")).cast("int") + 1, F.size("rest")
    )
    for _ in range(max_length):
        next_symbols = F.array_append(F.array_distinct("rest"), F.lit(None))
        patterns = patterns.withColumn("next", F.explode_outer(next_symbols)).select(
            "support",
            F.array_append("symbols", F.col("next")).alias("symbols"),
            suffix.alias("rest"),
        )
    support_counts = patterns.groupBy("symbols").agg(F.sum("support").alias("support"))
    return support_counts.withColumn("symbols", F.array_compact("symbols"))


def _prune_sequence(symbols: Column, n_symbols: int, max_length: int) -> Column:
    """Drop symbols that do not end a new subsequence of up to ``max_length`` symbols.

    For each symbol, ``lengths`` tracks the length of the shortest new subsequence that appending it
    would create. The pruned length is bounded by a function of the alphabet size and
    ``max_length``. See Fleischer and Kufleitner, "Testing Simon's congruence" (2018).
    """

    def build_state(kept_symbols: Column, lengths: Column) -> Column:
        return F.struct(kept_symbols.alias("kept"), lengths.alias("lengths"))

    def update_state(acc: Column, symbol: Column) -> Column:
        length = acc["lengths"][symbol]
        lengths = F.transform(
            acc["lengths"],
            lambda x, i: F.when(i == symbol, length + 1).otherwise(
                F.least(x, length + 1)
            ),
        )
        next_state = build_state(F.array_append(acc["kept"], symbol), lengths)
        return F.when(length <= max_length, next_state).otherwise(acc)

    initial_state = build_state(
        F.array().cast("array<int>"), F.array_repeat(F.lit(1), n_symbols)
    )
    is_short = F.size(symbols) <= max_length
    return F.when(is_short, symbols).otherwise(
        F.aggregate(symbols, initial_state, update_state)["kept"]
    )
