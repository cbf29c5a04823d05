"""Test ranks, percentiles, pair counts, rolling counts and sketches against brute-force results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import rows_of
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.quantiles import exact_percentiles
from tillhouse.operators.ranking import top_rows_per_key
from tillhouse.operators.series import rolling_distinct
from tillhouse.operators.sketches import heavy_hitters


@pytest.mark.parametrize("k", [2, 1500])
def test_top_rows_per_key(spark, k):
    df = spark.range(6000, numPartitions=3).withColumn("key", F.col("id") % 2)
    top_k = top_rows_per_key(df, ["key"], [F.asc("id")], k, "rank")
    assert rows_of(top_k) == [(n, n % 2, n // 2 + 1) for n in range(2 * k)]


def test_exact_percentiles(spark, at_both_scales):
    rng = random.Random(1)
    groups = {
        None: [rng.gauss(0, 100) for _ in range(2000)],
        "ties": [float(rng.randrange(3)) for _ in range(500)],
        "pair": [1.0, 2.0],
        "single": [0.1],
    }
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.99, "greatest": 1.0}
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key string, value double")
    percentiles = exact_percentiles(df, ["key"], "value", quantiles).collect()
    assert {key: stats for key, *stats in percentiles} == {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(quantiles.values()))], rel=1e-12
        )
        for key, values in groups.items()
    }


@pytest.mark.parametrize("min_count", [1, 3])
def test_frequent_pairs(spark, at_both_scales, min_count):
    rng = random.Random(1)
    itemsets = [
        rng.sample(range(90), size)
        for size in [80, 70, 60, 50, 9, 8, *[0, 1, 2, 5] * 10]
    ]
    item_counts = Counter(item for items in itemsets for item in items)
    pair_counts = Counter(
        pair for items in itemsets for pair in combinations(sorted(items), 2)
    )
    df = spark.createDataFrame(
        list(enumerate(itemsets)), "set_id int, items array<int>"
    )
    assert rows_of(frequent_pairs(df, min_count, tile_items=8)) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_count
    )


def test_frequent_pairs_avoids_pair_explosion_on_large_itemsets(spark):
    items = F.sequence(F.lit(1), F.when(F.col("id") < 2, 200_000).otherwise(2))
    itemsets = spark.range(3).select(F.col("id").alias("set_id"), items.alias("items"))
    assert rows_of(frequent_pairs(itemsets, 3)) == [(1, 2, 3, 3, 3)]


@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 40)), min_size=1, max_size=30)
)
def test_rolling_distinct(spark, events):
    def to_date(offset):
        return date(2024, 2, 1) + timedelta(offset)

    def count_distinct(end, window_days):
        return len(
            {member for member, offset in events if end - window_days < offset <= end}
        )

    rows = [(member, to_date(offset)) for member, offset in events]
    df = spark.createDataFrame(rows, "member int, day date")
    offsets = [offset for _, offset in events]
    assert rows_of(rolling_distinct(df, "member", "day", {"one": 1, "five": 5})) == [
        (to_date(offset), count_distinct(offset, 1), count_distinct(offset, 5))
        for offset in range(min(offsets), max(offsets) + 1)
    ]


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total, bucket = 1_000_000, F.col("id") % 10_000
    frequent_key = (
        F.when(bucket < 3000, -1).when(bucket < 3050, -2).when(bucket < 3089, -3)
    )
    columns = {"key": F.coalesce(frequent_key, "id"), "empty": F.lit(None)}
    df = spark.range(total, numPartitions=20).withColumns(columns)
    result = heavy_hitters(df, ["key", "empty"], share=0.005, error=0.0005)
    assert rows_of(result) == [
        ("key", "-1", pytest.approx(300_000, abs=0.0005 * total)),
        ("key", "-2", pytest.approx(5_000, abs=0.0005 * total)),
    ]
