"""Test detection of hot keys that are too large for a single task."""

from tests.support import rows_of
from tillhouse.operators.skew import find_hot_keys_from_counts


def test_keys_are_split_only_when_their_count_exceeds_the_block_size(spark, at_scale):
    counts = spark.createDataFrame(
        [(1, 1399), (2, 101), (3, 100)], "key int, count bigint"
    )
    assert rows_of(find_hot_keys_from_counts(counts, ["key"], 1600)) == [
        (1, 14),
        (2, 2),
    ]
    assert find_hot_keys_from_counts(counts, ["key"], 160_000) is None
