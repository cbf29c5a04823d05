"""Test operators on rows ordered within each key against row-by-row reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, rows_of
from tillhouse.operators.asof import asof_join
from tillhouse.operators.histories import apply_to_histories
from tillhouse.operators.ordered import BLOCK, KeyRangePartitioner, number_rows
from tillhouse.session import overridden

SCHEMA = "key string, time int, id int, value bigint"


def generate_skewed_rows(count, seed=1):
    """Generate rows with two hot keys (one null) and values so sparse that some blocks have none."""
    rng = random.Random(seed)
    keys = [None, None, None, "hot", "hot", "hot", "hot", *"abc"]
    values = [None] * 60 + [-4, 9]
    times = [None, *range(20), *[5] * 10]
    return [
        (rng.choice(keys), rng.choice(times), row_id, rng.choice(values))
        for row_id in range(count)
    ]


def test_scan(spark, at_both_scales):
    rows = generate_skewed_rows(600)
    expected = []
    for _, history in groupby(sort_rows(rows), lambda row: row[0]):
        history = list(history)
        values = [row[3] for row in history]
        for i, row in enumerate(history):
            previous_value = next(filter(None, reversed(values[:i])), None)
            next_value = next(filter(None, values[i + 1 :]), None)
            expected.append(
                (*row, sum(filter(None, values[: i + 1])), previous_value, next_value)
            )

    df = spark.createDataFrame(rows, SCHEMA)
    value = F.col("value")
    scanned = KeyRangePartitioner(df, ["key"], ["time", "id"]).scan(
        df,
        totals={"total": value},
        previous={"before": value},
        following={"after": value},
    )
    assert rows_of(scanned) == expected


def test_hot_key_is_split_even_when_all_timestamps_tie(spark, at_scale):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(90_000).withColumns({"key": key, "time": F.lit(0)})
    block_sizes = (
        KeyRangePartitioner(df, ["key"], ["time", "id"])
        .with_blocks(df)
        .groupBy("key", BLOCK)
        .count()
    )
    mean_partition_size = 90_000 / 8
    assert block_sizes.agg(F.max("count")).first()[0] < mean_partition_size
    assert block_sizes.filter((F.col("key") >= 0) & (F.col(BLOCK) > 0)).isEmpty()


def test_number_rows(spark, at_both_scales):
    squares = (
        spark.range(300)
        .select((F.col("id") * F.col("id")).alias("square"))
        .repartition(5)
    )
    assert rows_of(number_rows(squares, ["square"], "root")) == [
        (n * n, n) for n in range(300)
    ]
    odd_numbers = spark.range(1, 600, 2)
    offsets = number_rows(odd_numbers, ["id"], "start", width=F.col("id"))
    assert rows_of(offsets) == [(2 * n + 1, n * n) for n in range(300)]


@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join(spark, at_both_scales, inclusive):
    left = generate_skewed_rows(300)
    right = generate_skewed_rows(40, seed=2)

    def find_latest_match(key, time):
        candidates = [
            row[1:]
            for row in right
            if None not in (key, time, row[1])
            and row[0] == key
            and row[1] < time + inclusive
        ]
        return max(candidates, default=(None, None, None))

    joined = asof_join(
        spark.createDataFrame(left + left[:5], SCHEMA),
        spark.createDataFrame(
            right * 2, "key string, since int, version int, rate bigint"
        ),
        ["key"],
        left_order=("time", "id"),
        right_order=("since", "version"),
        inclusive=inclusive,
    )
    assert rows_of(joined) == sort_rows(
        (*row, *find_latest_match(*row[:2])) for row in left + left[:5]
    )


def test_apply_to_histories_passes_complete_sorted_histories(spark):
    def collect_ids(history):
        yield ([value for batch in history for value in batch["id"].to_pylist()],)

    rows = generate_skewed_rows(200)
    df = spark.createDataFrame(rows * 2, SCHEMA)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        histories = apply_to_histories(
            df, collect_ids, "ids array<int>", ["key"], ["time", "id"], drop_copies=True
        )
        assert dict(histories.collect()) == {
            key: [row[2] for row in history]
            for key, history in groupby(sort_rows(rows), lambda row: row[0])
        }


def test_apply_to_histories_allows_early_exit_and_any_number_of_output_rows(spark):
    def repeat_first_id(history):
        first_id = next(history)["id"][0].as_py()
        return [(first_id,)] * (first_id % 3)

    rows = generate_skewed_rows(200)
    first_rows = [
        next(history)[:3]
        for _, history in groupby(sort_rows(rows), lambda row: row[:2])
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result = apply_to_histories(
            df, repeat_first_id, "first int", ["key", "time"], ["id"]
        )
        assert rows_of(result) == [row for row in first_rows for _ in range(row[2] % 3)]
