import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, rows_of
from tillhouse.operators.joins import flag_matches, lookup_join
from tillhouse.operators.validation import flag_orphans
from tillhouse.session import overridden

FACTS = [(key, i % 4) for i, key in enumerate([None, 1, 1, 1, 2, 3] * 40 + [4, 5])]
LOOKUP = [(None, "none"), (1, "one"), (1, "uno"), (4, "four"), (9, "nine")]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join(spark, at_both_scales, how, null_safe):
    expected = []
    for key, value in FACTS:
        names = [
            name
            for lookup_key, name in LOOKUP
            if lookup_key == key and (null_safe or key is not None)
        ]
        expected += [(key, value, name) for name in names or [None] * (how == "left")]
    facts = spark.createDataFrame(FACTS, "key int, value int")
    lookup = spark.createDataFrame(LOOKUP, "key int, name string")
    joined = lookup_join(facts, lookup, ["key"], how, null_safe=null_safe)
    assert rows_of(joined) == sort_rows(expected)


def test_flag_matches_does_not_duplicate_rows(spark, at_both_scales):
    facts = spark.createDataFrame(FACTS, "key int, value int")
    lookup = spark.createDataFrame(LOOKUP, "key int, name string")
    expected = sort_rows((key, value, key in (1, 4)) for key, value in FACTS)
    assert rows_of(flag_matches(facts, lookup, ["key"], "found")) == expected


def test_flag_orphans_with_a_large_parent_table_does_not_shuffle_child_rows(spark):
    child_df = spark.createDataFrame([(1,), (-1,), (None,)], "key bigint").coalesce(1)
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        flagged = flag_orphans(child_df, {"key": spark.range(2_000_000)})
        with_partition_id = flagged.withColumn("task", F.spark_partition_id())
        assert rows_of(with_partition_id) == [
            (None, True, 0),
            (-1, True, 0),
            (1, False, 0),
        ]


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_spreads_a_hot_key_across_partitions(spark, at_scale, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    facts = spark.range(90_000).withColumn("key", key)
    lookup = spark.range(90_000).toDF("key")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with overridden(spark, settings):
        partition_sizes = (
            lookup_join(facts, lookup, ["key"]).groupBy(F.spark_partition_id()).count()
        )
        assert max(row["count"] for row in partition_sizes.collect()) < 90_000 / 10
