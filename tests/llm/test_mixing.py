"""Tests for mix targets against iterative budget reallocation, and for sampling properties."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    random_text,
    split_on_whitespace,
    table,
    with_extra_columns,
)
from tests.support import rows_of
from tillhouse.llm.mixing import apply_mix, plan_mix
from tillhouse.llm.prefix_sums import RANGE_COLUMN, with_exclusive_prefix_sums
from tillhouse.session import overridden

SOURCES = ["big"] * 20 + ["B", "a", "é", "\uffff", "😀", None, "b", "b", "b"]
ROWS = [
    (n, random_text(n, 1 + n % 37), None, SOURCES[n % len(SOURCES)]) for n in range(900)
]
ROWS += [
    (900, None, None, "a"),
    (901, " \n", None, "empty"),
    (None, "no id", None, None),
]
ROWS += [ROWS[0], (902, random_text(0, 5000), None, "b")]


def reference_mix_targets(sizes, weights, budget, max_epochs):
    targets, word_budget = {}, budget * sum(sizes.values())
    while remaining := [source for source in sizes if source not in targets]:
        per_weight = (word_budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = [
            s for s in remaining if per_weight * weights[s] > max_epochs * sizes[s]
        ]
        targets |= {
            s: min(max_epochs * sizes[s], per_weight * weights[s])
            for s in capped or remaining
        }
    return targets


@pytest.mark.parametrize("budget", [0.3, 1.5, 3.0])
def test_sampled_size_is_close_to_target_for_each_source(spark, budget):
    documents = with_extra_columns(
        table(spark, "documents", ROWS), "size", "draw", "document"
    )
    plan = plan_mix(documents, (5, 2, 1), budget=budget).collect()
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_mix_targets(
        sizes, dict(zip(sorted_sources, (5, 2, 1) * 9)), budget, 2
    )

    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_on_whitespace(row[1]))) for row in ROWS
    )
    for source, target in targets.items():
        rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        epochs = target // max(sizes[source], 1)
        assert {row.copies for row in rows if row.size} <= {epochs, min(epochs + 1, 2)}


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    documents = table(
        spark, "documents", [(n, "word", None, "web") for n in range(4000)]
    )
    quality = F.lit([4.0, 1.0, 0.0, float("nan")])[F.col("doc_id") % 4]

    def sample_doc_ids(seed):
        plan = plan_mix(documents, {"web": 1}, budget=0.1, quality=quality, seed=seed)
        return rows_of(plan.filter("copies > 0").select("doc_id"))

    baseline = sample_doc_ids(seed=0)
    counts_by_quality = Counter(doc_id % 4 for (doc_id,) in baseline)
    assert len(baseline) == counts_by_quality[0] + counts_by_quality[1] == 400
    assert 2.7 < counts_by_quality[0] / counts_by_quality[1] < 4.5
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sample_doc_ids(seed=0) == baseline != sample_doc_ids(seed=1)


def test_mix_upsamples_documents_and_excludes_unlisted_sources(spark, at_both_scales):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "c"),
        (3, "d", None, "other"),
    ]
    documents = with_extra_columns(
        table(spark, "documents", rows), "key", "row", "copy"
    )
    mix = apply_mix(documents, plan_mix(documents, {"x": 1, None: 1}, budget=2.0))
    assert mix.columns == documents.columns
    assert rows_of(mix.select("doc_id", "copy", "row")) == [
        (doc_id, copy, "row")
        for doc_id, copies in ((None, 2), (1, 4))
        for copy in range(copies)
    ]


def test_prefix_sums_split_skewed_key_across_tasks(spark):
    skewed_df = spark.range(3000).select(
        "id", F.when(F.col("id") < 2900, "hot").alias("key")
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        prefix_sums = with_exclusive_prefix_sums(
            skewed_df, ["key"], ["id"], {"before": F.lit(1)}
        ).collect()
    assert all(row.before == row.id % 2900 for row in prefix_sums)
    assert max(Counter(row[RANGE_COLUMN] for row in prefix_sums).values()) < 600
