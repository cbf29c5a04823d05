"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    lower_ascii,
    random_text,
    run_duckdb_query,
    split_on_whitespace,
    table,
    with_extra_columns,
)
from tests.support import rows_of
from tillhouse.llm import jobs, linking, signature_join
from tillhouse.llm.near_duplicates import (
    near_duplicate_groups,
    keep_group_representatives,
    similar_pairs,
)
from tillhouse.llm.shingles import PARITY_WORDS, ShingleSets
from tillhouse.operators import components


def shingles(text, width=5):
    words = split_on_whitespace(lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_groups(rows, width=5, percent=80):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if groups[a] is not groups[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], percent
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    )


def generate_near_duplicates(seed, count, sizes):
    """Generate texts by editing a few words of earlier ones, so similarities span any threshold."""
    rng = random.Random(seed)
    texts = [random_text(size, size).split() for size in sizes]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 1 + len(words) // 25)):
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            new_words = rng.choices("xy", k=rng.randint(0, 2))
            words[position : position + rng.randint(0, 2)] = new_words
        texts.append(words)
    return [" ".join(words) for words in texts]


def collect_duplicate_groups(spark, rows, **options):
    groups = near_duplicate_groups(table(spark, "documents", rows), **options)
    return rows_of(groups.drop("document"))


@pytest.mark.parametrize("percent", [30, 60, 80, 95, 100])
def test_similar_sets_meet_required_signature_overlap(percent):
    texts = generate_near_duplicates(percent, 250, [0, 3, 8, 12, 20, 36, 66, 130, 260])
    exact_sets = list(map(shingles, texts))
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    assert shingle_sets.sizes.tolist() == list(map(len, exact_sets))
    sketches = shingle_sets.sketches(percent)
    parities = shingle_sets.parities().reshape(-1, PARITY_WORDS)
    signature_sets = [
        set(sketches.signatures[sketches.sketch == n])
        for n in range(len(sketches.needed))
    ]
    for a, b in combinations(range(len(texts)), 2):
        hamming_distance = np.unpackbits(
            (parities[a] ^ parities[b]).view(np.uint8)
        ).sum()
        assert hamming_distance <= len(exact_sets[a] ^ exact_sets[b])
        assert not meets_jaccard_threshold(
            exact_sets[a], exact_sets[b], percent
        ) or any(
            len(signature_sets[m] & signature_sets[n]) >= sketches.needed[[m, n]].max()
            for m in range(*sketches.bounds[a : a + 2])
            for n in range(*sketches.bounds[b : b + 2])
        )


@pytest.mark.parametrize(("width", "percent", "growth"), [(5, 80, 32), (2, 90, 3)])
def test_matches_brute_force(spark, at_scale, monkeypatch, width, percent, growth):
    monkeypatch.setattr(components, "ONE_TASK_EDGES", 1000)
    monkeypatch.setattr(linking, "_PIVOT_GROWTH", growth)
    texts = generate_near_duplicates(width, 500, [4, 9, 20, 36, 68, 132, 260])
    rows = list(zip(random.Random(0).sample(range(-500, 500), 500), texts))
    assert collect_duplicate_groups(
        spark, rows, width=width, percent=percent
    ) == brute_force_groups(rows, width, percent)


def test_similar_pairs_returns_all_edges_and_memberships(spark):
    rows = list(enumerate(generate_near_duplicates(1, 150, [0, 9, 36, 132])))
    sets = [shingles(text) for _, text in rows]
    membership = [
        (n, sets.index(shingle_set) if shingle_set else None)
        for n, shingle_set in enumerate(sets)
    ]
    representatives = [n for n, representative in membership if n == representative]
    edges = [
        (a, b)
        for a, b in combinations(representatives, 2)
        if meets_jaccard_threshold(sets[a], sets[b], 80)
    ]
    assert list(map(rows_of, similar_pairs(table(spark, "documents", rows)))) == [
        edges,
        membership,
    ]


def test_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = rows_of(run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents"))
    assert rows_of(jobs.near_duplicates(spark, data_dir)) == brute_force_groups(rows)


def test_large_groups_and_shared_passages_avoid_all_pairs_comparison(spark):
    base_text = random_text(1, 200)
    passage = random_text(2, 80)
    rows = [(n, f"{base_text} {random_text(n, 3)}") for n in range(10, 410)]
    rows += [(n, f"{passage} {random_text(n, 12 + n % 20)}") for n in range(410, 810)]
    with mock.patch.object(linking, "_verify", wraps=linking._verify) as verify_spy:
        with mock.patch("tillhouse.runtime.scratch.ScratchTable.discard"):
            actual = collect_duplicate_groups(spark, rows)
    assert [row[2] for row in actual] == [10] * 400 + list(range(410, 810))
    assert sum(
        call.args[0].distinct().count() for call in verify_spy.call_args_list
    ) < 10 * len(rows)


def test_pairs_just_below_threshold_do_not_cause_join_explosion(spark, monkeypatch):
    words = random_text(1, 150).split()
    # The two excerpts are too short to match the longer texts, but they lower each bucket's
    # minimum set size enough that size filtering prunes nothing.
    texts = [
        words[:135],
        words[15:],
        *([*words, random_text(n, 30)] for n in range(2, 302)),
    ]
    rows = list(enumerate(map(" ".join, texts)))
    dataframe_cls = type(spark.range(0))
    original_join = dataframe_cls.join
    join_row_counts = []

    def join_and_record_count(left, right, on, how=None):
        result = original_join(left, right, on, how)
        if "signature" in left.columns and "signature" in right.columns:
            join_row_counts.append(result.count())
        return result

    monkeypatch.setattr(dataframe_cls, "join", join_and_record_count)
    assert collect_duplicate_groups(spark, rows) == brute_force_groups(rows)
    assert 0 < sum(join_row_counts) < len(rows) * len(words)


@pytest.mark.parametrize("one_in", [1, 100, 50_000])
def test_keeps_rarest_signatures_when_none_some_or_all_are_common(
    spark, monkeypatch, one_in
):
    monkeypatch.setattr(signature_join, "_COMMON_ONE_IN", one_in)
    rng = random.Random(0)
    signature_sets = [
        {round(rng.gauss(0, 25)) for _ in range(n % 40)} for n in range(120)
    ]
    rows = [
        (n, rng.randint(1, 25), n, 40, list(signature_set))
        for n, signature_set in enumerate(signature_sets)
    ]
    counts = Counter(
        signature for signature_set in signature_sets for signature in signature_set
    )
    expected = []
    for _, min_overlap, node, size, signatures in rows:
        ranked = sorted(
            (s for s in signatures if counts[s] > 1), key=lambda s: (-counts[s], s)
        )
        centrality = sum(counts[s] for s in ranked) / size
        expected += [
            (s, node, size, n, centrality)
            for n, s in enumerate(ranked, 1)
            if n >= min_overlap
        ]
    schema = "holder bigint, needed bigint, node bigint, size bigint, signatures array<bigint>"
    actual_df = signature_join.rarest_signatures(
        spark.createDataFrame(rows, schema), "signatures"
    )
    assert rows_of(actual_df) == sorted(expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    nine_words = "a b c d e f g h i"
    long_text = random_text(3, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Hi  THERE"),
        (5, "hi\nthere"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (8, nine_words),
        (9, nine_words[:-2]),
        (10, "z y " + nine_words),
        (11, long_text),
        (12, long_text + " more"),
    ]
    rows += [(None, "hi there"), (None, "no id"), (8, nine_words), (9, nine_words[:-2])]
    documents = with_extra_columns(
        table(spark, "documents", rows), "document", "node", "size"
    )
    groups = near_duplicate_groups(documents)
    assert rows_of(groups.drop("document")) == [
        (None, 1, None),
        (None, 1, 4),
        *[(doc_id, 0, doc_id) for doc_id in (1, 2, 3)],
        *[(4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7)],
        *[(8, 5, 8), (8, 5, 8), (9, 4, 8), (9, 4, 8), (10, 7, 10)],
        *[(11, 59_996, 11), (12, 59_997, 11)],
    ]
    deduped_df = keep_group_representatives(documents, groups)
    assert deduped_df.columns == documents.columns
    assert rows_of(deduped_df.select("doc_id")) == [
        (n,) for n in (None, 1, 2, 3, 4, 6, 7, 8, 10, 11)
    ]
