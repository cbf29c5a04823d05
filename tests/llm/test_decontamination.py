"""Compare benchmark contamination detection with a brute-force sliding-window search."""

import random
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import lower_ascii, random_text, table, with_extra_columns
from tests.support import rows_of
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.multi_search import PatternSet
from tillhouse.llm.words import Words


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        length = min(window, len(item))
        ngrams = {
            tuple(item[n : n + length]) for n in range(len(item) - length + 1) if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(str(item_id))
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    ("window", "max_shard_bytes"), [(13, 1 << 20), (13, 500), (6, 1 << 20)]
)
def test_matches_brute_force(spark, window, max_shard_bytes):
    rng = random.Random(window)

    def generate_text(n_words):
        words = rng.choices(["a", "B", "é9", "rare"], [40, 40, 20, 0.1], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [
        (n, generate_text(rng.choice([5, 7, 9, 12, 13, 14, 30]))) for n in range(5, 35)
    ]
    items += [
        (100, "rare"),
        (101, "rare a"),
        (102, items[0][1]),
        (103, "..."),
        (104, None),
    ]
    leaked_passages = [rng.choice(items[:30])[1] * (n % 2) for n in range(80)]
    texts = [generate_text(rng.randrange(300)) + passage for passage in leaked_passages]
    result_df = find_contamination(
        table(spark, "documents", enumerate(texts)),
        table(spark, "benchmark", items),
        window=window,
        max_shard_bytes=max_shard_bytes,
    )
    assert rows_of(
        result_df.select("doc_id", "n_words", "hit_words", "item_ids", "contaminated")
    ) == [
        (n, *brute_force_contamination(text, items, window))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("max_shard_bytes", [100, 1 << 20])
def test_edge_case_rows_and_threshold_boundary(spark, max_shard_bytes):
    item = random_text(1, 13)
    head = item[: item.index(" ")]
    tail = item[item.index(" ") :]
    rows = [(1, None), (2, ""), (3, head), (4, tail), (None, item), (None, item)]
    rows += [(n, f"{random_text(2, n)} {item}") for n in (247, 248, 100_000)]
    documents_df = table(spark, "documents", rows).orderBy("doc_id").coalesce(1)
    documents_df = with_extra_columns(documents_df, "n_hit", "hit_words", "document")
    benchmark_df = table(spark, "benchmark", [(7, item), (7, item), (None, item)])
    result_df = find_contamination(
        documents_df, benchmark_df, max_shard_bytes=max_shard_bytes
    )
    assert rows_of(result_df.select("doc_id", "n_hit", "item_ids", "contaminated")) == [
        *[(None, 13, ["", "7"], True)] * 2,
        *[(n, 0, [], False) for n in (1, 2, 3, 4)],
        *[(n, 13, ["", "7"], n == 247) for n in (247, 248, 100_000)],
    ]
    assert (
        not find_contamination(documents_df, benchmark_df.limit(0))
        .filter("n_hit > 0")
        .count()
    )


def test_search_skips_hashing_most_words():
    patterns = PatternSet(
        Words.of(pa.array([random_text(1, 500)])), np.arange(488), np.full(488, 13)
    )
    with mock.patch.object(
        Words, "hashes", autospec=True, side_effect=Words.hashes
    ) as hashes_spy:
        patterns.stops(Words.of(pa.array([random_text(2, 20_000)])))
    assert (
        len({word for call in hashes_spy.call_args_list for word in call.args[1]})
        < 20_000 / 2
    )
