"""Compare the language models with reference implementations based on exact in-memory counts."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    lower_ascii,
    random_text,
    run_duckdb_query,
    split_on_whitespace,
    table,
    with_extra_columns,
)
from tests.support import sort_rows, rows_of
from tillhouse.llm import jobs
from tillhouse.llm.bloom import LogCountScale, BloomFilterLayout
from tillhouse.llm.language_model import BloomLanguageModel
from tillhouse.llm.ngrams import NgramCounts, unigram_scores

END_TOKEN = None


def tokens(text):
    return [*split_on_whitespace(lower_ascii(text)), END_TOKEN]


def generate_markov_text(seed, n_words):
    """Generate synthetic text in which each word strongly predicts the next."""
    rng, word_ids = random.Random(seed), [0]
    while len(word_ids) < n_words:
        word_ids.append((7 * word_ids[-1] + int(rng.paretovariate(1))) % 300)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def reference_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for token_counts in ([counts[token] for token in tokens(text)] for text in texts):
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield len(token_counts), np.count_nonzero(token_counts), pytest.approx(
            score, rel=1e-11
        )


def reference_discounted_scores(training_texts, texts, order):
    def iter_ngrams(text):
        padded = [END_TOKEN, *tokens(text)]
        for end in range(1, len(padded)):
            yield [
                tuple(padded[end - n : end]) for n in range(min(order, end + 1))
            ], padded[end]

    counts_by_context = defaultdict(Counter)
    for contexts, token in (
        ngram for text in training_texts for ngram in iter_ngrams(text)
    ):
        for context in contexts:
            counts_by_context[context][token] += 1

    def compute_probability(contexts, token):
        unigram_counts = counts_by_context[()]
        prob = (unigram_counts[token] + 0.1) / (
            unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
        )
        for next_counts in filter(None, map(counts_by_context.get, contexts[1:])):
            prob = (
                max(next_counts[token] - 1, 0) + len(next_counts) * prob
            ) / next_counts.total()
        return prob

    return [
        sum(math.log10(compute_probability(*ngram)) for ngram in iter_ngrams(text))
        for text in texts
    ]


TRAINING_TEXTS = [generate_markov_text(n, 200) for n in range(60)] + [
    None,
    "",
    "W0 É é",
    "w0 w1",
] * 2
TEXTS = [generate_markov_text(-n, 300) for n in range(100, 110)] + [
    None,
    "",
    "É unseen",
    random_text(1, 30_000),
]


@pytest.fixture(scope="module")
def counts(spark):
    return NgramCounts(
        table(spark, "documents", [(None, text) for text in TRAINING_TEXTS]), 3
    )


def test_bloom_filter_errors_are_one_sided_and_rare():
    rng = np.random.default_rng(1)
    scale = LogCountScale(1.5).steps()
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = np.append(rng.zipf(1.6, 20_000), np.zeros(20_000, int))
    levels = np.searchsorted(scale, counts)
    layout = BloomFilterLayout(scale, n_shards=1, n_starts=levels.sum() // 4)
    estimated_counts = layout.read(layout.fill(keys, counts), keys)
    assert (estimated_counts >= counts).all()
    assert (estimated_counts == scale[levels]).mean() > 0.99


@pytest.mark.parametrize("head_size", [0, 100, 10_000])
def test_unigram_scores_are_exact_for_any_broadcast_size(
    spark, at_scale, counts, head_size
):
    documents_df = table(spark, "documents", enumerate(TEXTS))
    scores_df = unigram_scores(documents_df, counts, head_size=head_size)
    actual = rows_of(
        scores_df.select("document.doc_id", "n_tokens", "n_known", "base_score")
    )
    assert [row[1:] for row in actual] == list(
        reference_unigram_scores(TRAINING_TEXTS, TEXTS)
    )


def test_fine_quantization_approximates_exact_model(spark, counts):
    documents_df = table(spark, "documents", enumerate(TEXTS))
    scores_df = BloomLanguageModel(counts, base=1.01).score(documents_df)
    scores = [score for _, score in rows_of(scores_df.drop("document"))]
    assert scores == pytest.approx(
        reference_discounted_scores(TRAINING_TEXTS, TEXTS, 3), rel=0.005
    )


def test_scores_match_with_and_without_filter_broadcast(spark, counts):
    model = BloomLanguageModel(counts, shard_bytes=512)
    assert model.filter.layout.n_shards > 20
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[1])]
    documents_df = with_extra_columns(
        table(spark, "documents", rows), "asker", "score", "document"
    )
    broadcast_scores = rows_of(model.score(documents_df).drop("document"))
    assert [row[:1] for row in broadcast_scores] == sort_rows(row[:1] for row in rows)
    assert (
        rows_of(model.score(documents_df, max_broadcast_bytes=0).drop("document"))
        == broadcast_scores
    )


def test_model_outperforms_unigram_baseline_on_held_out_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    texts = dict(
        rows_of(run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents"))
    )
    training_texts = {
        n: text for n, text in texts.items() if zlib.crc32(b"%d" % n) % 10
    }
    actual = sorted(jobs.language_model_scores(spark, data_dir).collect())
    assert [(row.doc_id, row.held_out) for row in actual] == [
        (n, n not in training_texts) for n in texts
    ]
    assert {row.train_tokens for row in actual} == {
        sum(map(len, map(tokens, training_texts.values())))
    }
    expected = list(reference_unigram_scores(training_texts.values(), texts.values()))
    assert [(row.n_tokens, row.n_known, row.base_score) for row in actual] == expected
    assert (
        np.mean([row.base_score < row.score < 0 for row in actual if row.held_out])
        > 0.85
    )


def test_empty_training_set_gives_zero_log_probability(spark):
    empty_counts = NgramCounts(table(spark, "documents", []), 2)
    rows = [(1, "a b"), (2, None)]
    scores_df = BloomLanguageModel(empty_counts).score(table(spark, "documents", rows))
    assert rows_of(scores_df.drop("document")) == [(1, 0), (2, 0)]
