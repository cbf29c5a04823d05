"""Tests for the held-out accuracy and calibration of language identification."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    random_text,
    run_duckdb_query,
    table,
    with_extra_columns,
    write_corpus,
)
from tests.support import rows_of
from tillhouse.llm import jobs
from tillhouse.llm.language import fit_language_classifier
from tillhouse.llm.softmax import Ftrl
from tillhouse.session import overridden

ALPHABETS = {"el": "αβγδεζηθ", "ja": "あいうえおかき", "xx": "abcdefgh"}


def generate_labelled_rows(count):
    languages = list(ALPHABETS) * count
    return [
        (n, random_text(n, 20, ALPHABETS[languages[n]]), languages[n])
        for n in range(count)
    ]


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    true_labels = dict(
        rows_of(run_duckdb_query(data_dir, "SELECT doc_id, lang FROM documents"))
    )
    predictions = rows_of(jobs.language_predictions(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in true_labels
    ]
    assert (
        np.mean(
            [true_labels[n] == lang for n, held_out, lang, _ in predictions if held_out]
        )
        >= 0.98
    )
    assert all(0.25 <= score <= 1 for *_, score in predictions)


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, tmp_path
):
    rows = generate_labelled_rows(120)
    baseline = rows_of(
        jobs.language_predictions(spark, write_corpus(tmp_path, documents=rows))
    )
    relabelled = [
        (n, text, "secret" if baseline[n][1] else lang)
        for n, text, lang in reversed(rows)
    ]
    data_dir = write_corpus(tmp_path, documents=relabelled)
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows_of(jobs.language_predictions(spark, data_dir)) == baseline


def test_scores_are_calibrated_to_noisy_labels_and_regularization_prunes_weights(spark):
    rng = random.Random(1)
    rows = [
        (n, text, rng.choice(list(ALPHABETS)) if rng.random() < 0.3 else lang)
        for n, text, lang in generate_labelled_rows(3000)
    ]
    training_df = table(spark, "documents", rows[:2400])
    classifier = fit_language_classifier(training_df)
    predictions = classifier.predict(table(spark, "documents", rows[2400:])).collect()
    accuracy = np.mean([row.lang == row.lang_pred for row in predictions])
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        accuracy, abs=0.06
    )
    assert classifier.temperature > 1

    pruned_classifier = fit_language_classifier(
        training_df, max_examples=600, optimiser=Ftrl(4.0, 0.5, 0.01)
    )
    assert (
        0 < len(pruned_classifier.softmax.weights) < len(classifier.softmax.weights) / 5
    )


def test_handles_edge_case_rows(spark):
    training_rows = [(None, "жил был пёс", "ru"), (1, None, "xx"), (2, "abc", None)]
    training_rows += generate_labelled_rows(30) * 2
    classifier = fit_language_classifier(table(spark, "documents", training_rows))
    texts = [
        None,
        "",
        "12 + 3 😀",
        "ΑΒΓ ΔΕΖ",
        "жил был пёс",
        "abc " * 5 + "あいうえお " * 100_000,
    ]
    documents_df = with_extra_columns(
        table(spark, "documents", enumerate(texts)), "score", "label"
    )
    predictions = sorted(classifier.predict(documents_df).collect())
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "el",
        "ru",
        "ja",
    ]
    assert [row.score > 0 for row in predictions] == [False] * 3 + [True] * 3

    untrained_classifier = fit_language_classifier(table(spark, "documents", []))
    assert (
        rows_of(untrained_classifier.predict(documents_df).select("lang_pred", "score"))
        == [("und", 0)] * 6
    )
