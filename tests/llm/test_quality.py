"""Tests for the quality classifier's held-out accuracy and for shrinkage of site priors."""

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_text, table, with_extra_columns
from tests.support import rows_of
from tillhouse.llm.jobs import score_standard_quality
from tillhouse.llm.quality import filter_accepted_documents, score_quality
from tillhouse.llm.quality_evidence import fit_text_classifier
from tillhouse.llm.tables import read_table


def judge_with_stub_classifier(spark, rows):
    """Score (doc_id, log odds, path, host) rows and return the verdicts keyed by doc_id.

    The stub classifier reads each document's log odds directly from its text.
    """
    stub_evidence = F.expr("named_struct('log_odds', double(text), 'is_toxic', false)")
    classifier = SimpleNamespace(evidence=lambda: stub_evidence, clean_share=0.5)
    documents = table(
        spark, "documents", [(n, str(log_odds), *site) for n, log_odds, *site in rows]
    )
    verdicts = score_quality(
        documents, classifier, host=F.col("source"), path=F.col("lang")
    )
    return {row.doc_id: row for row in verdicts.collect()}


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    verdicts = score_standard_quality(documents, labels.filter("doc_id % 4 <> 0"))
    held_out = verdicts.join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    assert (
        np.mean([row.keep for row in held_out if row.quality and not row.toxic]) >= 0.99
    )
    assert np.mean([row.keep for row in held_out if not row.quality]) <= 0.03
    assert np.mean([row.keep for row in held_out if row.toxic]) <= 0.05


def test_site_priors_decide_borderline_documents_and_shrink_for_sparse_sites(
    spark, at_scale
):
    rng = random.Random(1)
    clean_rates = {
        ("good", "news"): 0.97,
        ("good", "blog"): 0.85,
        ("good", "forum"): 0.3,
    }
    clean_rates |= {(f"fine{n}", path): 0.9 for n in range(8) for path in "ab"}
    clean_rates |= {(f"spam{n}", path): 0.05 for n in range(4) for path in "ab"}
    rows = [
        (None, 9 if rng.random() < clean_rate else -9, path, host)
        for (host, path), clean_rate in clean_rates.items()
        for _ in range(100)
    ]
    rows += [(1, 0, "news", "good"), (2, 0, "forum", "good"), (3, 0, "new", "spam0")]
    rows += [(4, 0, "new", "fine0"), (5, -9, None, None), (6, 9, "a", "spam0")]
    verdicts = judge_with_stub_classifier(spark, rows)
    assert [verdicts[n].keep for n in range(1, 7)] == [
        True,
        False,
        False,
        True,
        False,
        True,
    ]
    assert verdicts[2].site_prior == pytest.approx(0.35, abs=0.12)
    corpus_clean_rate = np.mean([log_odds > 0 for _, log_odds, *_ in rows])
    assert verdicts[5].site_prior == pytest.approx(corpus_clean_rate, abs=0.01)


def test_identically_distributed_sites_shrink_to_common_prior(spark):
    rng = random.Random(2)
    rows = [
        (n, 9 if rng.random() < 0.7 else -9, str(n % 3), str(n % 100))
        for n in range(3000)
    ]
    priors = [
        row.site_prior for row in judge_with_stub_classifier(spark, rows).values()
    ]
    assert 0.64 < min(priors) <= max(priors) < 0.76


def test_handles_edge_case_rows(spark):
    # The junk text and toxic term are synthetic.
    transforms = [
        lambda text: text,
        lambda text: text.upper().replace(" ", "!! "),
        "{} grobnik".format,
    ]
    rows = [(n, transforms[n % 3](random_text(n, 30 + n % 40))) for n in range(240)]
    labels = [(n, int(n % 3 != 1), int(n % 3 == 2)) for n in range(210)]
    labels += [(None, 0, 0), (0, 1, 0), (210, None, None), (999, 0, 1), (240, 1, 0)]
    rows += [
        (240, None),
        (241, " "),
        (None, random_text(0, 50)),
        (243, random_text(1, 50_000)),
        rows[0],
    ]
    documents = with_extra_columns(
        table(spark, "documents", rows), "site", "label", "document"
    )
    verdicts = score_standard_quality(documents, table(spark, "labels", labels))
    reasons = dict(rows_of(verdicts.select("doc_id", "reason")))
    assert [reasons[n] for n in range(210, 240)] == [None, "junk", "toxic"] * 10
    assert [reasons[n] for n in (240, 241, None, 243)] == ["empty", "empty", None, None]
    accepted_df = filter_accepted_documents(documents, verdicts)
    assert accepted_df.columns == documents.columns and accepted_df.count() == 83


def test_markers_without_feature_column_still_count_as_toxic_evidence(spark):
    # The toxic terms are synthetic. The most frequent one and its stems fill all five feature columns.
    toxic_terms = ["grobnikal", "grobnikal", "zarfuxion", "plimwocky", "vexdrubble"]
    rows = [
        (n, f"{random_text(n, 30 + n % 41)} {toxic_terms[n % 5] * (n % 2)}")
        for n in range(440)
    ]
    documents = table(spark, "documents", rows)
    labels = table(spark, "labels", [(n, 1, n % 2) for n in range(400)])
    classifier = fit_text_classifier(documents, labels, max_markers=5)
    held_out = (
        documents.filter("doc_id >= 400")
        .select("doc_id", classifier.evidence())
        .collect()
    )
    toxic_ids = {
        n for n, evidence in held_out if evidence.log_odds < 0 and evidence.is_toxic
    }
    assert toxic_ids == set(range(401, 440, 2))
    assert (
        len(classifier.markers) == 20 and np.count_nonzero(classifier.columns >= 0) == 5
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    documents = table(spark, "documents", [(1, "anything"), (2, "AT ALL!!")])
    verdicts = score_standard_quality(documents, table(spark, "labels", []))
    assert [row.keep for row in verdicts.collect()] == [True, True]
