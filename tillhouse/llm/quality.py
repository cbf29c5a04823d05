"""Document quality scoring that combines a text classifier with a site-level prior.

The share of clean documents under a path is modelled as beta-distributed around its host's share,
and the host's share around that of the corpus. The dispersion at each level is estimated from
grouped sums of the text classifier's probabilities (empirical Bayes, by the method of moments).
A site with few documents is thus shrunk towards its parent, while a large one relies on its own
data. Each document's prior is leave-one-out, so that its own evidence is not double-counted.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.quality_evidence import TextClassifier
from tillhouse.llm.tables import document_key, select_documents
from tillhouse.llm.words import WHITESPACE_TOKEN_PATTERN
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import ScratchTable

# Bounds on the prior strength: the weight of a parent's share, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9
_MIN_PRIOR = 1e-6


def score_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    *,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row of ``documents`` (doc_id, text), with ``host`` and ``path`` as its site.

    Returns:
        For each input row: ``doc_id``; the probability that it is clean given its text alone
        (``text_score``), the rest of its site (``site_prior``) and both (``score``); ``keep``,
        true if the score is at least ``threshold``; the ``reason`` if rejected (``junk``,
        ``toxic`` or ``empty``); and its ``document`` key.

    A text that is null or has no words is ``empty``, scores 0 and does not affect its site's prior.
    A null host or path is grouped like any other value. Duplicate rows each count, ids do not
    affect scores, other columns are ignored, and empty input gives empty output.
    """
    has_words = F.coalesce(F.col("text").rlike(WHITESPACE_TOKEN_PATTERN), F.lit(False))
    classified = documents.select(
        document_key().alias("document"),
        F.struct(host.alias("host"), path.alias("path")).alias("site"),
        has_words.cast("int").alias("counts"),
        classifier.evidence().alias("evidence"),
    )
    text_score = F.col("counts") * _sigmoid(F.col("evidence.log_odds"))
    evidence = ScratchTable(
        classified.withColumn("text_score", text_score), "evidence"
    ).rows

    leave_one_out_share = (F.col("site_clean") - F.col("text_score")) / (
        F.col("site_total") - F.col("counts")
    )
    prior = F.least(
        F.greatest(leave_one_out_share, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR)
    )
    training_log_odds = math.log(classifier.clean_share / (1 - classifier.clean_share))
    log_odds = (
        F.col("evidence.log_odds") - training_log_odds + F.log(prior / (1 - prior))
    )
    score = F.col("counts") * _sigmoid(log_odds)
    rejection_label = F.when(F.col("evidence.is_toxic"), "toxic").otherwise("junk")
    reason = F.when(F.col("counts") == 0, "empty").when(
        score < threshold, rejection_label
    )
    return lookup_join(evidence, _site_posteriors(evidence), ["site"]).select(
        "document.doc_id",
        "text_score",
        prior.alias("site_prior"),
        score.alias("score"),
        reason.isNull().alias("keep"),
        reason.alias("reason"),
        "document",
    )


def filter_accepted_documents(documents: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop the ``documents`` whose id and text match any row rejected by :func:`score_quality`."""
    rejected = ScratchTable(
        scores.filter(~F.col("keep")).select("document"), "rejected"
    )
    return select_documents(documents, rejected, "anti")


def _site_posteriors(evidence: DataFrame) -> DataFrame:
    """Compute each path's beta posterior, as ``site_clean`` out of ``site_total`` documents."""
    paths = ScratchTable(
        evidence.groupBy("site")
        .agg(
            F.sum("counts").cast("double").alias("n"),
            F.sum("text_score").alias("clean"),
        )
        .withColumn("host", F.struct("site.host")),
        "paths",
    )
    hosts = ScratchTable(
        paths.rows.groupBy("host").agg(*_pooled_aggregates()),
        "hosts",
        strength=_prior_strength(),
    )
    corpus = hosts.rows.agg(*_pooled_aggregates())
    host_strength, corpus_share = corpus.agg(
        _prior_strength(), (F.sum("clean") + 1) / (F.sum("n") + 2)
    ).first()
    path_strength = hosts.measures["strength"]

    host_totals = hosts.rows.select("host", "n", "clean").toDF(
        "host", "host_n", "host_clean"
    )
    host_share = (
        F.col("host_clean") - F.col("clean") + host_strength * F.lit(corpus_share)
    ) / (F.col("host_n") - F.col("n") + host_strength)
    posteriors = paths.replaced_by(
        lookup_join(paths.rows, host_totals, ["host"]).select(
            "site",
            (F.col("clean") + path_strength * host_share).alias("site_clean"),
            (F.col("n") + path_strength).alias("site_total"),
        )
    )
    hosts.discard()
    return posteriors.rows


def _pooled_aggregates() -> list[Column]:
    """Return aggregates for a parent's totals and the overdispersion of its children's shares.

    With intraclass correlation ``r`` within each child, the expected ``excess`` is ``r * scale``.
    """
    n, clean = F.sum("n"), F.sum("clean")
    share = F.try_divide(clean, n)
    variance = share * (1 - share)
    between_sum_squares = F.sum(F.try_divide(F.col("clean") ** 2, "n")) - clean * share
    degrees_of_freedom = F.count_if(F.col("n") > 0) - 1
    excess = between_sum_squares - degrees_of_freedom * variance
    scale = variance * (
        n - F.try_divide(F.sum(F.col("n") ** 2), n) - degrees_of_freedom
    )
    return [
        n.alias("n"),
        clean.alias("clean"),
        excess.alias("excess"),
        scale.alias("scale"),
    ]


def _prior_strength() -> Column:
    """Estimate the weight, in documents, of a parent's share in its children's posteriors."""
    estimate = F.when(
        F.sum("excess") > 1e-9, F.try_divide(F.sum("scale"), F.sum("excess")) - 1
    )
    return F.greatest(F.least(estimate, F.lit(_MAX_STRENGTH)), F.lit(_MIN_STRENGTH))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
