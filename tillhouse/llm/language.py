"""Language identification by logistic regression on TF-IDF weighted character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import make_list_array, make_struct_array, run_starts
from tillhouse.llm.softmax import (
    FEATURES_SCHEMA,
    Ftrl,
    SoftmaxModel,
    SparseRows,
    bounded_sample,
    log_probabilities,
)
from tillhouse.llm.tables import with_struct_fields
from tillhouse.llm.words import iter_chunk_slices, map_texts
from tillhouse.runtime.scratch import ScratchTable

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 3
# Fibonacci hashing constant: an odd number near 2**32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_HOLDOUT_MODULUS = 8
_TEMPERATURES = np.geomspace(0.05, 20, 241)
_OPTIMISER = Ftrl(rate=4.0, l1=0.002, l2=0.01)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier; see :func:`fit_language_classifier`."""

    languages: tuple[str, ...]
    idf: np.ndarray
    softmax: SoftmaxModel
    temperature: float = 1.0

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and its probability ``score``, based on the full ``text``.

        Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if
        the model has no languages. Ties go to the first language in code point order. Rows are
        scored independently, and no other column is read.
        """
        return with_struct_fields(
            documents, map_texts(self._predict, "lang_pred string, score double")
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        logits = self.softmax.logits(_tf_idf(texts, self.idf))
        score = np.exp(log_probabilities(logits / self.temperature).max(axis=1)).clip(
            max=1
        )
        has_letter = np.array(
            [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
        )
        is_classifiable = has_letter & bool(self.languages)
        class_names = pa.array([UNDETERMINED, *self.languages])
        predictions = class_names.take((1 + logits.argmax(axis=1)) * is_classifiable)
        return make_struct_array(lang_pred=predictions, score=score * is_classifiable)


def fit_language_classifier(
    labelled_df: DataFrame, *, max_examples: int = 16_000, optimiser: Ftrl = _OPTIMISER
) -> LanguageClassifier:
    """Train on the rows of ``labelled_df`` (text, lang) with a language and at least one letter.

    Document frequencies are counted over all these rows. The weights are fitted on at most
    ``max_examples`` distinct texts, sampled by hash with an equal quota for each language. One in
    eight is held out to calibrate the probabilities with temperature scaling.

    Raises:
        ValueError: if there are more than ``MAX_LANGUAGES`` languages.
    """
    valid_df = (
        labelled_df.select("text", "lang")
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    language_rows = (
        valid_df.select("lang").distinct().orderBy("lang").head(MAX_LANGUAGES + 1)
    )
    languages = tuple(row.lang for row in language_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"cannot learn more than {MAX_LANGUAGES} languages")
    n_classes = max(len(languages), 1)
    idf = _compute_idf(valid_df)

    label = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    )
    indexed_df = valid_df.select(
        "text", label.alias("label"), F.xxhash64("text").alias("draw")
    )
    sample_df = bounded_sample(indexed_df, n_classes, max_examples // n_classes)
    features = map_texts(
        lambda texts: _tf_idf(texts, idf).to_arrow(), FEATURES_SCHEMA
    ).alias("features")
    deduplicated_df = sample_df.dropDuplicates(["label", "draw"])
    examples = ScratchTable(
        deduplicated_df.select("label", "draw", features), "examples"
    )
    # Never hold out a language's lowest-hash example, since it may be the only one.
    min_hashes = [
        row[1] for row in examples.rows.groupBy("label").min("draw").collect()
    ]
    is_held_out = (F.col("draw") % _CALIBRATION_HOLDOUT_MODULUS == 0) & ~F.col(
        "draw"
    ).isin(min_hashes)
    softmax = optimiser.fit(examples.rows.filter(~is_held_out), _N_FEATURES, n_classes)
    temperature = _fit_temperature(softmax, examples.rows.filter(is_held_out))
    examples.discard()
    return LanguageClassifier(languages, idf, softmax, temperature)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    partial_counts = texts.select("text").mapInArrow(
        _count_document_frequencies, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(_N_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count document frequencies in one partition. An extra feature holds the total row count."""
    frequencies = np.zeros(_N_FEATURES + 1, np.int64)
    for batch in batches:
        frequencies[-1] += len(batch)
        for row_slice in iter_chunk_slices(batch["text"]):
            features = _ngram_counts(batch["text"][row_slice]).indices
            frequencies += np.bincount(features, minlength=len(frequencies))
    seen_features = np.flatnonzero(frequencies)
    yield pa.record_batch(
        {"feature": seen_features, "documents": frequencies[seen_features]}
    )


def _fit_temperature(softmax: SoftmaxModel, examples: DataFrame) -> float:
    """Return the temperature that minimises log loss on ``examples``, or 1 if there are none.

    As in Platt scaling, the targets are smoothed by one example's weight. Otherwise perfect
    accuracy would drive every predicted probability to 1.
    """
    n_classes = softmax.weights.shape[1]

    def compute_logits(features: pa.Array) -> pa.Array:
        logits = softmax.logits(SparseRows.from_arrow(features))
        return make_list_array(np.arange(len(features) + 1) * n_classes, logits.ravel())

    logits_col = F.arrow_udf(compute_logits, "array<double>")("features").alias(
        "logits"
    )
    scored = examples.select("label", logits_col).toArrow()
    if not len(scored):
        return 1.0
    logits = (
        scored["logits"].combine_chunks().flatten().to_numpy().reshape(-1, n_classes)
    )
    smoothing = 1 / (len(scored) + 2)
    targets = (1 - smoothing) * np.eye(n_classes)[
        scored["label"].to_numpy()
    ] + smoothing / n_classes
    return float(
        max(
            _TEMPERATURES, key=lambda t: (targets * log_probabilities(logits / t)).sum()
        )
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequency scaling."""
    counts = _ngram_counts(texts)
    values = (1 + np.log(counts.values)) * idf[counts.indices]
    norms = np.sqrt(np.add.reduceat(values**2, counts.bounds[:-1]))
    return replace(counts, values=values / np.repeat(norms, np.diff(counts.bounds)))


def _ngram_counts(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams in each text after lowercasing and padding it with spaces."""
    pad_width = _LONGEST_NGRAM - 1
    padded = [(text or "").lower() + " " * pad_width for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join([" " * pad_width, *padded]).encode("utf-32-le"), "<u4"
    )
    key_type = np.min_scalar_type(len(texts) << _FEATURE_BITS)
    row_prefixes = np.arange(len(texts) + 1, dtype=key_type) << _FEATURE_BITS
    key_prefixes = np.repeat(row_prefixes[:-1], [len(text) for text in padded])

    keys = np.empty((_LONGEST_NGRAM, len(key_prefixes)), key_type)
    hashes = np.uint32(0)
    for lag in range(_LONGEST_NGRAM):
        hashes = (
            hashes
            ^ (hashes >> 15)
            ^ code_points[pad_width - lag :][: len(key_prefixes)]
        ) * _MULTIPLIER
        keys[lag] = key_prefixes | (hashes >> (32 - _FEATURE_BITS))
    keys = np.sort(keys, axis=None)
    starts = run_starts(keys)
    unique_keys = keys[starts]
    counts = np.diff(starts, append=len(keys)).astype(np.float32)
    features = (unique_keys & (_N_FEATURES - 1)).astype(np.intp)
    return SparseRows(np.searchsorted(unique_keys, row_prefixes), features, counts)
