"""Classification of documents as clean, junk or toxic from their text alone.

The model is a logistic regression over statistics of the text's structure and repetition, and its
use of *markers*: words and stems that occur almost exclusively in examples labelled toxic.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    combine_hashes,
    make_list_array,
    look_up,
    parent_indices,
    make_struct_array,
    run_starts,
)
from tillhouse.llm.shingles import ShingleSets
from tillhouse.llm.softmax import (
    FEATURES_SCHEMA,
    Ftrl,
    SoftmaxModel,
    SparseRows,
    bounded_sample,
    log_probabilities,
)
from tillhouse.llm.words import (
    ALPHANUMERIC_TOKEN_PATTERN,
    Words,
    iter_chunk_slices,
    map_texts,
)
from tillhouse.runtime.scratch import ScratchTable

CLASSES = CLEAN, JUNK, TOXIC = range(3)

_STEM_BYTES = 4, 5, 6, 7
_MIN_MARKER_PURITY = 0.9
_N_MIN_HASHES = 3
# Each statistic is encoded as one binary feature per threshold, set if it reaches that threshold.
_RATIO_THRESHOLDS = np.array(
    [0.002, 0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, *np.arange(2, 10) / 10]
)
_COUNT_THRESHOLDS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 32, 64, 128, 512, 2048])
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!#$%&*+<=>?@[\\]^_`{|}~",
    "\n",
)
_N_STATISTIC_FEATURES = (
    1
    + (len(_CHARACTER_CLASSES) + 5) * len(_RATIO_THRESHOLDS)
    + 3 * len(_COUNT_THRESHOLDS)
)
_OPTIMISER = Ftrl(rate=1.0, l1=0.1, l2=0.1, passes=3)


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier; see :func:`fit_text_classifier`.

    Attributes:
        markers: the sorted marker hashes.
        columns: the feature index of each marker, or -1 if it only contributes to the counts.
        softmax: the fitted softmax regression.
        offsets: logit corrections from the sample's class balance to that of all labelled documents.
        clean_share: the fraction of all labelled documents that are clean.
    """

    markers: np.ndarray
    columns: np.ndarray
    softmax: SoftmaxModel
    offsets: np.ndarray
    clean_share: float

    def evidence(self) -> Column:
        """Predict the ``log_odds`` that ``text`` is clean and, if not, whether it ``is_toxic``."""
        return map_texts(self._evidence, "log_odds double, is_toxic boolean")

    def _evidence(self, texts: pa.Array) -> pa.StructArray:
        logits = (
            self.softmax.logits(_extract_features(texts, self.markers, self.columns))
            + self.offsets
        )
        clean, junk, toxic = log_probabilities(logits).T
        return make_struct_array(
            log_odds=clean - np.logaddexp(junk, toxic), is_toxic=toxic > junk
        )


def fit_text_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 36_000,
    max_markers: int = 4096,
    optimiser: Ftrl = _OPTIMISER,
) -> TextClassifier:
    """Train a classifier on ``documents`` (doc_id, text) and ``labels`` (doc_id, quality, toxic).

    A document is toxic if ``toxic`` is 1; otherwise it is junk if ``quality`` is 0 and clean if it
    is 1. Other labels, null ids and null texts are ignored. At most ``max_examples`` ids are
    sampled by hash, with an equal quota per class. Without labels, every text is predicted clean.

    Every marker contributes to a text's count and ratio of marker words. The ``max_markers`` most
    discriminative markers also get their own feature.
    """
    label = F.when(F.col("toxic") == 1, TOXIC)
    label = label.when(F.col("quality") == 0, JUNK).when(F.col("quality") == 1, CLEAN)
    labelled = ScratchTable(
        labels.join(documents.select("doc_id"), "doc_id", "semi")
        .select(label.alias("label"), F.xxhash64("doc_id").alias("draw"))
        .dropna(),
        "examples",
        **{
            f"class_{class_id}": F.count_if(F.col("label") == class_id)
            for class_id in CLASSES
        },
    )
    sample = bounded_sample(
        labelled.rows, len(CLASSES), max_examples // len(CLASSES)
    ).distinct()
    texts = labelled.replaced_by(
        documents.select(F.xxhash64("doc_id").alias("draw"), "text")
        .dropna()
        .join(F.broadcast(sample), "draw")
        .groupBy("label", "draw")
        .agg(F.max("text").alias("text"))
        .withColumn("min_hashes", map_texts(_min_hashes, "array<bigint>"))
    )
    deduplicated = texts.replaced_by(_downsample_near_duplicates(texts.rows))
    markers, columns = _find_markers(deduplicated, max_markers)
    features = map_texts(
        lambda chunk: _extract_features(chunk, markers, columns).to_arrow(),
        FEATURES_SCHEMA,
    )
    examples = deduplicated.replaced_by(
        deduplicated.rows.select("label", "draw", features.alias("features"))
    )
    softmax = optimiser.fit(examples.rows, _n_features(columns), len(CLASSES))
    examples.discard()

    # Smooth with pseudo-counts that give prior odds of 4:1 that a text is clean.
    class_counts = _class_sizes(labelled) + [8, 1, 1]
    offsets = np.log(class_counts / (_class_sizes(examples) + 1))
    clean_share = float(class_counts[CLEAN] / class_counts.sum())
    return TextClassifier(markers, columns, softmax, offsets, clean_share)


def _class_sizes(table: ScratchTable) -> np.ndarray:
    return np.array([table.measures[f"class_{class_id}"] for class_id in CLASSES])


def _downsample_near_duplicates(examples: DataFrame) -> DataFrame:
    """Downsample near-duplicates, whose rare words would otherwise all be mistaken for markers."""
    deduplicated = examples.select(
        F.struct("draw", "label", "min_hashes").alias("example")
    )
    for hash_idx in range(_N_MIN_HASHES):
        buckets = deduplicated.groupBy(
            "example.label", F.col("example.min_hashes")[hash_idx]
        )
        deduplicated = buckets.agg(F.min("example").alias("example"))
    return examples.join(
        F.broadcast(deduplicated.select("example.*")), ["draw", "label"], "semi"
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    shingles = ShingleSets.of(texts, 3)
    signatures = np.zeros((len(texts), _N_MIN_HASHES), np.uint64)
    has_words = shingles.sizes > 0
    for seed in range(_N_MIN_HASHES):
        hashes = combine_hashes(shingles.hashes, seed)
        signatures[has_words, seed] = np.minimum.reduceat(
            hashes, shingles.bounds[:-1][has_words]
        )
    return make_list_array(
        np.arange(len(texts) + 1) * _N_MIN_HASHES, signatures.ravel().view(np.int64)
    )


def _find_markers(
    examples: ScratchTable, max_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find terms significantly associated with toxic texts, correcting for multiple comparisons.

    Returns:
        The ``markers`` and ``columns`` of a :class:`TextClassifier`.
    """
    n_toxic = int(_class_sizes(examples)[TOXIC])
    if n_toxic in (0, examples.count):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    toxic_count = F.sum("toxic")
    other_count = F.sum("other")
    base_rate = n_toxic / examples.count
    purity = toxic_count / (toxic_count + other_count)
    log_likelihood_ratio = toxic_count * F.log(purity / base_rate) + F.zeroifnull(
        other_count * F.log((1 - purity) / (1 - base_rate))
    )
    terms = ScratchTable(
        examples.rows.select("label", "text")
        .mapInArrow(_count_terms, "term bigint, toxic bigint, other bigint")
        .groupBy("term")
        .agg(purity.alias("purity"), log_likelihood_ratio.alias("surprise"))
        .filter(F.col("purity") >= _MIN_MARKER_PURITY),
        "terms",
    )
    significant_terms = terms.rows.filter(F.col("surprise") > np.log(1 + terms.count))
    ranked = significant_terms.toArrow().sort_by(
        [("surprise", "descending"), ("term", "ascending")]
    )
    terms.discard()
    hashes = ranked["term"].to_numpy()
    markers = np.sort(hashes)
    top_markers = np.sort(hashes[:max_columns])
    return markers, look_up(top_markers, np.arange(len(top_markers)), markers, -1)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk document frequencies of each word and stem in toxic and non-toxic texts."""
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"]):
            words = Words.of(batch["text"][rows], ALPHANUMERIC_TOKEN_PATTERN)
            is_toxic = batch["label"][rows].to_numpy() == TOXIC
            hashes = _terms(words)
            terms, term_idx = np.unique(hashes.ravel(), return_inverse=True)
            pair_keys = np.sort(
                term_idx * len(is_toxic)
                + np.tile(parent_indices(words.counts), len(hashes))
            )
            term_idx, text_idx = np.divmod(
                pair_keys[run_starts(pair_keys)], len(is_toxic)
            )
            toxic_counts = np.bincount(
                term_idx[is_toxic[text_idx]], minlength=len(terms)
            )
            other_counts = np.bincount(term_idx, minlength=len(terms)) - toxic_counts
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "other": other_counts}
            )


def _terms(words: Words) -> np.ndarray:
    """Return a matrix of term hashes: one row for the full words and one per stem length."""
    forms = [words, *map(words.stems, _STEM_BYTES)]
    return np.stack([form.hashes() for form in forms]).view(np.int64)


def _n_features(columns: np.ndarray) -> int:
    return _N_STATISTIC_FEATURES + int(np.count_nonzero(columns >= 0))


def _extract_features(
    texts: pa.Array, markers: np.ndarray, columns: np.ndarray
) -> SparseRows:
    """Build sparse binary features: a bias term, thresholded statistics and marker indicators."""
    words = Words.of(texts, ALPHANUMERIC_TOKEN_PATTERN)
    terms = _terms(words)
    text_idx = parent_indices(words.counts)
    marker_matches = look_up(
        markers, np.arange(len(markers)), terms.ravel(), -1
    ).reshape(terms.shape)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[mask], minlength=len(texts))

    hashes = terms[0].view(np.uint64)
    n_words = np.maximum(words.counts, 1)
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[run_starts(text_idx)] = 0
    marker_counts = count_per_text(marker_matches.max(axis=0) >= 0)
    word_stats = [
        _count_repeated_hashes(hashes, text_idx, len(texts)),
        _count_repeated_hashes(
            combine_hashes(previous_hashes, hashes), text_idx, len(texts)
        ),
        count_per_text(previous_hashes == hashes),
        count_per_text(words.lengths <= 3),
        marker_counts,
    ]
    ratios = [*_character_class_ratios(texts), *(stat / n_words for stat in word_stats)]
    counts = [
        words.counts,
        np.bincount(text_idx, words.lengths, len(texts)) / n_words,
        marker_counts,
    ]

    features = np.zeros((len(texts), _n_features(columns)), bool)
    features[:, 0] = True
    features[:, 1:_N_STATISTIC_FEATURES] = np.hstack(
        [ratio[:, None] >= _RATIO_THRESHOLDS for ratio in ratios]
        + [count[:, None] >= _COUNT_THRESHOLDS for count in counts]
    )
    for marker_idx in marker_matches:
        row = text_idx[marker_idx >= 0]
        column = columns[marker_idx[marker_idx >= 0]]
        features[row[column >= 0], _N_STATISTIC_FEATURES + column[column >= 0]] = True
    indices = np.nonzero(features)[1]
    return SparseRows(
        sizes_to_bounds(features.sum(axis=1)),
        indices,
        np.ones(len(indices), np.float32),
    )


def _count_repeated_hashes(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    keys = np.sort(text_idx << 40 | (hashes >> np.uint64(24)).view(np.int64))
    return np.bincount(text_idx[1:][keys[1:] == keys[:-1]], minlength=n_texts)


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's bytes in each character class, one row per class."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    byte_arrays = (np.frombuffer(text, np.uint8) for text in encoded)
    byte_counts = np.array(
        [np.bincount(text_bytes, minlength=256) for text_bytes in byte_arrays]
    )
    class_counts = [
        byte_counts[:, list(char_class.encode())].sum(axis=1)
        for char_class in _CHARACTER_CLASSES
    ]
    return class_counts / np.maximum(byte_counts.sum(axis=1), 1)
