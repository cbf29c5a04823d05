"""Deduplicate runs of consecutive lines across a corpus, keeping the first occurrence.

A *window* is the shortest run starting at a given line that is long enough to remove. Its minimum
line hash is a fingerprint, so two occurrences of such a run always share one; see Schleimer,
Wilkerson and Aiken, "Winnowing" (2003). Positions are joined on their fingerprints, and matches
are extended in both directions.

A fingerprint may occur at millions of positions, so matches are not extended pairwise. Instead,
each position is expanded left and right into its surrounding runs, which are grouped by hash to
find duplicates. Overlapping duplicate runs are then merged into maximal spans.

Optionally, the same steps are then applied at word level; see :mod:`tillhouse.llm.passages`.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    pack_sort_keys,
    combine_hashes,
    make_list_array,
    parent_indices,
    ranges,
    make_struct_array,
    run_starts,
    list_sizes,
)
from tillhouse.llm.passages import PassageMatcher, outside_copies
from tillhouse.llm.tables import (
    left_join_results,
    document_key,
    split_by_key,
    split_documents,
    temp_column_name,
)
from tillhouse.llm.words import Words, map_texts
from tillhouse.operators.joins import salted_join
from tillhouse.operators.skew import find_hot_keys_from_counts
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.runtime.sizes import fits_broadcast

_RUNS_TYPE = "array<struct<hash:bigint,start:int,end:int>>"
_LINES_SCHEMA = (
    "lines array<struct<hash:bigint,words:int,start:int,end:int>>, fingerprints array<int>, "
    f"phrases {_RUNS_TYPE}"
)
_PHRASES_TYPE = "array<struct<hash:bigint,start:int>>"
_LINE_RUNS_TYPE = "array<struct<hash:bigint,start:int,end:int,line:int>>"
_COPIES_TYPE = "array<struct<start:int,end:int>>"
_SPANS_TYPE = "array<struct<start:int,end:int,first_seen_in:bigint>>"
_DEDUPLICATED_SCHEMA = f"text string, removed {_SPANS_TYPE}"


def remove_repeated_lines(
    documents: DataFrame,
    *,
    min_lines: int = 3,
    min_words: int = 50,
    passages: bool = False,
) -> DataFrame:
    """Remove long runs of lines that occurred earlier in ``documents`` (doc_id, text).

    A run is long if it has at least ``min_lines`` lines or ``min_words`` words. Occurrences are
    ordered by document id, then by position, so the first occurrence of each line is kept. Lines
    are compared by their words. Blank lines are ignored when matching and are removed with the
    preceding line.

    With ``passages``, any run of ``min_words`` words that occurred earlier is also removed, along
    with a trailing space, regardless of line boundaries. Passages are matched on the original
    texts, so either occurrence may overlap removed lines.

    Returns:
        ``documents`` with ``text`` deduplicated and ``removed`` added or replaced. ``removed``
        holds each removed span's ``start`` and ``end`` byte offsets in the original text, and
        ``first_seen_in``, the document where the beginning of the span first occurred.

    Null and empty texts are unchanged, and null ids sort first. Rows with the same id and text are
    treated as one document and get the same result. Different texts with the same id are ordered
    by hash.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("min_lines and min_words must be positive")
    long = _LongRuns(min_lines, min_words)
    search = PassageMatcher(min_words) if passages else None
    winnowed = map_texts(
        partial(_winnow, long=long, search=search), _LINES_SCHEMA
    ).alias("found")
    lines = ScratchTable(
        documents.select(document_key().alias("document"), winnowed).select(
            "document", "found.*"
        ),
        "lines",
    )
    runs = ScratchTable(_extend_line_matches(lines.rows, long), "runs")
    removals = runs.replaced_by(_find_duplicate_line_runs(runs.rows))
    if search:
        matches = _materialize_phrase_matches(lines, removals)
        windows = matches.replaced_by(
            _extend_phrase_matches(documents, matches, search)
        )
        duplicate_passages = windows.replaced_by(
            _find_duplicate_runs(windows.rows)
        ).rows.toDF("document", "passages")
        duplicates = removals.rows.join(duplicate_passages, "document", "full")
    else:
        lines.discard()
        duplicates = removals.rows.withColumn("passages", F.slice("runs", 1, 0))
    removals = removals.replaced_by(
        duplicates.select("document", F.struct("runs", "passages").alias("removed"))
    )

    affected, unaffected = split_documents(documents, removals)
    joined = left_join_results(affected, document_key(), removals.rows)
    temp_column = temp_column_name(joined)
    affected_text = F.when(F.col("removed").isNotNull(), F.col("text"))
    spans = F.flatten(F.array_compact(F.array("removed.runs", "removed.passages")))
    result = F.arrow_udf(_remove_runs, _DEDUPLICATED_SCHEMA).asNondeterministic()(
        affected_text, spans
    )
    updates = {
        "text": F.coalesce(F.col(temp_column)["text"], "text"),
        "removed": F.col(temp_column)["removed"],
    }
    deduplicated = (
        joined.withColumn(temp_column, result).withColumns(updates).drop(temp_column)
    )
    return deduplicated.union(
        unaffected.withColumn("removed", F.array().cast(_SPANS_TYPE))
    )


def _extend_line_matches(lines: DataFrame, long: "_LongRuns") -> DataFrame:
    """Return the long runs around each position whose fingerprint occurs more than once."""
    fingerprints = F.transform(
        "fingerprints", lambda line: F.struct(line, F.col("lines")[line]["hash"])
    )
    matches = _find_fingerprint_matches(
        lines.select("document", F.inline(fingerprints).alias("place", "print"))
    )

    def extend(document_lines: pa.Array, matched: pa.Array) -> pa.Array:
        return _extend(document_lines, matched, long)

    runs = (
        F.arrow_udf(extend, _LINE_RUNS_TYPE)
        .asNondeterministic()("lines", "matched")
        .alias("runs")
    )
    extended = lines.join(matches, "document").select("document", runs)
    return extended.select("document", F.inline("runs"))


def _materialize_phrase_matches(
    lines: ScratchTable, removals: ScratchTable
) -> ScratchTable:
    """Materialize phrase matches with the ``copies`` from ``removals``, and discard ``lines``."""
    copies = removals.rows.select("document", "copies")
    affected, unaffected = split_by_key(
        lines.rows.select("document", "phrases"), "document", removals
    )
    with_copies = affected.join(copies, "document", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    remaining = F.arrow_udf(outside_copies, _PHRASES_TYPE).asNondeterministic()(
        "phrases", "copies"
    )
    phrases = lines.replaced_by(
        with_copies.select("document", remaining.alias("phrases"))
    )
    positions = phrases.rows.select(
        "document", F.inline("phrases").alias("print", "place")
    )
    return phrases.replaced_by(
        _find_fingerprint_matches(positions).join(copies, "document", "left")
    )


def _extend_phrase_matches(
    documents: DataFrame, matches: ScratchTable, search: PassageMatcher
) -> DataFrame:
    """Return the windows around each repeated phrase fingerprint, except within copied spans.

    A fully duplicated document is a single copied span, so few texts need to be read again.
    """

    def extend(texts: pa.Array, matched: pa.Array, copied_spans: pa.Array) -> pa.Array:
        return search.extend(texts, matched, copied_spans)

    windows = F.arrow_udf(extend, _RUNS_TYPE).asNondeterministic()(
        "text", "matched", "copies"
    )
    matched_documents, _ = split_documents(documents.select("doc_id", "text"), matches)
    return (
        matched_documents.join(
            matches.rows.hint("shuffle_hash"), document_key() == F.col("document")
        )
        .select("document", windows.alias("windows"))
        .select("document", F.inline("windows"))
    )


def _find_fingerprint_matches(positions: DataFrame) -> DataFrame:
    """Collect each document's positions (``place``) whose fingerprint (``print``) is repeated."""
    return (
        _find_duplicate_key_rows(positions, "print")
        .groupBy("document")
        .agg(F.collect_set("place").alias("matched"))
    )


def _find_duplicate_line_runs(runs: DataFrame) -> DataFrame:
    """Find duplicate line runs, adding as ``copies`` the spans with a single contiguous source."""
    source = F.xxhash64("first.document", F.col("line") - F.col("first.line")).alias(
        "source"
    )
    runs_with_source = F.collect_set(F.struct("start", "end", source)).alias("copies")
    copies = F.arrow_udf(_merge_runs_by_source, _COPIES_TYPE).asNondeterministic()(
        "copies"
    )
    return _find_duplicate_runs(runs, runs_with_source, position="line").withColumn(
        "copies", copies
    )


def _find_duplicate_runs(
    runs: DataFrame, *aggregates: Column, position: str = "start"
) -> DataFrame:
    """Return each document's runs that have an earlier occurrence, merged into sorted spans."""
    location = F.struct("document", position)
    run = F.struct(
        "start", "end", F.col("first.document.doc_id").alias("first_seen_in")
    )
    merged = F.arrow_udf(_merge_runs, _SPANS_TYPE).asNondeterministic()("runs")
    return (
        _find_duplicate_key_rows(runs, "hash", F.min(location).alias("first"))
        .filter(location != F.col("first"))
        .groupBy("document")
        .agg(F.collect_set(run).alias("runs"), *aggregates)
        .withColumn("runs", merged)
    )


def _find_duplicate_key_rows(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return rows with a duplicate ``key``, plus per-key ``aggregates``. Hot keys are salted.

    Most keys are unique, so their rows are filtered out before the join's shuffle.
    """
    key_counts = rows.groupBy(key).agg(F.count("*").alias("count"), *aggregates)
    total = F.zeroifnull(F.sum("count"))
    duplicate_keys = ScratchTable(
        key_counts.filter(F.col("count") > 1), "repeats", total=total
    )
    lookup = duplicate_keys.rows.drop("count")
    if fits_broadcast(duplicate_keys.rows):
        return rows.join(F.broadcast(lookup), key)
    hot_keys = find_hot_keys_from_counts(
        duplicate_keys.rows, [key], duplicate_keys.measures["total"]
    )
    candidates, _ = split_by_key(rows, key, duplicate_keys)
    return salted_join(candidates, lookup, [key], "inner", hot_keys)


@dataclass(frozen=True)
class _LongRuns:
    """Finds the shortest runs that meet either length threshold, as half-open line ranges."""

    min_lines: int
    min_words: int

    def to_the_right(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the run starting at each line, if it fits within the document."""
        starts = np.arange(len(words))
        word_offsets = sizes_to_bounds(words)
        ends_by_words = np.searchsorted(
            word_offsets, word_offsets[:-1] + self.min_words
        )
        ends = np.minimum(starts + self.min_lines, ends_by_words)
        return np.stack([starts, ends])[
            :, ends <= np.repeat(bounds[1:], np.diff(bounds))
        ]

    def to_the_left(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the run ending at each line, if it fits within the document."""
        return (
            len(words) - self.to_the_right(words[::-1], len(words) - bounds[::-1])[::-1]
        )


def _winnow(
    texts: pa.Array, long: _LongRuns, search: PassageMatcher | None
) -> pa.StructArray:
    """Return each text's non-blank lines and the lines and phrases selected as fingerprints."""
    words = Words.of(texts, lower=False)
    data = np.frombuffer(words.data, np.uint8)
    word_hashes = words.hashes()
    starts = np.flatnonzero(data == ord("\n")) + 1
    sizes = np.diff(np.searchsorted(words.starts, starts))
    starts = starts[:-1][sizes > 0]
    sizes = sizes[sizes > 0]
    hashes = np.add.reduceat(
        combine_hashes(word_hashes, ranges(0, sizes)), sizes_to_bounds(sizes)[:-1]
    )
    bounds = np.searchsorted(starts, words.text_starts)

    window_starts, window_ends = long.to_the_right(sizes, bounds)
    min_hash_line = window_starts
    for offset in range(1, (window_ends - window_starts).max(initial=0)):
        line = np.minimum(window_starts + offset, window_ends - 1)
        min_hash_line = np.where(
            hashes[line] <= hashes[min_hash_line], line, min_hash_line
        )
    fingerprint_lines = np.unique(min_hash_line)

    def repeat_per_line(values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(bounds))

    text_offsets = repeat_per_line(words.text_starts[:-1])
    line_ends = np.minimum(
        np.append(starts, len(data))[1:], repeat_per_line(words.text_starts[1:] - 1)
    )
    lines = make_struct_array(
        hash=hashes.view(np.int64),
        words=sizes.astype(np.int32),
        start=(starts - text_offsets).astype(np.int32),
        end=(line_ends - text_offsets).astype(np.int32),
    )
    line_numbers = (
        fingerprint_lines - repeat_per_line(bounds[:-1])[fingerprint_lines]
    ).astype(np.int32)
    return make_struct_array(
        lines=make_list_array(bounds, lines),
        fingerprints=make_list_array(
            np.searchsorted(fingerprint_lines, bounds), line_numbers
        ),
        phrases=(
            search.fingerprints(words, word_hashes) if search else pa.nulls(len(texts))
        ),
    )


def _extend(lines: pa.Array, matched: pa.Array, long: _LongRuns) -> pa.Array:
    """Return each document's minimal long runs, in both directions, with a ``matched`` line."""
    hashes, word_counts, line_starts, line_ends = (
        field.to_numpy() for field in lines.flatten().flatten()
    )
    bounds = sizes_to_bounds(lines.value_lengths().to_numpy())
    matched_lines = matched.flatten().to_numpy() + np.repeat(
        bounds[:-1], matched.value_lengths()
    )
    match_prefix_sums = sizes_to_bounds(
        np.bincount(matched_lines, minlength=len(word_counts))
    )

    runs = np.hstack(
        [long.to_the_left(word_counts, bounds), long.to_the_right(word_counts, bounds)]
    )
    starts, ends = np.unique(
        runs[:, match_prefix_sums[runs[1]] > match_prefix_sums[runs[0]]], axis=1
    )
    run_hashes = np.zeros(len(starts), np.uint64)
    for offset in range((ends - starts).max(initial=0)):
        is_active = starts + offset < ends
        run_hashes[is_active] = combine_hashes(
            run_hashes[is_active], hashes[starts[is_active] + offset]
        )
    matched_runs = make_struct_array(
        hash=run_hashes.view(np.int64),
        start=line_starts[starts],
        end=line_ends[ends - 1],
        line=ranges(0, np.diff(bounds))[starts].astype(np.int32),
    )
    return make_list_array(np.searchsorted(starts, bounds), matched_runs)


def _merge_runs(runs: pa.Array) -> pa.Array:
    """Sort each document's runs and merge those that overlap or are adjacent."""
    sizes = list_sizes(runs)
    flat_runs = runs.flatten()
    starts, ends = (
        pack_sort_keys(sizes, flat_runs.field(name)) for name in ("start", "end")
    )
    order = np.lexsort((ends, starts))
    running_max_end = np.maximum.accumulate(np.append(-1, ends[order]))
    group_starts = np.flatnonzero(starts[order] > running_max_end[:-1])
    start, _, first_seen_in = flat_runs.take(order[group_starts]).flatten()
    end = running_max_end[np.append(group_starts, len(order))[1:]].astype(np.int32)
    spans = make_struct_array(start=start, end=end, first_seen_in=first_seen_in)
    return make_list_array(np.searchsorted(group_starts, sizes_to_bounds(sizes)), spans)


def _merge_runs_by_source(runs: pa.Array) -> pa.Array:
    """Merge each document's runs only where their first occurrences are also contiguous."""
    sizes = list_sizes(runs)
    flat_runs = runs.flatten()
    document = parent_indices(sizes)
    source = flat_runs.field("source").to_numpy()
    order = np.lexsort((source, document))
    group_starts = run_starts(document, source[order])
    merged = _merge_runs(
        make_list_array(np.append(group_starts, len(order)), flat_runs.take(order))
    )
    start, end, _ = merged.flatten().flatten()
    bounds = sizes_to_bounds(list_sizes(merged))[
        np.searchsorted(group_starts, sizes_to_bounds(sizes))
    ]
    return make_list_array(bounds, make_struct_array(start=start, end=end))


def _remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Return each text with its runs removed (null if it has none), and the merged spans."""
    removed = _merge_runs(runs)
    cleaned_texts = [
        _remove_spans(text.as_py().encode(), spans).decode() if spans else None
        for text, spans in zip(texts, removed.to_pylist())
    ]
    return make_struct_array(text=pa.array(cleaned_texts, pa.string()), removed=removed)


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    remaining = b"".join(text[start:end] for start, end in zip(starts, ends))
    # The last line has no trailing newline, so removing it also removes the preceding newline.
    return remaining[:-1] if starts[-1] == len(text) else remaining
