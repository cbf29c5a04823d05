"""Detect benchmark contamination in documents using multi-pattern search."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    make_list_array,
    ranges,
    make_struct_array,
)
from tillhouse.llm.multi_search import PatternSet
from tillhouse.llm.prefix_sums import with_exclusive_prefix_sums
from tillhouse.llm.tables import (
    left_join_results,
    document_key,
    temp_column_name,
    with_struct_fields,
)
from tillhouse.llm.words import ALPHANUMERIC_TOKEN_PATTERN, Words, map_texts
from tillhouse.runtime.scratch import ScratchTable

_HITS_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_HIT_ARRAY_FIELDS = "hit_words", "item_ids"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    max_shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Search ``documents`` (doc_id, text) for the items of ``benchmark`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, with ASCII case folding. Every
    sequence of ``window`` consecutive words in an item is a search pattern; shorter items are
    matched in full. A document word counts as a hit if it is part of any match.

    The search index is sent to every task, so no text is shuffled. A benchmark larger than
    ``max_shard_bytes`` is split into shards of that size, with one pass per shard. Sharding does
    not affect the result.

    Returns:
        ``documents`` with these columns added or replaced: ``n_words``, ``hit_words`` (zero-based
        positions), ``item_ids`` (as sorted strings), ``n_hit``, and ``contaminated``, which is
        true if there is at least one hit and at least ``min_percent`` of the words are hits.

    Null texts have no words and match nothing. Rows are evaluated independently, regardless of id.
    Items that share an id count as one, and a null item id is treated as the empty string.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    inline_shard, *other_shards = _shard_benchmark(benchmark, max_shard_bytes)
    if other_shards:
        hits_df = _merge_hits(
            documents,
            [_materialize_hits(documents, shard, window) for shard in other_shards],
        )
        temp_col = temp_column_name(hits_df)
        merged_cols = {
            field: F.array_union(field, F.col(temp_col)[field])
            for field in _HIT_ARRAY_FIELDS
        }
        hits_df = hits_df.withColumn(temp_col, _search_shard(inline_shard, window))
        hits_df = hits_df.withColumns(
            {"n_words": F.col(temp_col)["n_words"], **merged_cols}
        ).drop(temp_col)
    else:
        hits_df = with_struct_fields(documents, _search_shard(inline_shard, window))
    n_hit = F.size("hit_words").cast("bigint")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    sorted_cols = {field: F.sort_array(field) for field in _HIT_ARRAY_FIELDS}
    return hits_df.withColumns(
        {**sorted_cols, "n_hit": n_hit, "contaminated": is_contaminated}
    )


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the items into shards, each of which may exceed ``max_bytes`` by less than one item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, "text").dropna()
    item_bytes = F.octet_length("item_id") + F.octet_length("text") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items]
    offsets_df = with_exclusive_prefix_sums(
        items, [], items.columns, {"offset": item_bytes}
    )
    return [
        offsets_df.filter(F.col("offset").between(start, start + max_bytes - 1)).select(
            *items.columns
        )
        for start in range(0, total_bytes, max_bytes)
    ]


def _search_shard(shard: DataFrame, window: int) -> Column:
    return map_texts(_ItemIndex(shard.toArrow(), window).hits, _HITS_SCHEMA)


def _materialize_hits(documents: DataFrame, shard: DataFrame, window: int) -> DataFrame:
    hits_df = documents.select(
        document_key().alias("document"), _search_shard(shard, window).alias("hits")
    )
    return ScratchTable(hits_df.filter(F.size("hits.hit_words") > 0), "hits").rows


def _merge_hits(documents: DataFrame, shard_hits: list[DataFrame]) -> DataFrame:
    """Aggregate the materialized ``shard_hits`` by document and left join them to ``documents``."""
    agg_exprs = (
        F.flatten(F.collect_set(f"hits.{field}")).alias(field)
        for field in _HIT_ARRAY_FIELDS
    )
    hits_by_document = (
        reduce(DataFrame.union, shard_hits).groupBy("document").agg(*agg_exprs)
    )
    joined_df = left_join_results(
        documents, document_key(), ScratchTable(hits_by_document, "hits").rows
    )
    return joined_df.withColumns(
        {field: F.coalesce(field, F.array()) for field in _HIT_ARRAY_FIELDS}
    )


class _ItemIndex:
    """Inverted index from a shard's distinct word windows to the items that contain them.

    The shortest pattern limits the search's shift distance, so windows are bucketed by length.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC_TOKEN_PATTERN)
        windows_by_length = defaultdict(list)
        for start, length, postings in _windows(
            words, encoded_ids.indices.to_pylist(), window
        ):
            windows_by_length[length == window, length.bit_length()].append(
                (start, length, postings)
            )
        self.item_ids = encoded_ids.dictionary
        self.classes = []
        for windows in windows_by_length.values():
            starts, lengths, postings = zip(*windows)
            patterns = PatternSet(words, np.array(starts), np.array(lengths))
            self.classes.append((patterns, pa.array(postings)))

    def hits(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words.of(texts, ALPHANUMERIC_TOKEN_PATTERN)
        is_hit = np.zeros(len(words.starts), bool)
        items_by_row = [set() for _ in range(len(texts))]
        for patterns, postings in self.classes:
            for starts, pattern_ids in patterns.occurrences(words):
                is_hit[ranges(starts, patterns.lengths[pattern_ids])] = True
                rows = np.searchsorted(words.bounds, starts, "right") - 1
                for row, matched_items in zip(
                    rows.tolist(), postings.take(pattern_ids).to_pylist()
                ):
                    items_by_row[row].update(matched_items)
        hit_indices = np.flatnonzero(is_hit)
        hit_bounds = np.searchsorted(hit_indices, words.bounds)
        positions = hit_indices - np.repeat(words.bounds[:-1], np.diff(hit_bounds))
        item_ids = self.item_ids.take(
            pa.array([item for row in items_by_row for item in row], pa.int32())
        )
        return make_struct_array(
            n_words=words.counts,
            hit_words=make_list_array(hit_bounds, positions.astype(np.int32)),
            item_ids=make_list_array(
                sizes_to_bounds([len(row) for row in items_by_row]), item_ids
            ),
        )


def _windows(
    words: Words, item_indices: list[int], window: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Return the start word index, length and containing items for each distinct window."""
    word_bytes = words.spellings(np.arange(len(words.starts))).to_pylist()
    distinct_windows: dict[bytes, tuple[int, int, list[int]]] = {}
    for item, item_start, item_end in zip(
        item_indices, words.bounds.tolist(), words.bounds[1:].tolist()
    ):
        length = min(window, max(item_end - item_start, 1))
        for start in range(item_start, item_end - length + 1):
            window_key = b" ".join(word_bytes[start : start + length])
            postings = distinct_windows.setdefault(window_key, (start, length, []))[2]
            if postings[-1:] != [item]:
                postings.append(item)
    return iter(distinct_windows.values())
