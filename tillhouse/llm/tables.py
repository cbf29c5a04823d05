"""Corpus table schemas, and helpers for filtering documents by key and joining results to them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import ScratchTable
from tillhouse.runtime.sizes import fits_broadcast
from tillhouse.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# A document key is 16 bytes, so this many are safe to broadcast.
MAX_BROADCAST_KEYS = 500_000
_KEYS_PER_FILTER_WORD = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def document_key() -> Column:
    """Return a key that identifies documents despite null or reused ids. Sorts by id, nulls first."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def select_documents(documents: DataFrame, keys: ScratchTable, how: str) -> DataFrame:
    """Filter ``documents`` with a ``semi`` or ``anti`` join on the ``document`` column of ``keys``.

    No text is shuffled as long as there are few enough keys to broadcast.
    """
    temp_col = temp_column_name(documents)
    can_broadcast = keys.count <= MAX_BROADCAST_KEYS
    keys_df = keys.rows.select(F.col("document").alias(temp_col))
    keys_df = keys_df.hint("broadcast" if can_broadcast else "shuffle_hash")
    return documents.join(keys_df, document_key() == F.col(temp_col), how)


def split_documents(
    documents: DataFrame, keys: ScratchTable
) -> tuple[DataFrame, DataFrame]:
    """Split ``documents`` into possible matches of a ``document`` in ``keys`` and definite non-matches."""
    return split_by_key(documents, "doc_id", keys, "document.doc_id")


def split_by_key(
    rows: DataFrame, key: str, keys: ScratchTable, lookup_col: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys`` and those whose key definitely is not.

    ``rows`` is not shuffled: a Bloom filter is broadcast as a bounded table of 64-bit words. It
    yields some false positives, and more once there are many millions of keys, so an exact join
    must follow. ``lookup_col`` names the key column of ``keys`` if it differs from ``key``; both
    columns must have the same type.
    """
    n_words = min(1 + keys.count // _KEYS_PER_FILTER_WORD, MAX_BROADCAST_KEYS)
    temp_col = temp_column_name(rows)
    word_idx, bitmask = _bloom_filter_bits(lookup_col or key, n_words)
    filter_words = keys.rows.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    bloom_filter = F.broadcast(filter_words.select(F.struct("*").alias(temp_col)))
    word_idx, bitmask = _bloom_filter_bits(key, n_words)
    missing_bits = bitmask.bitwiseAND(F.bitwise_not(F.col(temp_col)["bits"]))
    might_contain = (word_idx == F.col(temp_col)["word"]) & (missing_bits == 0)
    return rows.join(bloom_filter, might_contain, "semi"), rows.join(
        bloom_filter, might_contain, "anti"
    )


def left_join_results(rows: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``rows``, matching ``key`` to its first column, which must be unique.

    Result columns overwrite columns with the same names and are null for unmatched keys.
    ``results`` should be materialised so that its size is known. ``rows`` is never sorted.
    """
    temp_col, (key_col, *result_cols) = temp_column_name(rows), results.columns
    strategy = "broadcast" if fits_broadcast(results) else "shuffle_hash"
    packed = results.select(F.struct("*").alias(temp_col)).hint(strategy)
    joined = rows.join(packed, key == F.col(temp_col)[key_col], "left")
    return joined.withColumns(
        {column: F.col(temp_col)[column] for column in result_cols}
    ).drop(temp_col)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``rows``, overwriting columns with the same names."""
    temp_col = temp_column_name(rows)
    packed = rows.withColumn(temp_col, struct)
    fields = packed.schema[temp_col].dataType.names
    return packed.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that is longer than any in ``rows``, to avoid collisions."""
    return "_working".ljust(1 + max(map(len, rows.columns)), "_")


def _bloom_filter_bits(key: str, n_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and mask of four hashed bits for a key, which may be null."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bitmask = reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, pos) for pos in positions)
    )
    return F.pmod(key_hash, F.lit(n_words)), bitmask
