"""Tokenize conversations and build loss masks for fine-tuning.

Each conversation is rendered in full and encoded once. The tokenizer's character offsets and the
turn spans are both sorted, so binary search finds the tokens that each turn covers.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from hashlib import sha256
from itertools import compress, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import ranges
from tillhouse.llm.chat_template import ChatTemplate
from tillhouse.llm.encoders import BYTE_LEVEL_SPLIT_PATTERN, Encoder, load_encoder
from tillhouse.llm.prefix_sums import with_exclusive_prefix_sums
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import files
from tillhouse.runtime.scratch import ScratchTable

_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, is_whole boolean, text string, "
    "input_ids array<int>, loss_mask array<boolean>"
)
_PART_AUDIT_SCHEMA = (
    "conv_id bigint, part bigint, n_turns bigint, loss_chars bigint, formatted_chars bigint, "
    "n_tokens bigint, is_whole boolean, turns string, loss string"
)
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint"
)
_COUNT_COLUMNS = "n_turns", "loss_chars", "formatted_chars", "n_tokens"
_TURN_OVERHEAD_BYTES = 32
_ROWS_PER_BATCH = 64


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a ``tiktoken`` rank file or a ``tokenizers`` file (the slower option).

    Defaults to the byte-level rank file in ``$TOKENIZER_DIR``.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.tiktoken"
    return files.read_text(spark, path)


@dataclass(frozen=True)
class ChatFormat:
    """Configuration for converting conversations to training examples.

    Attributes:
        vocabulary: see :func:`read_tokenizer`. The template's control strings are added to it as
            special tokens, so no token crosses a turn boundary.
        template: the chat template that defines the control strings.
        trained_roles: the roles whose text contributes to the loss.
        train_on_closing: whether those roles' end-of-turn tokens also contribute to the loss.
        split: the pre-tokenization regex for a rank file. With a rank file, a turn containing a
            word or whitespace run of 16,384 characters is encoded losslessly in chunks that long.
    """

    vocabulary: str = field(repr=False)
    template: ChatTemplate = field(default_factory=ChatTemplate)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False
    split: str = BYTE_LEVEL_SPLIT_PATTERN

    def encoder(self) -> Encoder:
        """Load the tokenizer with the control strings added as special tokens."""
        return load_encoder(self.vocabulary, self.template.controls, self.split)

    def encode(self, parts: Iterable[dict]) -> Iterator[dict]:
        """Tokenize each part's ``turns``, adding ``text``, ``input_ids`` and ``loss_mask``."""
        encoder = self.encoder()
        template = replace(self.template, reserved=tuple(encoder.specials.values()))
        for part in parts:
            turns = [(turn["role"], turn["text"]) for turn in part["turns"]]
            text, spans = template.render(turns, opening=part["part"] == 0)
            input_ids, token_starts, token_ends = encoder.encode(text)

            is_trained = [role in self.trained_roles for role, _ in turns]
            starts, ends, turn_ends = np.array(spans)[is_trained].T
            start_idx = np.searchsorted(token_ends, starts, "right")
            end_idx = np.searchsorted(
                token_starts, turn_ends if self.train_on_closing else ends
            )
            loss_mask = np.zeros(len(input_ids), bool)
            loss_mask[ranges(start_idx, end_idx - start_idx)] = True
            yield part | {"text": text, "input_ids": input_ids, "loss_mask": loss_mask}

    def read_back(self, parts: Iterable[dict]) -> Iterator[dict]:
        """Decode each part, adding audit counts and its ``turns`` and ``loss`` text.

        For an unsplit conversation, both texts are replaced by their SHA-256 digests.
        """
        encoder = self.encoder()
        for part in parts:
            turns = [
                f"{role}\n{text}\n" for role, text in self.template.parse(part["text"])
            ]
            loss_ids = list(compress(part["input_ids"], part["loss_mask"]))
            loss_text = self.template.unescape(encoder.decode(loss_ids))
            counts = (
                len(turns),
                len(loss_text),
                len(part["text"]),
                len(part["input_ids"]),
            )
            texts = {"turns": "".join(turns), "loss": loss_text}
            if part["is_whole"]:
                texts = {
                    name: sha256(text.encode()).hexdigest()
                    for name, text in texts.items()
                }
            yield part | dict(zip(_COUNT_COLUMNS, counts)) | texts


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat, *, max_part_bytes: int = 1 << 20
) -> DataFrame:
    """Render and tokenize ``turns_df`` (conv_id, turn, role, text); other columns are ignored.

    A conversation larger than ``max_part_bytes`` is split at turn boundaries, and its parts are
    encoded by separate tasks. Concatenating the parts in order gives the unsplit result.

    Returns:
        One row per part with ``conv_id``, ``part`` (ascending from 0), ``is_whole`` (true for
        unsplit conversations), the rendered ``text``, ``input_ids`` and ``loss_mask``.

    A null role or text is treated as empty, and rows with a null ID form one conversation. Turns
    are ordered by turn number (nulls last), then by role and text. Duplicate rows are kept as
    repeated turns.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    parts_df = _assign_parts(
        turns_df.select("conv_id", turn.alias("turn")), max_part_bytes
    )
    grouped_df = parts_df.groupBy("conv_id", "part", "is_whole").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    return _map_rows(grouped_df, chat_format.encode, _FORMATTED_SCHEMA)


def audit_conversations(formatted_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode the output of :func:`format_conversations` and compute audit counts and checksums.

    Returns:
        For each ``conv_id``: ``n_turns`` and ``turns_sha256`` (over role, newline, text and
        newline per turn) from the rendered text; ``loss_chars`` and ``loss_sha256`` of the decoded,
        unescaped tokens selected by the loss mask; ``formatted_chars``; and ``n_tokens``.
    """
    parts_df = _map_rows(formatted_df, chat_format.read_back, _PART_AUDIT_SCHEMA)
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return _map_rows(sorted_df, _combine_parts, _AUDIT_SCHEMA)


def _assign_parts(turns_df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each turn a ``part`` and flag unsplit conversations with ``is_whole``."""
    n_bytes = (
        F.octet_length("turn.role") + F.octet_length("turn.text") + _TURN_OVERHEAD_BYTES
    )
    flags_df = turns_df.groupBy("conv_id").agg(
        (F.sum(n_bytes) <= max_bytes).alias("is_whole")
    )
    oversized = ScratchTable(flags_df.filter(~F.col("is_whole")), "long")
    defaults = {"is_whole": F.lit(True), "part": F.lit(0).cast("bigint")}
    if not oversized.count:
        return turns_df.withColumns(defaults)
    # Use the input partition ID as a tiebreaker so duplicate rows are also spread across tasks.
    tagged_df = turns_df.withColumn("origin", F.spark_partition_id())
    joined_df = lookup_join(
        tagged_df, oversized.rows, ["conv_id"], null_safe=True, keys_from=turns_df
    )
    offsets_df = with_exclusive_prefix_sums(
        joined_df.filter(~F.col("is_whole")),
        ["conv_id"],
        ["turn", "origin"],
        {"offset": n_bytes},
    )
    split_df = offsets_df.select(
        *joined_df.columns, F.floor(F.col("offset") / max_bytes).alias("part")
    )
    return (
        joined_df.filter(F.col("is_whole").isNull())
        .withColumns(defaults)
        .unionByName(split_df)
    )


def _combine_parts(parts: Iterable[dict]) -> Iterator[dict]:
    """Aggregate each conversation's parts, summing counts and updating digests incrementally."""
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        totals = {"conv_id": conv_id} | dict.fromkeys(_COUNT_COLUMNS, 0)
        digests = {"turns": sha256(), "loss": sha256()}
        for part in conv_parts:
            totals |= {name: totals[name] + part[name] for name in _COUNT_COLUMNS}
            for name, digest in digests.items():
                digest.update(part[name].encode())
                totals[f"{name}_sha256"] = (
                    part[name] if part["is_whole"] else digest.hexdigest()
                )
        yield totals


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as dicts, converting them in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, schema)
