"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. It returns the ``documents`` columns and drops any others.
Empty input produces empty output. See each stage's operator for null and duplicate handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jobs import plan_standard_mix, score_standard_quality
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import apply_mix
from tillhouse.llm.near_duplicates import (
    near_duplicate_groups,
    keep_group_representatives,
)
from tillhouse.llm.quality import filter_accepted_documents
from tillhouse.llm.tables import read_table
from tillhouse.llm.words import WHITESPACE_TOKEN_PATTERN
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.runtime.sizes import repartition_small_input

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are low quality, are toxic or contain no words."""
    docs = docs.select(COLUMNS)
    return filter_accepted_documents(
        docs, score_standard_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and passage, and drop documents this leaves blank."""
    deduped_df = remove_repeated_lines(docs.select(COLUMNS), passages=True)
    is_unchanged = F.size("removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(
        is_unchanged | F.col("text").rlike(WHITESPACE_TOKEN_PATTERN)
    )
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group."""
    docs = docs.select(COLUMNS)
    return keep_group_representatives(docs, near_duplicate_groups(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages."""
    contamination_df = find_contamination(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter(~F.col("contaminated")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents per the mix plan, numbering each one's copies from 0 in ``copy``."""
    docs = docs.select(COLUMNS)
    return apply_mix(docs, plan_standard_mix(docs))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = repartition_small_input(read_table(spark, sf_dir, "documents"))
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
