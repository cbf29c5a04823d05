"""Jobs that run each corpus operator on a data directory's tables with standard settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chat import ChatFormat, format_conversations, read_tokenizer
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language import fit_language_classifier
from tillhouse.llm.language_model import BloomLanguageModel
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import plan_mix, prose_ratio
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.neighbours import top_inner_products
from tillhouse.llm.ngrams import NgramCounts, unigram_scores
from tillhouse.llm.quality import score_quality
from tillhouse.llm.quality_evidence import fit_text_classifier
from tillhouse.llm.tables import read_table
from tillhouse.llm.urls import classify_urls, build_url_rules
from tillhouse.runtime.sizes import repartition_small_input

# Standard URL policy. Each rule is a host followed by a path prefix.
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix with a 150% word budget, cyclic source weights 5, 2, 1, and at most two epochs."""
    quality = prose_ratio(F.col("text"))
    return plan_mix(documents, (5, 2, 1), budget=1.5, max_epochs=2.0, quality=quality)


def score_standard_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` and score quality, using source as the host and language as the path."""
    classifier = fit_text_classifier(documents, labels)
    return score_quality(
        documents, classifier, host=F.col("source"), path=F.col("lang")
    )


def chat_examples(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Format each conversation as text, token ids, and a loss mask over the assistant's tokens."""
    turns = read_table(spark, data_dir, "conversations")
    return format_conversations(turns, ChatFormat(read_tokenizer(spark, tokenizer)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard mix's word allocation per document, with its source's size and target."""
    return plan_standard_mix(_read_documents(spark, data_dir)).drop("document")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 3 lines or 50 words in the documents, keeping the first occurrence."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_lines(documents, passages=True)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability.

    A quarter of the ids are ``held_out`` from training. Rows with a null id are also excluded from
    training.
    """
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", _assign_fold(4) == 2
    )
    classifier = fit_language_classifier(documents.filter(~F.col("held_out")))
    return classifier.predict(documents).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).drop("document")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being neither junk nor toxic, and a keep flag."""
    labels = read_table(spark, data_dir, "labels")
    return score_standard_quality(_read_documents(spark, data_dir), labels).drop(
        "document"
    )


def top_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, one_in: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbours of each vector whose id is divisible by ``one_in``.

    Components are quantised as ``floor(256 * x)``. Scores are inner products of quantised vectors.
    """
    quantised = F.transform(
        "embedding", lambda x: _floor_as_double(256 * x.cast("double"))
    ).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantised)
    queries = vectors.filter(F.col("vec_id") % one_in == 0)
    return top_inner_products(queries, vectors, k, integers=True)


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Return each text's log10 probability under an n-gram model and under exact unigram counts.

    A tenth of the ids are ``held_out`` from training. Rows with a null id are also excluded from
    training.
    """
    documents = _read_documents(spark, data_dir)
    is_held_out = _assign_fold(10) == 0
    counts = NgramCounts(documents.filter(~is_held_out), order)
    scores = BloomLanguageModel(counts).score(documents)
    return scores.join(unigram_scores(documents, counts), "document").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(counts.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: Sequence[str] = ALLOWED_URLS,
    block: Sequence[str] = BLOCKED_URLS,
) -> DataFrame:
    """Return each page's host, path, longest matching rule, and whether it is allowed."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), build_url_rules(spark, allow, block)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's matched words and benchmark items, using 13-word windows."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


JOBS = {
    job.__name__: job
    for job in (
        chat_examples,
        source_mix,
        repeated_lines,
        language_predictions,
        near_duplicates,
        quality_verdicts,
        top_neighbours,
        language_model_scores,
        url_verdicts,
        benchmark_contamination,
    )
}


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _floor_as_double(value: Column) -> Column:
    """Round down to a double. Spark's own ``floor`` would turn NaN and infinity into integers."""
    return F.when(F.abs(value) < 2**53, F.floor(value)).otherwise(value)
