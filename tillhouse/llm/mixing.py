"""Mix sources according to target weights, using only DataFrame functions.

Each source gets a word budget. It is repeated for as many full epochs as the budget allows, and
the remainder is a weighted sample without replacement: documents are sorted by an exponential key
divided by their quality, and selected until their cumulative size reaches the budget. See
Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.prefix_sums import RANGE_COLUMN, with_exclusive_prefix_sums
from tillhouse.llm.tables import left_join_results, document_key
from tillhouse.llm.words import WHITESPACE_TOKEN_PATTERN
from tillhouse.operators.joins import join_on
from tillhouse.runtime.scratch import ScratchTable

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``documents`` (doc_id, text, source) appears in a mix.

    Args:
        weights: a mapping from source name to weight, where unlisted sources get zero; or a
            sequence of weights assigned round-robin to sources in code point order, nulls last.
        budget: the size of the mix as a multiple of the total word count.
        max_epochs: caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight.
        quality: each document's sampling weight, uniform by default. Documents with a null, NaN
            or non-positive weight are sampled last.
        seed: the same seed produces the same mix, regardless of partitioning.

    Returns:
        For each input row: ``doc_id``, ``size`` (word count), ``source_size``, ``target``,
        ``taken`` (words selected, including repeats), ``copies``, ``source`` and its ``document``
        key. Documents are never split, so a source misses its target by at most half a document.

    Null sources and ids are treated as ordinary values. Texts that are null or have no words are
    never selected. Duplicate rows are counted separately and sampled consecutively. Other columns
    are ignored, and empty input produces empty output.
    """
    document_sizes = ScratchTable(
        documents.select(
            document_key().alias("document"),
            "source",
            F.zeroifnull(F.regexp_count("text", F.lit(WHITESPACE_TOKEN_PATTERN)))
            .cast("bigint")
            .alias("size"),
            _exponential_key(F.lit(1.0) if quality is None else quality, seed).alias(
                "draw"
            ),
        ),
        "sizes",
        words=F.zeroifnull(F.sum("size")),
    )
    sources = document_sizes.rows.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _allocate_word_budget(
        _assign_source_weights(sources, weights),
        budget * document_sizes.measures["words"],
        max_epochs,
    )
    sum_columns = {"ahead": F.col("size")}
    ranked = with_exclusive_prefix_sums(
        document_sizes.rows, ["source"], ["draw", "document"], sum_columns
    )

    # Including the range in the join key keeps a large source distributed across tasks.
    source_ranges = ranked.select("source", RANGE_COLUMN).distinct()
    targets = join_on(source_ranges, targets, ["source"], "inner", null_safe=True)
    ranked = join_on(ranked, targets, ["source", RANGE_COLUMN], "inner", null_safe=True)

    epochs = F.floor(F.try_divide("target", "source_size"))
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.col("ahead") + F.col("size") / 2 <= remainder
    copies = (
        F.when(F.col("size") > 0, epochs + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    return ranked.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "document",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate ``documents`` according to :func:`plan_mix`, adding a zero-based ``copy`` index.

    Rows with the same id, text and source are deduplicated, and their copy counts are summed.
    """
    copy_indices = F.sequence(F.lit(0), F.sum("copies").cast("int") - 1).alias("copy")
    copies = ScratchTable(
        plan.filter(F.col("copies") > 0)
        .groupBy(F.struct("document", "source").alias("key"))
        .agg(copy_indices, F.count("*").alias("rows")),
        "copies",
        has_repeats=F.bool_or(F.col("rows") > 1),
    )
    if copies.measures["has_repeats"]:
        documents = documents.dropDuplicates(["doc_id", "text", "source"])
    join_key = F.struct(document_key().alias("document"), "source")
    return left_join_results(documents, join_key, copies.rows.drop("rows")).withColumn(
        "copy", F.explode("copy")
    )


def prose_ratio(text: Column) -> Column:
    """Return the fraction of spaces and non-uppercase letters in ``text``, a cheap quality weight."""
    non_prose_length = F.length(F.regexp_replace(text, r"[ a-z\p{Ll}\p{Lo}\p{M}]+", ""))
    return 1 - F.try_divide(non_prose_length, F.length(text))


def _exponential_key(quality: Column, seed: int) -> Column:
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), document_key()), 12)
    is_valid = (quality > 0) & ~F.isnan(quality)
    return F.when(is_valid, -F.log((random_bits + 0.5) / 2**52) / quality).otherwise(
        float("inf")
    )


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative ones")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = with_exclusive_prefix_sums(
        sources, [], [F.asc_nulls_last("source")], {"place": F.lit(1)}
    )
    weight = F.lit([float(value) for value in values])[F.col("place") % len(values)]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _allocate_word_budget(
    sources: DataFrame, word_budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``word_budget`` by weight, in closed form, without exceeding any source's limit.

    Sources saturate in order of their limit-to-weight ratio. For each source, assuming that only
    the preceding sources are saturated gives a candidate rate of words per unit weight for the
    rest. The actual rate is the maximum of these candidates.
    """
    limit = max_epochs * F.col("source_size")
    weight = F.col("weight")
    ranked = with_exclusive_prefix_sums(
        sources,
        [],
        [F.try_divide(limit, weight).asc_nulls_last(), "source"],
        {"full_words": limit, "full_weight": weight},
    )
    total_weight = ranked.agg(F.sum(weight)).first()[0]
    candidate_rate = F.try_divide(
        word_budget - F.col("full_words"), F.lit(total_weight) - F.col("full_weight")
    )
    words_per_weight = (
        ranked.filter(weight > 0).agg(F.max(candidate_rate)).first()[0] or 0.0
    )
    target = F.least(limit, words_per_weight * weight).alias("target")
    return ranked.select("source", "source_size", target)
