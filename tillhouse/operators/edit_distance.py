"""Exact edit-distance similarity join using the symmetric delete algorithm.

Two strings within k edits become equal after deleting at most k characters from each, as do
their prefixes. Candidates are matched on these *deletion variants*, then verified with the
Levenshtein distance, so no pair is missed.
See Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries" (2007).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import shuffle_partitions

# Variants use a prefix of this length to bound their number. Verification uses the full string.
_KEY_LENGTH = 64
# Bit flags for the source table. A string present in both tables has both bits set.
_PROBE, _TARGET = 1, 2


def find_similar_texts(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return (``probe``, ``target``) pairs with an edit distance from 1 to ``max_edits``.

    Each input must have a single column of distinct strings, so the alphabet size bounds how many
    share a variant. A string present in both inputs is expanded and shuffled only once.
    """
    num_partitions = shuffle_partitions(probes.sparkSession)
    probes = probes.toDF("text").withColumn("role", F.lit(_PROBE))
    targets = targets.toDF("text").withColumn("role", F.lit(_TARGET))
    repartitioned = probes.union(targets).repartition(num_partitions, "text")
    texts = repartitioned.groupBy("text").agg(F.bit_or("role").alias("role"))

    # Collect only probes, so a variant with many targets yields no more pairs than a join would.
    probe_list = F.collect_list(F.when(F.col("role") != _TARGET, F.col("text")))
    distance = F.levenshtein("probe", "target", max_edits)
    return (
        _deletion_variants(texts, max_edits)
        .repartition(num_partitions, "variant")
        .withColumn("probes", probe_list.over(Window.partitionBy("variant")))
        .filter(F.col("role") != _PROBE)
        .select(F.explode("probes").alias("probe"), F.col("text").alias("target"))
        .filter((F.col("probe") != F.col("target")) & (distance > 0))
        .distinct()
    )


def _deletion_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    df = texts.withColumn("rest", F.left("text", F.lit(_KEY_LENGTH)))
    df = df.withColumn("place", F.length("rest") + 1)
    # Delete right to left to generate each combination of positions once. Position 0 is a no-op.
    position = F.col("place")
    after_deletion = F.concat(
        F.left("rest", position - 1), F.substr("rest", position + 1)
    )
    for _ in range(max_edits):
        earlier_positions = F.sequence(F.lit(0), F.greatest(position - 1, F.lit(0)))
        df = df.withColumn("place", F.explode(earlier_positions)).withColumn(
            "rest", after_deletion
        )
    return df.select(*texts.columns, F.xxhash64("rest").alias("variant"))
