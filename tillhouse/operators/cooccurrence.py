"""Exact co-occurrence counts for frequent item pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import ScratchTable

TILE_ITEMS = 128


def frequent_pairs(
    itemsets: DataFrame, min_count: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_count`` sets.

    ``itemsets`` should ideally be materialised. It must have a unique ``set_id`` and an ``items``
    array without nulls or duplicates. The result has ``item_a`` < ``item_b``, ``pair_count``, and
    the number of sets containing each item in ``count_a`` and ``count_b``. Each set's pairs are
    generated once and aggregated map-side. Two optimisations handle large sets without affecting
    the counts:

    * The ``min_count - 1`` largest sets are excluded from pair generation. Any frequent pair must
      also occur in another set, so their contribution is added afterwards by intersecting the
      excluded set ids of the pair's two items.
    * Other large sets are pruned of infrequent items and split into tiles of about ``tile_items``
      items. The tile pairs are distributed across all tasks.
    """
    ids_by_size = itemsets.orderBy(F.size("items").desc(), "set_id").select("set_id")
    is_held_out = F.col("set_id").isin(
        [row[0] for row in ids_by_size.take(min_count - 1)]
    )
    frequent_items = ScratchTable(
        itemsets.select("set_id", F.explode("items").alias("item"))
        .groupBy("item")
        .agg(
            F.count("*").alias("count"),
            F.collect_list(F.when(is_held_out, F.col("set_id"))).alias("held_out"),
        )
        .filter(F.col("count") >= min_count),
        "frequent-items",
    ).rows

    sets_to_expand = itemsets.filter(~is_held_out)
    is_small = F.size("items") <= tile_items
    small_sets = sets_to_expand.filter(is_small).select(
        "items", F.col("items").alias("partners"), F.lit(True).alias("is_same")
    )
    subsequent_items = F.slice("partners", F.col("place") + 2, F.size("partners"))
    paired_item = F.explode(
        F.when(F.col("is_same"), subsequent_items).otherwise(F.col("partners"))
    )
    pairs = (
        small_sets.unionByName(
            _tile_combinations(
                sets_to_expand.filter(~is_small), frequent_items, tile_items
            )
        )
        .select(F.posexplode("items").alias("place", "one"), "partners", "is_same")
        .select("one", paired_item.alias("other"))
        .groupBy(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
        .agg(F.count("*").alias("pair_count"))
    )
    for side in "ab":
        item_stats = frequent_items.toDF(
            *[f"{name}_{side}" for name in frequent_items.columns]
        )
        pairs = lookup_join(pairs, item_stats, [f"item_{side}"], "inner")
    held_out_count = F.size(F.array_intersect("held_out_a", "held_out_b"))
    return (
        pairs.withColumn("pair_count", F.col("pair_count") + held_out_count)
        .filter(F.col("pair_count") >= min_count)
        .select("item_a", "item_b", "pair_count", "count_a", "count_b")
    )


def _tile_combinations(
    large_sets: DataFrame, frequent_items: DataFrame, tile_items: int
) -> DataFrame:
    tile_count = F.ceil(F.size("items") / tile_items).alias("tile_count")
    exploded = large_sets.select("set_id", tile_count, "items").withColumn(
        "item", F.explode("items")
    )
    tiles = (
        lookup_join(
            exploded.drop("items"), frequent_items.select("item"), ["item"], "inner"
        )
        .groupBy(
            "set_id", "tile_count", F.pmod(F.hash("item"), "tile_count").alias("tile")
        )
        .agg(F.collect_list("item").alias("items"))
    )
    column_index = F.explode(F.sequence("tile", F.col("tile_count") - 1))
    row_index = F.explode(F.sequence(F.lit(0), "tile"))
    join_key = ["set_id", "row", "column"]
    left = tiles.select("set_id", "tile", column_index, "items").toDF(
        *join_key, "items"
    )
    right = tiles.select("set_id", row_index, "tile", "items").toDF(
        *join_key, "partners"
    )
    # An explicit partition count stops AQE from coalescing these small but expensive partitions.
    num_partitions = large_sets.sparkSession.sparkContext.defaultParallelism
    tile_pairs = left.repartition(num_partitions, *join_key).join(
        right.repartition(num_partitions, *join_key), join_key
    )
    return tile_pairs.select(
        "items", "partners", (F.col("row") == F.col("column")).alias("is_same")
    )
