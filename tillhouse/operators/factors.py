"""Exact top-k recommendations per user from a latent factor model, excluding seen items.

MLlib's ``recommendForAllUsers`` cannot exclude items, and filtering afterwards would require
over-fetching by as many items as the most active user has seen. Instead, users are partitioned
into groups and items into shards, both of bounded size. Each task scores one group against one
shard and emits only the top k items per user.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import top_rows_per_key
from tillhouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SHARD_ITEMS = 20_000
_USERS_PER_GROUP = 20_000
_USERS_PER_BATCH = 256


def top_k_unseen_items(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    k: int,
    shard_items: int = SHARD_ITEMS,
) -> DataFrame:
    """Return the top ``k`` unseen items per ``user`` by dot product, with a 1-based ``rank``.

    ``users`` and ``items`` each have a unique ``id`` and a ``features`` column. ``seen`` holds the
    distinct (``user``, ``item``) pairs to exclude. Ties are broken by ascending item id.
    """
    parallelism = users.sparkSession.sparkContext.defaultParallelism
    num_groups = max(parallelism, math.ceil(users.count() / _USERS_PER_GROUP))
    num_shards = max(1, math.ceil(items.count() / shard_items))

    grouped_seen = seen.groupBy(
        F.col("user").alias("id"), _hash_bucket(num_shards, "item").alias("shard")
    )
    user_side = (
        users.withColumn("shard", _explode_buckets(num_shards))
        .join(
            grouped_seen.agg(F.collect_list("item").alias("seen")),
            ["id", "shard"],
            "left",
        )
        .withColumn("group", _hash_bucket(num_groups, "id"))
    )
    item_side = items.withColumns(
        {"shard": _hash_bucket(num_shards, "id"), "group": _explode_buckets(num_groups)}
    )
    user_tiles, item_tiles = (
        side.repartition(num_groups * num_shards, "group", "shard").groupBy(
            "group", "shard"
        )
        for side in (user_side, item_side)
    )
    schema = seen.select("user", "item").schema.add("score", "float")
    candidates = user_tiles.cogroup(item_tiles).applyInArrow(
        lambda group, shard: _top_k_in_tile(group, shard, k), schema
    )
    order = [F.desc("score"), F.asc("item")]
    return top_rows_per_key(candidates, ["user"], order, k, "rank").drop("score")


def _hash_bucket(num_buckets: int, id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _top_k_in_tile(users: pa.Table, items: pa.Table, k: int) -> pa.Table:
    schema = pa.schema(
        {"user": users["id"].type, "item": items["id"].type, "score": pa.float32()}
    )
    if not (users.num_rows and items.num_rows):
        return schema.empty_table()
    (shard,) = items.sort_by("id").combine_chunks().to_batches()
    item_ids = shard["id"]
    item_factors = _to_feature_matrix(shard)
    top_k_batches = []
    for batch in users.to_batches(_USERS_PER_BATCH):
        # Round to float32 to drop low-order bits that vary with matrix multiplication blocking.
        scores = (_to_feature_matrix(batch) @ item_factors.T).astype(np.float32)
        seen_idx = pc.index_in(pc.list_flatten(batch["seen"]), item_ids).to_numpy()
        scores[pc.list_parent_indices(batch["seen"]).to_numpy(), seen_idx] = -np.inf
        row_idx = np.arange(batch.num_rows)
        for _ in range(min(k, len(item_ids))):
            top_idx = scores.argmax(axis=1)
            candidates = pa.record_batch(
                [batch["id"], item_ids.take(top_idx), scores[row_idx, top_idx]], schema
            )
            top_k_batches.append(candidates.filter(pc.is_finite(candidates["score"])))
            scores[row_idx, top_idx] = -np.inf
    return pa.Table.from_batches(top_k_batches, schema).combine_chunks()


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(batch["features"]).to_numpy()
    return values.reshape(batch.num_rows, -1).astype(np.float64)
