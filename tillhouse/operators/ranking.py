"""Top-k selection over a whole table or per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_rows(
    df: DataFrame, order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1 in ``rank_col``. Each task emits only its top k."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_rows_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1 in ``rank_col``.

    Each input partition contributes at most k rows per key to the final ranking. Catalyst pushes
    this limit down for small k; for larger k, each partition's rows are ranked separately first.
    """

    def select_top_k(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_KEY)):
        df = select_top_k(
            df.withColumn("_task", F.spark_partition_id()), [*key_cols, "_task"]
        ).drop("_task")
    return select_top_k(df, key_cols)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_latest.*")
        .select(*df.columns)
    )
