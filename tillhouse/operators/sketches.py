"""Heavy hitter detection using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import shuffle_partitions

# A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the row count.
_ERROR_FACTOR = 3.5


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Find values that make up at least ``share`` of a column's non-null rows, in one scan.

    ``row_estimate`` is accurate to within ``error`` times the non-null row count. There are no
    false negatives, and no value with a frequency below ``share - 2 * error`` is reported. Only
    sketches are shuffled, and they are merged in two stages so that no task receives one from
    every input split.
    """
    max_items_tracked = F.lit(math.ceil(_ERROR_FACTOR / error))
    max_results = F.lit(math.ceil(1 / (share - 2 * error)))
    string_df = df.select(*[F.col(name).cast("string") for name in columns])
    sketches = (
        string_df.unpivot([], None, "column_name", "value")
        .filter(F.col("value").isNotNull())
        .withColumn(
            "shard", F.spark_partition_id() % shuffle_partitions(df.sparkSession)
        )
        .groupBy("column_name", "shard")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
        .groupBy("column_name")
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("total").alias("total"),
        )
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    return (
        sketches.select("*", F.inline(estimates).alias("key_value", "row_estimate"))
        .filter(F.col("row_estimate") >= (share - error) * F.col("total"))
        .select("column_name", "key_value", "row_estimate")
    )
