"""DataFrame size estimates from query plan statistics, without running a job."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files and local relations that ``df`` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def fits_one_task(df: DataFrame) -> bool:
    """Whether the whole input is within ``spark.sql.files.maxPartitionBytes``."""
    return input_bytes(df) <= _get_sql_conf(df).filesMaxPartitionBytes()


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that fits in one task to parallelize expensive per-row work.

    Larger inputs already have one task per split and are returned unchanged.
    """
    if fits_one_task(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()
