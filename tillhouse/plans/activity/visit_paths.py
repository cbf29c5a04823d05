"""Sequential pattern mining over visitor events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.events import normalize_event_type
from tillhouse.operators.ordered import KeyRangePartitioner
from tillhouse.operators.subsequences import subsequence_support
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.sources.tables import read_table

STEPS = ["view", "search", "click", "cart", "purchase", "signup", "error"]


def frequent_visit_paths(
    spark: SparkSession,
    data_dir: str,
    min_steps: int = 2,
    max_steps: int = 5,
    min_percent: int = 1,
) -> DataFrame:
    """Find paths that occur in at least ``min_percent`` of visits, allowing gaps between steps.

    A visit is one device's events on one date. ``confidence`` is a path's support divided by the
    support of its prefix (all steps but the last).
    """
    events = read_table(spark, data_dir, "activity_log").select(
        "device_id",
        F.col("event_ts").cast("date").alias("day"),
        "event_ts",
        "event_id",
        (F.array_position(F.lit(STEPS), normalize_event_type()) - 1)
        .cast("int")
        .alias("symbol"),
    )
    valid_events = events.dropna().filter(F.col("symbol") >= 0)
    partitioner = KeyRangePartitioner(
        valid_events, ["device_id", "day"], ["event_ts", "event_id"]
    )
    support = subsequence_support(
        valid_events.distinct(), partitioner, len(STEPS), max_steps
    )
    paths = ScratchTable(support, "paths", visits=F.zeroifnull(F.max("support")))

    length = F.size("symbols")
    is_frequent = 100 * F.col("support") >= min_percent * paths.measures["visits"]
    return (
        paths.rows.filter(is_frequent & (length >= max(min_steps, 1)))
        .withColumn("start", F.slice("symbols", 1, length - 1))
        .join(paths.rows.toDF("start", "start_support"), "start")
        .select(
            F.array_join(F.transform("symbols", lambda n: F.lit(STEPS)[n]), ">").alias(
                "path"
            ),
            length.alias("step_count"),
            F.col("support").alias("visit_count"),
            (F.col("support") / F.col("start_support")).alias("confidence"),
        )
    )
