"""Event log health metrics: one exact column profile and three single-scan approximations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import week_start
from tillhouse.functions.events import normalize_event_type, received_date
from tillhouse.operators.profile import profile_columns
from tillhouse.operators.sketches import heavy_hitters
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.runtime.sizes import repartition_small_input
from tillhouse.sources.tables import read_table

# A HyperLogLog sketch of 2**14 registers takes 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The rank error of an estimate is at most its group's row count divided by this value.
_QUANTILE_ACCURACY = 2_000
_HOT_KEY_COLUMNS = ("account_id", "device_id", "sku")


def activity_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and maximum string length for each raw event log column."""
    return profile_columns(
        repartition_small_input(read_table(spark, data_dir, "activity_log"))
    )


def approx_active_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct device counts per day, week and month.

    One sketch per day is stored in ``<output_dir>/daily_devices``. Weekly and monthly estimates
    merge those sketches without rescanning the events.
    """
    output_dir = output_dir or new_scratch_path(spark, "active-devices")
    path = f"{output_dir}/daily_devices"
    sketches = daily_device_sketches(read_table(spark, data_dir, "activity_log"))
    sketches.write.mode("overwrite").parquet(path)
    return device_estimates(spark.read.schema(sketches.schema).parquet(path))


def daily_device_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of device IDs for each ``day``."""
    return (
        events.filter(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy(F.col("event_ts").cast("date").alias("day"))
        .agg(F.hll_sketch_agg("device_id", _SKETCH_BITS).alias("sketch"))
    )


def device_estimates(sketches: DataFrame) -> DataFrame:
    """Merge :func:`daily_device_sketches` into an estimate per day, week and month."""
    day = F.col("day")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot("sketch", list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("device_estimate"))
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per arrival date and event type."""
    estimates = F.percentile_approx(
        "latency_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "activity_log")
        .filter(F.col("latency_ms") >= 0)
        .groupBy(received_date(), normalize_event_type().alias("kind"))
        .agg(
            F.count("*").alias("row_count"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row counts for accounts, devices and products with at least 0.5% of the traffic."""
    events = read_table(spark, data_dir, "activity_log")
    return heavy_hitters(events, _HOT_KEY_COLUMNS, share=0.005, error=0.0005)
