"""Detect hourly traffic anomalies against a baseline of the same hour on previous days."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import epoch_micros, from_instant, hour_start
from tillhouse.functions.events import normalize_event_type
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.sources.tables import read_table

_HOUR_MICROS = 3_600_000_000


def traffic_anomaly_report(
    spark: SparkSession, data_dir: str, baseline_days: int = 28, tolerance: int = 5
) -> DataFrame:
    """Flag spikes and drops in the hourly count of each event type.

    ``expected`` is the median count for the same hour over the previous ``baseline_days``. An hour
    is anomalous if it deviates by more than ``tolerance`` times the baseline's median absolute
    deviation (MAD), with the MAD clamped to at least 1. Hours without events count as 0, and hours
    without a complete baseline are omitted.
    """
    epoch_hour = F.floor(
        epoch_micros(hour_start(F.col("event_ts"))) / _HOUR_MICROS
    ).alias("hour")
    events = read_table(spark, data_dir, "activity_log").filter(
        F.col("event_ts").isNotNull()
    )
    deduplicated = events.select(
        "event_id", normalize_event_type().alias("kind"), epoch_hour
    ).distinct()
    hourly_counts = ScratchTable(
        deduplicated.groupBy("kind", "hour").count(),
        "hours",
        first=F.min("hour"),
        last=F.max("hour"),
    )
    first_hour, last_hour = (
        F.lit(hourly_counts.measures[bound]).cast("bigint")
        for bound in ("first", "last")
    )

    same_hour_window = Window.partitionBy("kind", "time_of_day").orderBy("hour")
    baseline = F.collect_list("event_count").over(
        same_hour_window.rowsBetween(-baseline_days, -1)
    )
    abs_deviations = F.transform(
        "baseline", lambda count: F.abs(count - F.col("expected"))
    )
    residual = F.col("event_count") - F.col("expected")
    threshold = tolerance * F.greatest("spread", F.lit(1))
    anomaly_label = (
        F.when(residual > threshold, "spike")
        .when(-residual > threshold, "drop")
        .otherwise("normal")
    )
    return (
        hourly_counts.rows.select("kind")
        .distinct()
        .withColumn(
            "hour",
            F.explode(F.sequence(first_hour, F.least(first_hour + 23, last_hour))),
        )
        .withColumn("hour", F.explode(F.sequence("hour", last_hour, F.lit(24))))
        .unionByName(hourly_counts.rows, allowMissingColumns=True)
        .withColumn("time_of_day", F.pmod("hour", F.lit(24)))
        .repartition("kind", "time_of_day")
        .groupBy("kind", "time_of_day", "hour")
        .agg(F.zeroifnull(F.sum("count")).alias("event_count"))
        .withColumn("baseline", baseline)
        .filter(F.size("baseline") == baseline_days)
        .withColumn("expected", _median(F.col("baseline"), baseline_days))
        .withColumn("spread", _median(abs_deviations, baseline_days))
        .withColumn(
            "hour_start", from_instant(F.timestamp_micros(F.col("hour") * _HOUR_MICROS))
        )
        .select(
            "kind",
            "hour_start",
            "event_count",
            "expected",
            "spread",
            anomaly_label.alias("verdict"),
        )
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2
