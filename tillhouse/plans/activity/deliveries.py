"""Delivery quality metrics for the event collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import micros_between
from tillhouse.functions.events import is_within_clock_tolerance, received_date
from tillhouse.sources.tables import read_table


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, future-dated and null-timestamp events per arrival date.

    The windowed streaming jobs exclude the last three categories, so an increase in them means
    that streaming results are diverging from batch results.
    """
    delay = micros_between(F.col("event_ts"), F.col("received_ts"))
    return (
        read_table(spark, data_dir, "activity_log")
        .groupBy("event_id", "event_ts", "received_ts")
        .agg(F.count("*").alias("deliveries"))
        .groupBy(received_date())
        .agg(
            F.count("*").alias("event_count"),
            F.sum(F.col("deliveries") - 1).alias("copy_count"),
            F.count_if(~is_within_clock_tolerance() & (delay > 0)).alias("late_count"),
            F.count_if(~is_within_clock_tolerance() & (delay < 0)).alias("early_count"),
            F.count_if(delay.isNull()).alias("untimed_count"),
            F.max(delay).alias("longest_delay_micros"),
        )
    )
