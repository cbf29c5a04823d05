"""Survival analysis of the time from first purchase to repeat purchase."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.sources.tables import read_table


def repeat_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of time to a buyer's second purchase date, per market.

    Each account is assigned to the market of its first checkout. Accounts with no repeat purchase
    are ``censored`` at the latest checkout date overall and count as ``at_risk`` only until then.
    """
    checkouts = read_table(spark, data_dir, "checkouts")
    order_date = F.col("placed_ts").cast("date")
    censor_date = checkouts.select(F.max(order_date)).scalar()
    first_market = F.min_by("shipping.market", F.struct("placed_ts", "checkout_id"))
    repeat_date = F.get("days", 1)
    duration = F.date_diff(F.coalesce(repeat_date, censor_date), F.get("days", 0))

    # The date range bounds the size of each account's date set and each market's window partition.
    asc_window, desc_window = (
        Window.partitionBy("market").orderBy(sort_fn("duration_days"))
        for sort_fn in (F.asc, F.desc)
    )
    at_risk = F.sum(F.col("repeated") + F.col("censored")).over(desc_window)
    survival = F.product(1 - F.col("repeated") / F.col("at_risk")).over(asc_window)
    return (
        checkouts.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            first_market.alias("market"),
            F.sort_array(F.collect_set(order_date)).alias("days"),
        )
        .select(
            "market",
            duration.alias("duration_days"),
            repeat_date.isNotNull().alias("repeats"),
        )
        .groupBy("market", "duration_days")
        .agg(
            F.count_if("repeats").alias("repeated"),
            F.count_if(~F.col("repeats")).alias("censored"),
        )
        .select(
            "market", "duration_days", at_risk.alias("at_risk"), "repeated", "censored"
        )
        .withColumn("survival", survival)
    )
