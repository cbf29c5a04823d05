"""Aggregate reports on orders and line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import is_finite, price_in_cents, sum_cents
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import exact_percentiles
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.sources.tables import read_table

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line item count and gross value by return flag and line status.

    Prices are rounded to cents before summing, so the total does not depend on row order.
    Lines without a valid price are counted but do not contribute to the gross value.
    """
    return (
        read_table(spark, data_dir, "lineitem")
        .withColumn("cents", price_in_cents(F.col("l_extendedprice")))
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.count("*").alias("line_count"),
            sum_cents(F.col("cents")).alias("gross_value"),
        )
    )


def revenue_rollup_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order count and revenue by nation (level 0), region (level 1) and overall (level 3).

    Orders with no matching region are excluded. Totals are pre-aggregated before joining,
    so every join is on unique keys and no customer or nation can cause skew.
    """
    orders, customers, nations, regions = (
        read_table(spark, data_dir, name)
        for name in ("orders", "customer", "nation", "region")
    )
    totals = [
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").alias("revenue"),
    ]
    return (
        orders.withColumn("cents", price_in_cents(F.col("o_totalprice")))
        .groupBy("o_custkey")
        .agg(
            F.count("*").alias("order_count"),
            sum_cents(F.col("cents")).alias("revenue"),
        )
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .groupBy("c_nationkey")
        .agg(*totals)
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
        .join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
        .rollup("r_name", "n_name")
        .agg(F.grouping_id().cast("int").alias("grouping_level"), *totals)
        .select("grouping_level", "r_name", "n_name", "order_count", "revenue")
    )


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 of order value per market segment and year.

    Orders with an unknown customer or a missing date are grouped under a null segment or year.
    """
    orders = (
        read_table(spark, data_dir, "orders")
        .filter(is_finite(F.col("o_totalprice")))
        .select("o_custkey", F.year("o_orderdate").alias("order_year"), "o_totalprice")
    )
    segments = read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("o_custkey"), "c_mktsegment"
    )
    prices = lookup_join(orders, segments, ["o_custkey"]).drop("o_custkey")
    return exact_percentiles(
        ScratchTable(prices, "order-prices").rows,
        ["c_mktsegment", "order_year"],
        "o_totalprice",
        _PERCENTILES,
    ).withColumnRenamed("row_count", "order_count")
