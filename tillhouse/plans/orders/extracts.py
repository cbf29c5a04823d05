"""Order extracts filtered by date, line item presence, or total price."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import moment
from tillhouse.functions.money import is_finite
from tillhouse.operators.ranking import top_rows, top_rows_per_key
from tillhouse.sources.tables import read_table


def orders_date_extract(
    spark: SparkSession,
    data_dir: str,
    start: date = date(1997, 1, 1),
    end: date = date(1998, 1, 1),
    columns: Sequence[str] = ("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"),
) -> DataFrame:
    """Return ``columns`` for orders placed from ``start`` (inclusive) to ``end`` (exclusive)."""
    order_date = F.col("o_orderdate")
    orders = read_table(spark, data_dir, "orders")
    return orders.filter(
        (order_date >= moment(start)) & (order_date < moment(end))
    ).select(*columns)


def orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order that has at least one line item."""
    return _join_orders_to_lines(spark, data_dir, "left_semi")


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that have no line items."""
    return _join_orders_to_lines(spark, data_dir, "left_anti")


def top_orders_overall(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` orders by price, breaking ties by lowest order key."""
    top_orders = top_rows(
        _read_priced_orders(spark, data_dir), _order_by_price_desc(), k, "price_rank"
    )
    return top_orders.select(
        "price_rank", "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"
    )


def top_orders_per_customer(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return each customer's top ``k`` orders by price, breaking ties by lowest order key."""
    orders = _read_priced_orders(spark, data_dir).filter(F.col("o_custkey").isNotNull())
    top_orders = top_rows_per_key(
        orders, ["o_custkey"], _order_by_price_desc(), k, "price_rank"
    )
    return top_orders.select("o_custkey", "price_rank", "o_orderkey", "o_totalprice")


def _join_orders_to_lines(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    # Deduplicate the join keys first so that orders with many line items cannot skew the join.
    line_keys = read_table(spark, data_dir, "lineitem").select("l_orderkey").distinct()
    return (
        read_table(spark, data_dir, "orders")
        .join(line_keys, F.col("o_orderkey") == F.col("l_orderkey"), how)
        .select(
            "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate"
        )
    )


def _read_priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders").filter(
        is_finite(F.col("o_totalprice"))
    )


def _order_by_price_desc() -> list[Column]:
    return [F.desc("o_totalprice"), F.asc("o_orderkey")]
