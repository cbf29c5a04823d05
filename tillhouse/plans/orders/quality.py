"""Data quality rules for orders and their line items."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import is_finite
from tillhouse.operators.joins import salted_join
from tillhouse.operators.skew import find_hot_keys_for_each
from tillhouse.operators.validation import (
    find_failing_rows,
    flag_orphans,
    flag_duplicates,
    build_rule_report,
)
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_table


def order_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count orders and line items with orphaned foreign keys, duplicate keys or invalid values.

    Failing rows and the rules they violate are written to ``failed_orders`` and ``failed_lines``
    under ``output_dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "order-quality")
    order_report, line_report = run_concurrently(
        spark,
        [
            lambda: _validate_orders(spark, data_dir, f"{output_dir}/failed_orders"),
            lambda: _validate_lines(spark, data_dir, f"{output_dir}/failed_lines"),
        ],
    )
    return order_report.unionByName(line_report)


def _validate_orders(
    spark: SparkSession, data_dir: str, failures_path: str
) -> DataFrame:
    orders = read_table(spark, data_dir, "orders")
    customers = read_table(spark, data_dir, "customer").select("c_custkey")
    price = F.col("o_totalprice")
    rules = {
        "order_unknown_customer": F.col("o_custkey_unknown"),
        "order_bad_price": price.isNull() | ~is_finite(price) | (price < 0),
    }
    flagged_df = flag_orphans(orders, {"o_custkey": customers})
    return _validate_table(orders, flagged_df, rules, failures_path)


def _validate_lines(
    spark: SparkSession, data_dir: str, failures_path: str
) -> DataFrame:
    lines = read_table(spark, data_dir, "lineitem")
    orders = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("l_orderkey"), "o_orderkey", "o_orderdate"
    )
    parts = read_table(spark, data_dir, "part").select("p_partkey")
    suppliers = read_table(spark, data_dir, "supplier").select("s_suppkey")
    rules = {
        "line_unknown_order": F.col("o_orderkey").isNull(),
        "line_unknown_part": F.col("l_partkey_unknown"),
        "line_unknown_supplier": F.col("l_suppkey_unknown"),
        "line_repeated_key": F.col("is_repeated"),
        "line_ships_early": F.col("l_shipdate") < F.col("o_orderdate"),
    }
    line_key = ["l_orderkey", "l_linenumber"]
    parent_tables = {"l_suppkey": suppliers, "l_partkey": parts}
    keys = [["l_orderkey"], line_key, *([foreign_key] for foreign_key in parent_tables)]
    hot_order_keys, hot_line_keys, *hot_foreign_keys = find_hot_keys_for_each(
        lines, keys
    )
    flagged_df = flag_orphans(
        lines, parent_tables, **dict(zip(parent_tables, hot_foreign_keys))
    )
    flagged_df = salted_join(flagged_df, orders, ["l_orderkey"], "left", hot_order_keys)
    flagged_df = flag_duplicates(flagged_df, line_key, "is_repeated", hot_line_keys)
    return _validate_table(lines, flagged_df, rules, failures_path)


def _validate_table(
    source_df: DataFrame,
    flagged_df: DataFrame,
    rules: Mapping[str, Column],
    failures_path: str,
) -> DataFrame:
    observation = Observation()
    observed_df = flagged_df.observe(observation, F.count("*").alias("rows"))
    failures = find_failing_rows(observed_df, rules, source_df.columns)
    failures.write.mode("overwrite").parquet(failures_path)
    saved_failures = source_df.sparkSession.read.schema(failures.schema).parquet(
        failures_path
    )
    return build_rule_report(saved_failures, list(rules), observation.get["rows"])
