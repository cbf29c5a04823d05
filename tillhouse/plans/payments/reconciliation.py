"""Reconciliation of payments against orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.baskets import basket_total
from tillhouse.functions.money import MONEY_TYPE, sum_amounts
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans.payments.settlement_files import parse_lines
from tillhouse.sources.tables import read_table


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders as settled, unpaid, underpaid or overpaid, and flag unmatched payments.

    Invalid lines are ignored. Payments are deduplicated by reference, keeping the latest line.
    """
    lines = parse_lines(read_table(spark, data_dir, "payment_lines"))
    payments = lines.filter(F.col("status") == "ok").select(
        "payment_ref", "line_id", "order_ref", "amount"
    )
    latest_payments = latest_per_key(payments, ["payment_ref"], ["line_id"]).select(
        "order_ref", "amount"
    )
    orders = read_table(spark, data_dir, "checkouts").select(
        "order_ref", basket_total().cast(MONEY_TYPE).alias("due")
    )
    due, paid = F.col("due"), F.col("paid")
    status = (
        F.when(due.isNull(), "unknown_order")
        .when(paid == due, "settled")
        .when(F.col("payment_count") == 0, "unpaid")
        .when(paid < due, "short")
        .otherwise("over")
    )
    # Union plus groupBy acts as a full outer join that pre-aggregates hot keys before the shuffle.
    return (
        orders.unionByName(latest_payments, allowMissingColumns=True)
        .groupBy("order_ref")
        .agg(
            F.max("due").alias("due"),
            F.count("amount").alias("payment_count"),
            sum_amounts("amount").alias("paid"),
        )
        .withColumn("status", status)
    )
