"""Customer retention and RFM metrics derived from orders."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import moment
from tillhouse.functions.money import MONEY_TYPE, price_in_cents, sum_cents
from tillhouse.operators.quantiles import values_at_positions
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.sources.tables import read_table

_MAX_SCORE = 5
# Maps each score to its underlying metric. Higher is better for all three.
_METRIC_BY_SCORE = {
    "recency_score": "last_day",
    "frequency_score": "order_count",
    "spend_score": "spend",
}


def customers_kept_lost_gained(
    spark: SparkSession, data_dir: str, first_year: int = 1996, second_year: int = 1997
) -> DataFrame:
    """Label customers as kept (ordered both years), lost (first only) or gained (second only)."""
    order_date = F.col("o_orderdate")
    in_first_year, in_second_year = (
        (order_date >= moment(date(year, 1, 1)))
        & (order_date < moment(date(year + 1, 1, 1)))
        for year in (first_year, second_year)
    )
    active_first = F.bool_or(in_first_year)
    active_second = F.bool_or(in_second_year)
    status = (
        F.when(active_first & active_second, "kept")
        .when(active_first, "lost")
        .otherwise("gained")
    )
    return (
        read_table(spark, data_dir, "orders")
        .filter(F.col("o_custkey").isNotNull() & (in_first_year | in_second_year))
        .groupBy("o_custkey")
        .agg(status.alias("movement"))
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1 plus the number of full quintiles of customers with a strictly lower value. That
    number equals the count of quintile upper bounds the customer exceeds, so four exact thresholds
    per metric replace three global sorts.
    """
    customers = ScratchTable(
        _compute_rfm_metrics(read_table(spark, data_dir, "orders")),
        "customer-measures",
        latest_day=F.max("last_day"),
    )
    metrics = customers.rows.select(
        *[F.col(name).cast(MONEY_TYPE) for name in _METRIC_BY_SCORE.values()]
    )
    quintiles = {
        f"fifth_{quintile}": partial(_quintile_end_position, quintile)
        for quintile in range(1, _MAX_SCORE)
    }
    bounds = values_at_positions(
        metrics.unpivot([], None, "measure", "value"), ["measure"], "value", quintiles
    )
    thresholds = {
        row["measure"]: [row[name] for name in quintiles] for row in bounds.collect()
    }

    def compute_score(metric: str) -> Column:
        exceeded = [
            (F.col(metric) > bound).cast("int") for bound in thresholds.get(metric, [])
        ]
        return sum(exceeded, F.lit(1))

    return customers.rows.select(
        "o_custkey",
        (F.lit(customers.measures["latest_day"]) - F.col("last_day")).alias(
            "recency_days"
        ),
        "order_count",
        "spend",
        *[
            compute_score(metric).alias(name)
            for name, metric in _METRIC_BY_SCORE.items()
        ],
    )


def _compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
        .withColumn("cents", F.zeroifnull(price_in_cents(F.col("o_totalprice"))))
        .groupBy("o_custkey")
        .agg(
            F.unix_date(F.max("o_orderdate").cast("date")).alias("last_day"),
            F.count("*").alias("order_count"),
            sum_cents(F.col("cents")).alias("spend"),
        )
    )


def _quintile_end_position(fifth: int, count: Column) -> Column:
    return F.ceil(count * fifth / _MAX_SCORE) - 1
