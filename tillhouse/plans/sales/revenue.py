"""Daily revenue report pipeline, from raw feeds to the output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.baskets import basket_total
from tillhouse.functions.money import sum_amounts
from tillhouse.functions.text import normalize_currency_code
from tillhouse.operators.asof import asof_join
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.series import IS_FILLER, forward_fill_days
from tillhouse.plans.accounts.snapshot import is_delete
from tillhouse.runtime.scratch import ScratchTable, new_scratch_path
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_checked_table

_INPUT_TABLES = ("checkouts", "account_updates", "exchange_rates")


def daily_revenue_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily revenue in euros by account tier as of order time.

    Input schemas are validated before anything is written. The report overwrites
    ``<output_dir>/daily_revenue``, then is read back and returned.
    """
    inputs = run_concurrently(
        spark,
        [partial(read_checked_table, spark, data_dir, name) for name in _INPUT_TABLES],
    )
    output_dir = output_dir or new_scratch_path(spark, "revenue-report")
    path = f"{output_dir}/daily_revenue"
    report = revenue_by_tier(*inputs)
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def revenue_by_tier(
    checkouts: DataFrame, updates: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate euro revenue by order date and tier.

    Each checkout is rounded to cents. Checkouts without an exchange rate contribute 0.
    """
    orders = checkouts.select(
        "checkout_id",
        "account_id",
        "placed_ts",
        F.col("placed_ts").cast("date").alias("order_date"),
        normalize_currency_code().alias("currency"),
        basket_total().alias("total"),
    )
    return (
        _with_exchange_rate(_with_tier(orders, updates), rates)
        .groupBy("order_date", "tier")
        .agg(
            F.count("*").alias("checkout_count"),
            F.count_if(F.col("eur_rate").isNull()).alias("unconverted_count"),
            sum_amounts(F.round(F.col("total") * F.col("eur_rate"), 2)).alias(
                "revenue_eur"
            ),
        )
    )


def _with_tier(orders: DataFrame, updates: DataFrame) -> DataFrame:
    tiers = updates.select(
        "account_id",
        "changed_ts",
        "change_id",
        F.when(~is_delete(), F.col("tier")).alias("tier"),
    )
    joined_df = asof_join(
        orders,
        tiers,
        ["account_id"],
        left_order=("placed_ts", "checkout_id"),
        right_order=("changed_ts", "change_id"),
        inclusive=True,
    )
    guest_tier = F.when(F.col("account_id").isNull(), "guest")
    return joined_df.withColumn(
        "tier", F.coalesce(guest_tier, "tier", F.lit("unknown"))
    )


def _with_exchange_rate(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``eur_rate`` as of the order date, forward-filling rates to allow a lookup join."""
    quotes = rates.filter(F.col("eur_rate").isNotNull())
    max_rate_date = quotes.select(F.max("rate_date")).scalar()
    daily_rates = forward_fill_days(
        quotes, ["currency"], "rate_date", max_rate_date
    ).drop(IS_FILLER)
    orders_with_rate_date = orders.withColumn(
        "rate_date", F.least("order_date", max_rate_date)
    )
    return lookup_join(
        orders_with_rate_date,
        ScratchTable(daily_rates, "daily-rates").rows,
        ["currency", "rate_date"],
    )
