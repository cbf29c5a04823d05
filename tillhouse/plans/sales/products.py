"""Product sales reports: daily trends, promotion performance and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.baskets import is_sale, entries_without_prices
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.series import IS_FILLER, forward_fill_days
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.sources.tables import read_table


def extract_sale_lines(checkouts: DataFrame) -> DataFrame:
    """Return one row per basket entry with a SKU and positive quantity, plus its checkout keys."""
    return (
        checkouts.withColumn("entry", F.explode(entries_without_prices()))
        .filter(is_sale(F.col("entry")))
        .select("checkout_id", "account_id", "placed_ts", "entry.sku", "entry.quantity")
    )


def product_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily units since each SKU's first sale, with a 7-day average and weekly change."""
    checkouts = read_table(spark, data_dir, "checkouts")
    sale_date = F.col("placed_ts").cast("date")
    daily_sales = (
        extract_sale_lines(checkouts)
        .groupBy("sku", sale_date.alias("sale_date"))
        .agg(F.sum("quantity").alias("units"))
    )
    sku_window = Window.partitionBy("sku").orderBy("sale_date")
    return (
        forward_fill_days(
            daily_sales,
            ["sku"],
            "sale_date",
            checkouts.select(F.max(sale_date)).scalar(),
        )
        .withColumn("units", F.when(F.col(IS_FILLER), 0).otherwise(F.col("units")))
        .select(
            "sku",
            "sale_date",
            "units",
            F.avg("units")
            .over(sku_window.rowsBetween(-6, Window.currentRow))
            .alias("avg_7d"),
            (F.col("units") - F.lag("units", 7).over(sku_window)).alias("week_change"),
        )
    )


def promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units sold, checkouts and accounts for each promoted product during its promotion.

    When promotions overlap, a sale is attributed in full to each of them.
    """
    promotions = read_table(spark, data_dir, "promotions").drop("discount_pct")
    sale_lines = extract_sale_lines(read_table(spark, data_dir, "checkouts"))
    placed_ts = F.col("placed_ts")
    ends_ts = F.col("ends_ts")
    # Each checkout has one account, so a two-stage aggregation yields both distinct counts
    # while reducing the row count at each stage.
    promotion_metrics = (
        lookup_join(sale_lines, promotions, ["sku"], "inner")
        .filter(
            (placed_ts >= F.col("starts_ts"))
            & (ends_ts.isNull() | (placed_ts < ends_ts))
        )
        .groupBy("promo_id", "account_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.count_distinct("checkout_id").alias("checkouts"),
        )
        .groupBy("promo_id")
        .agg(
            F.sum("units").alias("units"),
            F.sum("checkouts").alias("checkout_count"),
            F.count("account_id").alias("account_count"),
        )
    )
    return (
        promotions.select("promo_id", "sku")
        .join(promotion_metrics, "promo_id", "left")
        .fillna(0)
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    A lift above 1 means that they are bought together more often than expected by chance.
    """
    skus = F.array_distinct(F.filter(entries_without_prices(), is_sale)["sku"])
    baskets = (
        read_table(spark, data_dir, "checkouts")
        .select(
            F.col("checkout_id").alias("set_id"), evaluate_once(skus).alias("items")
        )
        .filter(F.size("items") > 0)
    )
    baskets_table = ScratchTable(baskets, "baskets")
    basket_count = float(baskets_table.count)
    lift = (
        F.col("pair_count")
        * basket_count
        / (F.col("count_a").cast("double") * F.col("count_b"))
    )
    pairs = frequent_pairs(baskets_table.rows, min_baskets).withColumn("lift", lift)
    return pairs.withColumnsRenamed({"item_a": "sku_a", "item_b": "sku_b"})
