"""A top-down forecast of each brand's daily demand.

A single brand's daily sales are mostly noise, while shop-wide sales show clear weekly seasonality.
The forecast is therefore the shop's average units for that weekday times the brand's share of
total units. Both are weighted towards recent days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.periods import DEFAULT_CUTOFF
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.sales.products import extract_sale_lines
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.sources.tables import read_table

# Weights decay linearly from this value, by one per day of age, to a minimum of 1.
_LATEST_DAY_WEIGHT = 112


def brand_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, days: int = 14
) -> DataFrame:
    """Return each brand's forecast and actual units for ``days`` days starting at ``cutoff``."""
    products = read_table(spark, data_dir, "products").filter(
        F.col("brand").isNotNull()
    )
    sale_lines = extract_sale_lines(read_table(spark, data_dir, "checkouts")).select(
        "sku", "placed_ts", "quantity"
    )
    daily_units = ScratchTable(
        lookup_join(sale_lines, products.select("sku", "brand"), ["sku"], "inner")
        .groupBy("brand", F.col("placed_ts").cast("date").alias("day"))
        .agg(F.sum("quantity").alias("units")),
        "brand-days",
    ).rows
    horizon = F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(days - 1)))
    forecast_grid = (
        products.select("brand").distinct().withColumn("day", F.explode(horizon))
    )
    return (
        forecast_units(daily_units, forecast_grid, cutoff)
        .join(daily_units, ["brand", "day"], "left")
        .select(
            "brand",
            F.col("day").alias("forecast_date"),
            "forecast_units",
            F.zeroifnull("units").alias("actual_units"),
        )
    )


def forecast_units(
    daily_units: DataFrame, forecast_grid: DataFrame, cutoff: date
) -> DataFrame:
    """Forecast units for each brand and day in ``forecast_grid`` from ``units`` before ``cutoff``.

    A weekday with no sales history falls back to the shop's overall daily average.
    """
    weight = F.greatest(F.lit(1), _LATEST_DAY_WEIGHT - F.datediff(F.lit(cutoff), "day"))
    weighted_units = F.sum(weight * F.col("units"))
    avg_units = weighted_units / F.sum(weight)

    history = daily_units.filter(F.col("day") < F.lit(cutoff))
    daily_totals = history.groupBy("day").agg(F.sum("units").alias("units"))
    weekday_averages = daily_totals.groupBy(F.weekday("day").alias("weekday")).agg(
        avg_units.alias("usual")
    )
    brand_totals = history.groupBy("brand").agg(weighted_units.alias("brand_units"))

    brand_share = F.col("brand_units") / history.select(weighted_units).scalar()
    forecast = brand_share * F.coalesce(
        "usual", daily_totals.select(avg_units).scalar()
    )
    return (
        forecast_grid.withColumn("weekday", F.weekday("day"))
        .join(weekday_averages, "weekday", "left")
        .join(brand_totals, "brand", "left")
        .select("brand", "day", F.zeroifnull(forecast).alias("forecast_units"))
    )
