"""Order line fact table, flattened from checkout baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.baskets import entry_value
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.text import normalize_currency_code
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.sources.dated import DatedTable
from tillhouse.sources.tables import read_table


def basket_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every basket entry as an order line enriched with product attributes.

    The table is written to ``<output_dir>/order_lines``, partitioned by order date, and returned.
    """
    output_dir = output_dir or new_scratch_path(spark, "basket-facts")
    checkouts = read_table(spark, data_dir, "checkouts")
    products = read_table(spark, data_dir, "products")
    return load_order_lines(checkouts, products, f"{output_dir}/order_lines")


def load_order_lines(checkouts: DataFrame, products: DataFrame, path: str) -> DataFrame:
    """Overwrite the date partitions present in ``checkouts`` and return the full table."""
    lines = build_order_lines(checkouts, products)
    table = DatedTable(
        lines.sparkSession, path, lines.schema.toNullable().toDDL(), "order_date"
    )
    order_dates = checkouts.select(F.col("placed_ts").cast("date").alias("order_date"))
    table.replace_dates(lines, table.dates_in(order_dates))
    return table.read().select(*lines.columns)


def build_order_lines(checkouts: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per basket entry, flagging invalid ones as 'incomplete' or 'unknown_sku'."""
    entries = checkouts.select(
        "*", F.posexplode("basket").alias("position", "entry")
    ).select(
        "checkout_id",
        (F.col("position") + 1).alias("entry_number"),
        F.col("placed_ts").cast("date").alias("order_date"),
        normalize_currency_code().alias("currency"),
        "shipping.market",
        "entry.sku",
        "entry.quantity",
        entry_value(F.col("entry")).cast(MONEY_TYPE).alias("line_value"),
    )
    product_lookup = products.select(
        "sku", "brand", "category_id", F.lit(True).alias("is_listed")
    )
    status = (
        F.when(F.col("sku").isNull() | F.col("line_value").isNull(), "incomplete")
        .when(F.col("is_listed"), "ok")
        .otherwise("unknown_sku")
    )
    enriched_entries = lookup_join(entries, product_lookup, ["sku"])
    return enriched_entries.select(
        *entries.columns, "brand", "category_id", status.alias("status")
    )
