"""Order exports for downstream systems."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import FORMATS, read_export, write_export
from tillhouse.sources.tables import read_table


def orders_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all orders as Parquet, CSV and JSON, partitioned by year, and read the rows back.

    Exports are written to ``<output_dir>/<format>/order_year=<year>``; a rerun overwrites them.
    """
    output_dir = output_dir or new_scratch_path(spark, "orders-export")
    orders = read_table(spark, data_dir, "orders")
    orders_with_year = orders.select(F.year("o_orderdate").alias("order_year"), "*")

    def export(file_format: str) -> DataFrame:
        path = f"{output_dir}/{file_format}"
        write_export(orders_with_year, path, file_format, "order_year")
        exported = read_export(spark, path, file_format, orders_with_year.schema)
        return exported.select(F.lit(file_format).alias("file_format"), "*")

    exports = run_concurrently(
        spark, [partial(export, file_format) for file_format in FORMATS]
    )
    return reduce(DataFrame.unionByName, exports)
