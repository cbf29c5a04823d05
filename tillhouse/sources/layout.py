"""Shared helpers for reading and writing file-based tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.runtime import files
from tillhouse.runtime.sizes import fits_one_task


def partitioned_writer(df: DataFrame, partition_by: str) -> DataFrameWriter:
    """Return a writer that partitions by ``partition_by`` and produces few, evenly sized files.

    The rebalance hint lets AQE split a large partition across tasks. Small inputs are
    hash-partitioned instead, as AQE would leave one task to write every directory sequentially.
    """
    if fits_one_task(df):
        repartitioned_df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_by
        )
    else:
        repartitioned_df = df.hint("rebalance", partition_by)
    return repartitioned_df.write.partitionBy(partition_by)


def check_replaceable(spark: SparkSession, path: str, partition_by: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything but ``partition_by`` partitions."""
    unexpected = [
        name
        for name in files.list_names(spark, path)
        if not name.startswith(f"{partition_by}=")
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not a table by {partition_by}: it holds {unexpected[0]}"
        )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can prune from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: str, **options: str
) -> DataFrame:
    """Read Parquet data from ``folders``, or return an empty DataFrame if none are given."""
    if not folders:
        return empty_table(spark, schema)
    return spark.read.schema(schema).options(**options).parquet(*folders)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned Parquet table at ``path`` with ``df`` and read it back."""
    spark = df.sparkSession
    unexpected = [
        name for name in files.list_names(spark, path) if not name.startswith("part-")
    ]
    if unexpected:
        raise FileExistsError(f"{path} is not a plain table: it holds {unexpected[0]}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def list_files_in_row_order(spark: SparkSession, path: str) -> list[str]:
    """List the part files of a single write to ``path``, ordered by task and then file counter."""

    def parse_part_numbers(name: str) -> list[int]:
        return [
            int(number) for number in re.match(r"part-(\d+)-.*-c(\d+)\.", name).groups()
        ]

    return [
        f"{path}/{name}"
        for name in sorted(files.list_names(spark, path), key=parse_part_numbers)
    ]
