"""A date-partitioned Parquet table with idempotent writes."""

import secrets
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import files
from tillhouse.session import run_concurrently
from tillhouse.sources.layout import (
    check_replaceable,
    empty_table,
    partitioned_writer,
    read_folders,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"

Dates = Collection[date | None]


@dataclass(frozen=True)
class DatedTable:
    """A single-writer table at ``path``, partitioned by ``date_column`` (part of ``schema``)."""

    spark: SparkSession
    path: str
    schema: str
    date_column: str

    def dates(self) -> Dates:
        """Return the dates that have a partition directory."""
        values = (
            name.partition("=")[2] for name in files.list_names(self.spark, self.path)
        )
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def dates_in(self, rows: DataFrame) -> Dates:
        """Return the distinct dates in ``rows``. Low cardinality makes them safe to collect."""
        return {row[0] for row in rows.select(self.date_column).distinct().collect()}

    def row_counts(self, dates: Dates) -> dict[date | None, int]:
        """Return the row count of each non-empty partition in ``dates``, using Parquet footers."""
        # Aggregate pushdown needs the V2 reader. Use a new session to avoid affecting other reads.
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        df = replace(self, spark=session).read(dates)
        return dict(df.groupBy(self.date_column).count().collect())

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the whole table, or only ``dates`` without listing files in other partitions."""
        if dates is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            paths = sorted(map(self._folder, self._stored(dates)))
        return read_folders(self.spark, paths, self.schema, basePath=self.path)

    def append_new(self, rows: DataFrame, id_column: str, dates: Dates) -> None:
        """Append the ``rows`` whose ID is not yet stored. All rows must fall within ``dates``.

        An ID must always map to the same date, since only the partitions in ``dates`` are checked.
        A retry after a failure, even mid-commit, appends exactly the missing rows.
        """
        new_df = rows.join(self.read(dates).select(id_column), id_column, "left_anti")
        # With the default attempt ID, the commit would include leftover output of a killed write.
        writer = partitioned_writer(new_df, self.date_column).option(
            _ATTEMPT_ID_KEY, secrets.randbits(31)
        )
        writer.mode("append").parquet(self.path)

    def replace_all(self, rows: DataFrame, **options: int) -> None:
        """Overwrite the whole table with ``rows``, passing ``options`` to the writer."""
        check_replaceable(self.spark, self.path, self.date_column)
        self._overwrite(rows, "static", **options)

    def replace_dates(self, rows: DataFrame, dates: Dates = ()) -> None:
        """Overwrite only the date partitions present in ``rows``.

        Partitions listed in ``dates`` but absent from ``rows`` are truncated.
        """
        existing_dates = self._stored(dates)
        dates_to_truncate = (
            existing_dates.difference(self.dates_in(rows)) if existing_dates else ()
        )
        self._overwrite(rows, "dynamic")
        for day in dates_to_truncate:
            empty_df = empty_table(self.spark, self.schema).drop(self.date_column)
            empty_df.write.mode("overwrite").parquet(self._folder(day))

    def copy_dates_from(self, source: "DatedTable", dates: Dates) -> None:
        """Overwrite the partitions in ``dates`` with the corresponding data from ``source``.

        Each date is written in its own partition directory, so a failure leaves no rows elsewhere.
        """
        source_dates = source._stored(dates)

        def copy_partition(day: date | None) -> None:
            df = read_folders(
                self.spark, [source._folder(day)] * (day in source_dates), self.schema
            )
            df.drop(self.date_column).write.mode("overwrite").parquet(self._folder(day))

        run_concurrently(self.spark, [partial(copy_partition, day) for day in dates])

    def _overwrite(self, rows: DataFrame, scope: str, **options: int) -> None:
        writer = partitioned_writer(rows, self.date_column).option(
            "partitionOverwriteMode", scope
        )
        writer.options(**options).mode("overwrite").parquet(self.path)

    def _stored(self, dates: Dates) -> set[date | None]:
        partition_paths = {
            f"{self.path}/{name}" for name in files.list_names(self.spark, self.path)
        }
        return {day for day in dates if self._folder(day) in partition_paths}

    def _folder(self, day: date | None) -> str:
        return f"{self.path}/{self.date_column}={day or _NULL_PARTITION}"
