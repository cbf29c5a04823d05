"""Monthly compaction of an event table's small files into fewer, sorted files."""

import math
from collections import defaultdict
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.events import received_date
from tillhouse.operators.ordered import BLOCK, GlobalRangePartitioner
from tillhouse.runtime import files
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.session import run_concurrently
from tillhouse.sources.dated import DatedTable
from tillhouse.sources.layout import list_files_in_row_order, read_folders
from tillhouse.sources.once import write_once
from tillhouse.sources.tables import SCHEMAS, read_table

_EVENTS_SCHEMA = SCHEMAS["activity_log"]
_SORT_COLUMNS = "account_id", "event_id"
_SMALL_FILE_ROWS = 50_000


class CompactionError(RuntimeError):
    """A month's compacted files failed checksum validation and were not committed."""


class CompactingEventTable:
    """Event table stored as small, date-partitioned files in ``<folder>/small`` until compacted.

    A month's compacted files are committed by writing a pointer file to ``<folder>/months``. The
    original files are left in place, so in-flight readers are unaffected.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        schema = f"{_EVENTS_SCHEMA}, received_date date"
        self._small = DatedTable(spark, f"{folder}/small", schema, "received_date")

    def store(self, events: DataFrame) -> None:
        """Write ``events`` to the table unless it is already populated."""
        write_fn = partial(self._small.replace_all, maxRecordsPerFile=_SMALL_FILE_ROWS)
        write_once(
            events.select("*", received_date()), f"{self._folder}/stored", write_fn
        )

    def compact(self, max_file_rows: int) -> None:
        """Rewrite each uncompacted month, sorted by account and event ID."""
        pending = self._small_dates(self._compacted())
        counts = self._small.row_counts(
            [day for days in pending.values() for day in days]
        )
        rewrites = [
            partial(
                self._rewrite,
                month,
                days,
                sum(counts.get(d, 0) for d in days),
                max_file_rows,
            )
            for month, days in pending.items()
        ]
        run_concurrently(self._spark, rewrites)

    def read(self) -> DataFrame:
        """Return all events. ``file_number`` and ``row_position`` are null until compaction."""
        compacted_paths = self._compacted()
        dates = [
            day for days in self._small_dates(compacted_paths).values() for day in days
        ]
        compacted_df = read_folders(
            self._spark, list(compacted_paths.values()), _EVENTS_SCHEMA
        )
        if compacted_paths:
            number = F.substring_index("_metadata.file_name", ".", 1).cast("int")
            location = {
                "file_number": number,
                "row_position": F.col("_metadata.row_index") + 1,
            }
            compacted_df = compacted_df.withColumns(location)
        null_location = dict.fromkeys(("file_number", "row_position"), F.lit(None))
        pending_df = self._small.read(dates).drop("received_date")
        events = pending_df.withColumns(null_location).unionByName(
            compacted_df, allowMissingColumns=True
        )
        month = F.trunc(received_date(), "month").alias("received_month")
        number = F.col("file_number").cast("int")
        position = F.col("row_position").cast("bigint")
        return events.select(month, number, position, *pending_df.columns)

    def _rewrite(
        self, month: date, dates: list[date], total: int, max_file_rows: int
    ) -> None:
        """Compact, validate and commit one month.

        Each task gets about one file's worth of rows, keeping the file count below twice the
        minimum.
        """
        rows = self._small.read(dates).drop("received_date")
        observation = Observation()
        relative_path = f"data/{month}-{uuid4().hex}"
        folder = f"{self._folder}/{relative_path}"
        num_partitions = math.ceil(total / max_file_rows)
        # Salt with the source file name so heavily duplicated keys can be split across tasks.
        salted = rows.withColumn("_origin", F.xxhash64("_metadata.file_name"))
        partitioner = GlobalRangePartitioner(
            salted, [*_SORT_COLUMNS, "_origin"], total, num_partitions
        )
        blocks = partitioner.with_blocks(
            salted.observe(observation, *_checksum_metrics(rows))
        )
        partitioned = blocks.select(*rows.columns, BLOCK).repartitionById(
            num_partitions, F.col(BLOCK)
        )
        sorted_df = partitioned.drop(BLOCK).sortWithinPartitions(*_SORT_COLUMNS)
        sorted_df.write.option("maxRecordsPerFile", max_file_rows).parquet(folder)
        for number, part_file in enumerate(
            list_files_in_row_order(self._spark, folder), 1
        ):
            files.publish(self._spark, part_file, f"{folder}/{number:06}.parquet")
        output_checksum = _fingerprint(
            read_folders(self._spark, [folder], _EVENTS_SCHEMA)
        )
        # Retried tasks are double-counted in observed metrics, so re-read the source on a mismatch.
        if (
            output_checksum.asDict() != observation.get
            and output_checksum != _fingerprint(rows)
        ):
            raise CompactionError(f"{folder} does not hold the rows of {month:%Y-%m}")
        files.write_text(self._spark, f"{self._folder}/months/{month}", relative_path)

    def _compacted(self) -> dict[date, str]:
        pointer_dir = f"{self._folder}/months"
        return {
            date.fromisoformat(month): (
                f"{self._folder}/{files.read_text(self._spark, f'{pointer_dir}/{month}')}"
            )
            for month in files.list_names(self._spark, pointer_dir)
        }

    def _small_dates(self, compacted_paths: dict[date, str]) -> dict[date, list[date]]:
        dates_by_month = defaultdict(list)
        for day in self._small.dates():
            if (month := day.replace(day=1)) not in compacted_paths:
                dates_by_month[month].append(day)
        return dates_by_month


def activity_table_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_file_rows: int = 1_000_000,
) -> DataFrame:
    """Write the event log as small files, compact by month, and return rows with file locations."""
    table = CompactingEventTable(
        spark, output_dir or new_scratch_path(spark, "compaction")
    )
    table.store(read_table(spark, data_dir, "activity_log"))
    table.compact(max_file_rows)
    return table.read()


def _fingerprint(rows: DataFrame) -> Row:
    return rows.agg(*_checksum_metrics(rows)).first()


def _checksum_metrics(rows: DataFrame) -> list[Column]:
    """Return row count and hash sum aggregates. Null flags are hashed as xxhash64 skips nulls."""
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(20,0)"
    )
    return [F.count("*").alias("rows"), F.sum(row_hash).alias("hashes")]
