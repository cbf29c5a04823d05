"""A file-based streaming source over the event landing directory."""

import time
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import from_instant, to_instant
from tillhouse.functions.events import (
    CLOCK_TOLERANCE_HOURS,
    normalize_event_type,
    is_within_clock_tolerance,
)
from tillhouse.runtime import files
from tillhouse.session import shuffle_partitions
from tillhouse.sources.layout import list_files_in_row_order
from tillhouse.sources.tables import SCHEMAS

EVENT_TIME = "event_time"
DEFAULT_FILE_ROWS = 250_000

# Event time can lead or lag arrival time by the clock tolerance, so the delay must be twice that.
# The extra second is needed because Spark drops events that fall exactly on the watermark.
_WATERMARK_DELAY = f"{2 * CLOCK_TOLERANCE_HOURS} hours 1 second"
# Spark's watermark starts at the Unix epoch, so event time is shifted forward by over 1,970 years.
_EVENT_TIME_OFFSET = "INTERVAL 720000 DAYS"
_SCHEMA = f"{SCHEMAS['activity_log']}, ends_feed boolean"
_END = "end"
_END_OF_TIME = "TIMESTAMP '+20000-01-01 00:00:00Z'"
_MIN_BATCH_FILES = 16


class FeedClosedError(RuntimeError):
    """Raised when events are delivered to a closed feed, where queries would ignore them."""


def from_event_time(event_time: Column) -> Column:
    """Convert an ``EVENT_TIME`` value or window bound back to an unshifted ``timestamp_ntz``."""
    return from_instant(event_time) - F.expr(_EVENT_TIME_OFFSET)


def deduplicate_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on-time events, keeping ``columns`` and emitting each as the watermark passes it.

    Unlike ``dropDuplicates``, an aggregation collapses bursts of duplicates before the shuffle.
    The trade-off is waiting for the watermark, which windows and alerts must do anyway.
    """
    return events_df.groupBy(EVENT_TIME, "event_id", *columns).count().drop("count")


@dataclass(frozen=True)
class EventFeed:
    """Parquet event files under ``folder``, delivered in ``received_ts`` order by a single writer.

    Duplicates may arrive any time after the original. Regardless of backlog, a micro-batch reads
    at most ``batch_files`` files of ``file_rows`` rows, by default one per shuffle partition.
    """

    spark: SparkSession
    folder: str
    file_rows: int = DEFAULT_FILE_ROWS
    batch_files: int | None = None

    def has(self, delivery_name: str) -> bool:
        """Return whether a delivery with this name exists."""
        return files.exists(self.spark, f"{self.folder}/{delivery_name}")

    def deliver(self, events_df: DataFrame, delivery_name: str) -> None:
        """Atomically publish ``events_df`` under a new ``delivery_name``.

        Events are written in arrival order, so a micro-batch can end after any file without
        advancing the watermark past the remaining events.

        Raises:
            FeedClosedError: if the feed has been closed.
        """
        if self.has(_END):
            raise FeedClosedError(f"{self.folder} is closed")
        if delivery_name == _END or delivery_name.startswith(("_", ".")):
            raise ValueError(f"a delivery cannot be named {delivery_name}")
        # The input partition ID spreads a burst of events with the same received_ts across tasks.
        tagged_df = events_df.withColumn("_origin", F.spark_partition_id())
        repartitioned_df = tagged_df.repartitionByRange("received_ts", "_origin").drop(
            "_origin"
        )
        self._publish(
            repartitioned_df.sortWithinPartitions("received_ts"), delivery_name
        )

    def close(self) -> None:
        """Publish the end-of-feed sentinel so that queries flush all pending results."""
        if not self.has(_END):
            self._publish(self.spark.sql("SELECT true AS ends_feed"), _END)

    def events(self) -> DataFrame:
        """Return a stream of all delivered rows, with the event log schema."""
        return self._rows().filter(F.col("ends_feed").isNull()).drop("ends_feed")

    def timely_events(self) -> DataFrame:
        """Stream events within the clock tolerance, with ``kind`` and a watermarked ``EVENT_TIME``.

        The watermark delay ensures that the first delivery of an on-time event is never dropped.
        ``observe`` reports event counts in the query progress. It also stops Catalyst from
        pushing a job's filters below the watermark, so every event and the end-of-feed sentinel
        can advance the watermark, no matter how selective those filters are.
        """
        ends_feed = F.col("ends_feed")
        shifted_ts = F.col("event_ts") + F.expr(_EVENT_TIME_OFFSET)
        event_time = F.when(ends_feed, F.expr(_END_OF_TIME)).otherwise(
            to_instant(shifted_ts)
        )
        return (
            self._rows()
            .filter(ends_feed | is_within_clock_tolerance())
            .withColumn(EVENT_TIME, event_time)
            .withWatermark(EVENT_TIME, _WATERMARK_DELAY)
            .observe("feed", F.count("event_id").alias("timely_deliveries"))
            .filter(ends_feed.isNull())
            .withColumn("kind", normalize_event_type())
            .drop("ends_feed")
        )

    def _publish(self, df: DataFrame, delivery_name: str) -> None:
        """Publish ``df`` with modification times in row order, as Spark reads older files first."""
        staging_dir = f"{self.folder}/_draft-{uuid4().hex}"
        df.write.option("maxRecordsPerFile", self.file_rows).parquet(staging_dir)
        start_ms = max(
            time.time_ns() // 10**6,
            files.latest_modification_time(self.spark, self.folder) + 1,
        )
        for mtime_ms, path in enumerate(
            [*list_files_in_row_order(self.spark, staging_dir), staging_dir], start_ms
        ):
            files.set_modification_time(self.spark, path, mtime_ms)
        files.publish(self.spark, staging_dir, f"{self.folder}/{delivery_name}")

    def _rows(self) -> DataFrame:
        max_files = self.batch_files or max(
            _MIN_BATCH_FILES, shuffle_partitions(self.spark)
        )
        reader = self.spark.readStream.schema(_SCHEMA).option(
            "maxFilesPerTrigger", max_files
        )
        return reader.option("recursiveFileLookup", "true").parquet(self.folder)
