"""Helpers for running streaming jobs on a live feed or a replay of the stored event log.

A streaming job is a function that takes a feed and an output directory and returns unstarted
writers. Checkpoints are stored in that directory, so a restarted job resumes where it left off.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.runtime import files
from tillhouse.runtime.sizes import input_bytes
from tillhouse.session import is_local_master, overridden, shuffle_partitions
from tillhouse.sources.once import write_once
from tillhouse.streaming.feed import EventFeed

StreamJob = Callable[[EventFeed, str], Sequence[DataStreamWriter]]

# Merging sessions before the shuffle reduces a hot account to a few rows per task.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# RocksDB keeps state off-heap, and changelog checkpointing persists only state changes.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On local disk, the default checkpoint file manager spawns processes for every rename, and Hadoop
# already checksums every file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_BYTES_PER_STATE_PARTITION = 32 * 2**20
_MIN_BYTES_PER_STATE_PARTITION = 2 * 2**20
_BACKFILL = "backfill"


def checkpointed_writer(df: DataFrame, output_dir: str, name: str) -> DataStreamWriter:
    """Return a stream writer that checkpoints to ``<output_dir>/checkpoints/<name>``."""
    return df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    )


def table_writer(df: DataFrame, output_dir: str, table_name: str) -> DataStreamWriter:
    """Return an exactly-once Parquet writer that appends to ``<output_dir>/<table_name>``."""
    writer = checkpointed_writer(df, output_dir, table_name)
    return writer.format("parquet").option("path", f"{output_dir}/{table_name}")


def start(
    job: StreamJob,
    feed: EventFeed,
    output_dir: str,
    settings: Mapping[str, str] | None = None,
    **trigger: str | bool,
) -> list[StreamingQuery]:
    """Start ``job`` with a trigger such as ``processingTime="1 minute"``.

    ``settings`` apply only to this job's queries, which copy the configuration at startup. The
    module defaults are applied the same way, unless already set on the session.
    """
    spark, writers = feed.spark, job(feed, output_dir)
    defaults = dict(_STREAM_DEFAULTS)
    if not is_local_master(spark.sparkContext.master):
        defaults |= CLUSTER_DEFAULTS
    elif files.is_local(spark, output_dir):
        defaults |= _LOCAL_DISK_DEFAULTS
    base_settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    with overridden(spark, base_settings | dict(settings or {})):
        return [writer.trigger(**trigger).start() for writer in writers]


def process_available(
    job: StreamJob,
    feed: EventFeed,
    output_dir: str,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all data that has arrived since ``job`` last ran, then stop."""
    queries = start(job, feed, output_dir, settings, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    job: StreamJob,
    events_df: DataFrame,
    output_dir: str,
    *,
    close: bool = True,
    **feed_options: int,
) -> EventFeed:
    """Run ``job`` over stored events in arrival order, using a feed at ``<output_dir>/feed``.

    A single query processes them in bounded micro-batches, sized by ``feed_options``. An
    interrupted replay resumes from its checkpoint. If ``close`` is true, the feed is closed to
    flush all pending results; otherwise the job can continue with live deliveries.
    """
    spark = events_df.sparkSession
    feed = EventFeed(spark, f"{output_dir}/feed", **feed_options)

    def deliver_backfill(df: DataFrame) -> None:
        if not feed.has(_BACKFILL):
            feed.deliver(df, _BACKFILL)

    write_once(events_df, f"{output_dir}/replayed", deliver_backfill)
    if close:
        feed.close()
    num_partitions = _state_partition_count(spark, input_bytes(events_df))
    process_available(
        job, feed, output_dir, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
    return feed


def _state_partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Size the partition count to the input, since each one commits state files in every batch."""
    required_partitions = math.ceil(size_bytes / _BYTES_PER_STATE_PARTITION)
    target_parallelism = min(
        spark.sparkContext.defaultParallelism,
        2 + size_bytes // _MIN_BYTES_PER_STATE_PARTITION,
    )
    return min(shuffle_partitions(spark), max(required_partitions, target_parallelism))
