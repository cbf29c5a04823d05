"""SparkSession creation and helpers for reading and overriding session configuration."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MIN_BLOCK_ROWS_KEY = "spark.tillhouse.minBlockRows"
_DEFAULT_MIN_BLOCK_ROWS = 20_000

# These settings do not affect results: every job also runs on an externally created session.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Spark's defaults are tuned for clusters. Local mode runs many small jobs on local files.
_LOCAL_MODE_DEFAULTS = {
    "spark.buffer.pageSize": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(map=_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_MODE_DEFAULTS if is_local_master(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local_master(master: str) -> bool:
    """Return whether ``master`` selects local mode, where all tasks run in the driver process."""
    return master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_block_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which work is worth splitting across tasks."""
    return int(spark.conf.get(MIN_BLOCK_ROWS_KEY, str(_DEFAULT_MIN_BLOCK_ROWS)))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in parallel in the caller's job group and return results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
