"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and gives Catalyst accurate size
statistics.
"""

import tempfile
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime import files
from tillhouse.session import is_local_master

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's checkpoint subdirectory."""
    app_dir = f"{_checkpoint_root(spark)}/tillhouse-{spark.sparkContext.applicationId}"
    return f"{app_dir}/{label}-{uuid4().hex}"


class ScratchTable:
    """A DataFrame materialized once to a path from :func:`new_scratch_path` and read back.

    Attributes:
        rows: the materialized DataFrame.
        count: the row count.
        measures: the value of each aggregate passed by keyword, observed during the write.
    """

    def __init__(self, rows: DataFrame, label: str, **measures: Column) -> None:
        spark = rows.sparkSession
        self._folder = new_scratch_path(spark, label)
        self._store_next = partial(ScratchTable, label=label, **measures)
        observation = Observation()
        aggregates = [measure.alias(name) for name, measure in measures.items()]
        observed_df = rows.observe(
            observation, F.count("*").alias("_count"), *aggregates
        )
        observed_df.write.parquet(self._folder)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)
        self.measures = observation.get
        self.count: int = self.measures.pop("_count")

    @property
    def folder(self) -> str:
        """The directory containing the table's Parquet files."""
        return self._folder

    def replaced_by(self, rows: DataFrame) -> "ScratchTable":
        """Materialize ``rows`` with the same label and measures, then discard this table."""
        next_table = self._store_next(rows)
        self.discard()
        return next_table

    def discard(self) -> None:
        """Delete this table's directory. ``rows`` must not be used afterwards."""
        fs, hadoop_path = files.resolve_hadoop_path(
            self.rows.sparkSession, self._folder
        )
        fs.delete(hadoop_path, True)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_master(sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
