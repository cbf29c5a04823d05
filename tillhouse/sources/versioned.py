"""A keyed, merge-on-read Parquet table with atomic batch upserts.

The table consists of a base layer and delta layers, each containing only the rows that one batch
inserted or updated. A batch writes its layer, then publishes a small commit file listing all
layers. Readers use the latest commit, so partial or failed batches are never visible. The layers
are periodically compacted into a new base.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import flag_matches, join_on
from tillhouse.operators.ranking import latest_per_key
from tillhouse.runtime import files
from tillhouse.sources.layout import read_folders

DEFAULT_MAX_LAYERS = 16

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer versioned table at ``path``.

    The primary key is ``key`` plus the ``within_key`` columns. A batch triggers compaction when
    the number of layers would exceed ``max_layers``.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    within_key: Sequence[str] = ()
    max_layers: int = DEFAULT_MAX_LAYERS

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        commit_files = files.list_names(self.spark, f"{self.path}/commits")
        return sorted(int(name.removesuffix(".json")) for name in commit_files)

    def read(self) -> DataFrame:
        """Return a snapshot as of the latest commit. Later batches do not affect the result."""
        return self._resolve(self._layers(self.batches()))

    def upsert(self, batch_id: int, changes_df: DataFrame, merge_fn: Merge) -> None:
        """Upsert ``changes_df`` as batch ``batch_id``, unless that batch is already committed.

        ``merge_fn`` receives the union of the changes and the existing rows for their keys, and
        returns the new rows for those keys. Rows are inserted or updated, never deleted. Key
        matching is null-safe.
        """
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"batch {batch_id} cannot follow batch {committed_ids[-1]}"
            )

        layers = self._layers(committed_ids)
        existing_df = self._resolve(layers)
        if layers:
            flagged_df = flag_matches(
                existing_df, changes_df, [self.key], "_touched", null_safe=True
            )
            existing_df = flagged_df.filter("_touched").drop("_touched")
        merged_df = merge_fn(
            existing_df.unionByName(changes_df, allowMissingColumns=True)
        ).select(existing_df.columns)
        delta_df = join_on(
            merged_df, existing_df, existing_df.columns, "anti", null_safe=True
        )
        layers.append(self._write(batch_id, delta_df))
        if len(layers) > self.max_layers:
            layers = [self._write(batch_id, self._resolve(layers))]
        files.write_text(
            self.spark, f"{self.path}/commits/{batch_id}.json", json.dumps(layers)
        )

    def _layers(self, committed_ids: list[int]) -> list[str]:
        if not committed_ids:
            return []
        return json.loads(
            files.read_text(self.spark, f"{self.path}/commits/{committed_ids[-1]}.json")
        )

    def _write(self, batch_id: int, df: DataFrame) -> str:
        layer_dir = f"data/{batch_id}-{uuid4().hex}"
        df.write.parquet(f"{self.path}/{layer_dir}")
        return layer_dir

    def _resolve(self, layers: list[str]) -> DataFrame:
        """Return the latest version of each row. The base is not shuffled if deltas are small."""
        paths = [f"{self.path}/{layer_dir}" for layer_dir in layers]
        base_df = read_folders(self.spark, paths[:1], self.schema)
        deltas = [
            read_folders(self.spark, [path], self.schema).withColumn(
                "_layer", F.lit(index)
            )
            for index, path in enumerate(paths[1:])
        ]
        if not deltas:
            return base_df
        primary_key = [self.key, *self.within_key]
        deltas = reduce(DataFrame.union, deltas)
        unchanged_df = join_on(
            base_df, deltas.select(primary_key), primary_key, "anti", null_safe=True
        )
        return unchanged_df.unionByName(
            latest_per_key(deltas, primary_key, ["_layer"]).drop("_layer")
        )
