"""Marker files that let reruns skip completed writes."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.runtime import files
from tillhouse.runtime.sizes import input_bytes


def write_once(
    df: DataFrame, marker_path: str, write_fn: Callable[[DataFrame], None]
) -> None:
    """Call ``write_fn`` with ``df`` unless a completion marker exists at ``marker_path``.

    The marker stores a fingerprint of the input files. Raises ``ValueError`` if they have
    changed, because skipping the write would silently lose rows.
    """
    spark = df.sparkSession
    input_manifest = "\n".join([str(input_bytes(df)), *sorted(df.inputFiles())])
    fingerprint = hashlib.sha256(input_manifest.encode()).hexdigest()
    if not files.exists(spark, marker_path):
        write_fn(df)
        files.write_text(spark, marker_path, fingerprint)
    elif files.read_text(spark, marker_path) != fingerprint:
        raise ValueError(
            f"{marker_path} was written for another input; use a new output folder"
        )
