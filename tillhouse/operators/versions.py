"""Build slowly changing dimension (SCD Type 2) versions from a change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import KeyRangePartitioner


def mark_versions(
    changes: DataFrame,
    partitioner: KeyRangePartitioner,
    tracked_cols: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """Add ``version_number`` and ``valid_to`` to the changes that start a new version.

    ``changes`` has one row per key and timestamp, and ``partitioner`` orders it by that timestamp.
    A change starts a version if none is open or any of ``tracked_cols`` differs from the open one,
    using null-safe equality. The next version or delete closes it. Other changes are kept with
    nulls in both columns, since a late-arriving change can cause them to start a version.
    """
    (timestamp_col,) = partitioner.order
    with_state = changes.withColumn(
        "_state", F.when(~is_delete, F.struct(*tracked_cols))
    )
    with_previous = partitioner.scan(
        with_state, previous={"_before": F.struct("_state")}
    )
    state_changed = ~F.col("_state").eqNullSafe(F.col("_before._state"))
    starts_version = state_changed & ~is_delete
    versioned = partitioner.scan(
        with_previous,
        totals={"version_number": starts_version.cast("bigint")},
        following={"valid_to": F.when(state_changed, F.col(timestamp_col))},
    )
    version_cols = [
        F.when(starts_version, F.col(name)).alias(name)
        for name in ("version_number", "valid_to")
    ]
    return versioned.select(*changes.columns, *version_cols)
