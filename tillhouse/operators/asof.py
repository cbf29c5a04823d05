"""As-of join: match each row to the most recent preceding row in another table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import KeyRangePartitioner


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    *,
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    inclusive: bool,
    drop_copies: bool = False,
) -> DataFrame:
    """Left join each row to the most recent preceding right row with the same key.

    Both sides are unioned into one timeline per key, and right-side values are forward-filled.
    This avoids a many-to-many join, so the work is linear in the number of rows per key. Null
    keys and timestamps never match.

    Args:
        left_order: the left side's timestamp column and row id column.
        right_order: the right side's timestamp column and a tie-breaker (highest value wins).
        inclusive: whether a right row with the same timestamp as the left row can match.
        drop_copies: whether to deduplicate identical left rows.
    """
    (left_time, left_id), (right_time, tie_breaker) = left_order, right_order
    value_cols = [name for name in right.columns if name not in key]
    left_events = left.withColumns({"_time": F.col(left_time), "_side": F.lit(0)})
    right_events = right.dropna(subset=[*key, right_time]).select(
        *key,
        *value_cols,
        F.col(right_time).alias("_time"),
        F.lit(-1 if inclusive else 1).alias("_side"),
    )
    timeline = left_events.unionByName(right_events, allowMissingColumns=True)
    partitioner = KeyRangePartitioner(
        timeline, key, ["_time", "_side", tie_breaker, left_id]
    )
    matched = partitioner.scan(
        timeline.distinct() if drop_copies else timeline,
        previous={"_match": F.when(F.col("_side") != 0, F.struct(*value_cols))},
    )
    return matched.filter(F.col("_side") == 0).select(*left.columns, "_match.*")
