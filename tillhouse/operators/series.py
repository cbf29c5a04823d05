"""Daily time series. Keys have at most one row per date, so the date range bounds window sizes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IS_FILLER = "is_filler"


def forward_fill_days(
    daily_df: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    end_date: Column,
    step: int = 1,
) -> DataFrame:
    """Forward-fill each row until its key's next row, or through ``end_date`` for the last row.

    Filled rows are ``step`` days apart and have ``IS_FILLER`` set. ``end_date`` must not be
    earlier than any row's date.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*key_cols).orderBy(date_col))
    offsets = F.sequence(F.lit(0), F.datediff("_until", date_col), F.lit(step))
    return (
        daily_df.withColumn("_until", F.date_sub(next_date, 1))
        .withColumn("_until", F.coalesce("_until", end_date))
        .withColumn("_offset", F.explode(offsets))
        .withColumns(
            {date_col: F.date_add(date_col, "_offset"), IS_FILLER: F.col("_offset") > 0}
        )
        .drop("_until", "_offset")
    )


def rolling_distinct(
    df: DataFrame, value_col: str, date_col: str, window_days: Mapping[str, int]
) -> DataFrame:
    """Count distinct values over trailing windows for every date in the input's date range.

    ``window_days`` maps each output column to a window length. On any date, a value is counted via
    its latest occurrence, so an occurrence counts until the next one or until it leaves the window.
    Occurrences are first aggregated by date and that duration, and only the counts are exploded.
    """
    max_window_days = max(window_days.values())
    occurrences = df.select(value_col, date_col).distinct()
    days_to_next = F.datediff(
        F.lead(date_col).over(Window.partitionBy(value_col).orderBy(date_col)), date_col
    )
    intervals = occurrences.withColumn(
        "_reach", F.least(days_to_next, F.lit(max_window_days))
    )
    interval_counts = intervals.groupBy(date_col, "_reach").count()

    exploded = interval_counts.withColumn(
        "_age", F.explode(F.sequence(F.lit(0), F.col("_reach") - 1))
    )
    counts = exploded.groupBy(F.date_add(date_col, "_age").alias(date_col)).agg(
        *[
            F.sum(F.when(F.col("_age") < days, F.col("count"))).alias(name)
            for name, days in window_days.items()
        ]
    )
    date_spine = df.select(
        F.explode(F.sequence(F.min(date_col), F.max(date_col))).alias(date_col)
    )
    return date_spine.join(counts, date_col, "left").fillna(0, list(window_days))
