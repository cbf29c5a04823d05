"""Exact column statistics for any table with a flat schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.clock import epoch_micros

_DIGEST_LENGTH = 64


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and distinct counts, mode frequency and max string length.

    The table is scanned once. Grouping by (column, value) distributes a column of any cardinality
    across all tasks and lets partial aggregation collapse hot values before the shuffle.
    """
    cells = [_encode_cell(position, field) for position, field in enumerate(df.schema)]
    value_counts = (
        df.select(F.inline(F.array(*cells)))
        .groupBy("position", "number", "text")
        .count()
    )
    zero_counts = df.sparkSession.range(len(cells), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("count")
    )

    is_null = F.col("number").isNull() & F.col("text").isNull()
    is_string = [isinstance(field.dataType, StringType) for field in df.schema]
    max_length = F.when(
        F.get(F.lit(is_string), "position"), F.max("number").cast("int")
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.get(F.lit(df.columns), "position").alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.when(is_null, 0).otherwise(F.col("count"))).alias("top_count"),
            max_length.alias("max_length"),
        )
        .drop("position")
    )


def _encode_cell(position: int, field: StructField) -> Column:
    """Encode a value as a number where lossless, which is cheaper to group, or else as text.

    For strings, ``number`` holds the length, and long values are replaced by their SHA-256 hash.
    """
    value = F.col(f"`{field.name}`")
    number = text = F.lit(None)
    if isinstance(field.dataType, IntegralType):
        number = value
    elif isinstance(field.dataType, TimestampNTZType):
        number = epoch_micros(value)
    elif isinstance(field.dataType, TimestampType):
        number = F.unix_micros(value)
    elif isinstance(field.dataType, StringType):
        number = F.length(value)
        text = F.when(number > _DIGEST_LENGTH, F.sha2(value, 256)).otherwise(value)
    else:
        text = value
    return F.struct(
        F.lit(position).alias("position"),
        number.cast("bigint").alias("number"),
        text.cast("string").alias("text"),
    )
