"""Partitioned Parquet, CSV and JSON exports that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.layout import check_replaceable

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": _TIMESTAMP_OPTIONS | _CSV_OPTIONS,
    "json": _TIMESTAMP_OPTIONS,
}
FORMATS = tuple(_FORMAT_OPTIONS)

# Multiline CSV files are not splittable, so cap the file size.
_ROWS_PER_FILE = 2_000_000


def write_export(df: DataFrame, path: str, file_format: str, partition_by: str) -> None:
    """Write ``df`` partitioned by ``partition_by``, overwriting any previous export.

    Each task writes its own rows, which avoids a shuffle and keeps hot keys spread across tasks.
    In CSV, null is written as an empty field and an empty string as ``""``.
    """
    check_replaceable(df.sparkSession, path, partition_by)
    df.write.save(
        path,
        format=file_format,
        mode="overwrite",
        partitionBy=partition_by,
        partitionOverwriteMode="static",
        maxRecordsPerFile=_ROWS_PER_FILE,
        **_FORMAT_OPTIONS[file_format],
    )


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read an export, failing on malformed records instead of converting them to nulls."""
    reader = spark.read.schema(schema).options(
        mode="FAILFAST", **_FORMAT_OPTIONS[file_format]
    )
    if file_format == "csv":
        # Spark reads both empty fields and strings equal to nullValue ("" by default) as null.
        reader = reader.option("nullValue", uuid4().hex)
    return reader.load(path, format=file_format).select(*schema.names)
