import random
import struct
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import make_input_df, rows_of
from tillhouse.session import overridden
from tillhouse.sources.exports import FORMATS, read_export, write_export

TEXTS = [
    None,
    "null",
    "NULL",
    "\\N",
    "NaN",
    "é😀\u2028\x85",
    "\ufeffx",
    "long " * 30_000,
]
TEXTS += [
    "".join(parts)
    for size in range(4)
    for parts in product('a ",\n\r\\\t\0#', repeat=size)
]
TIMESTAMPS = [None, datetime.min, datetime.max, datetime(1582, 10, 10)]
TIMESTAMPS += [datetime(2024, 3, 10, 2, 30, 0, 1)]
PRICES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -0.0,
    5e-324,
    2e23,
    0.1 + 0.2,
]


def make_orders_df(spark, num_rows):
    rng = random.Random(1)
    prices = PRICES + [struct.unpack("d", rng.randbytes(8))[0] for _ in TEXTS]
    rows = [
        dict(
            o_orderkey=key,
            o_orderstatus=text,
            o_totalprice=prices[key],
            o_orderdate=rng.choice(TIMESTAMPS),
            o_orderpriority=text,
        )
        for key, text in enumerate(TEXTS[:num_rows])
    ]
    return make_input_df(spark, "orders", rows).withColumn(
        "year", F.year("o_orderdate")
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip(spark, tmp_path, file_format):
    source_df = make_orders_df(spark, len(TEXTS))
    write_export(source_df, str(tmp_path), file_format, "year")
    exported_df = read_export(spark, str(tmp_path), file_format, source_df.schema)
    assert list(map(repr, rows_of(exported_df))) == list(map(repr, rows_of(source_df)))


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_export(make_orders_df(spark, 1), str(tmp_path), "csv", "year")
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_rerun_overwrites_previous_and_partial_exports(spark, tmp_path):
    write_export(make_orders_df(spark, 50), str(tmp_path), "csv", "year")
    (tmp_path / "year=1234").mkdir()
    (tmp_path / "year=1234" / "part-0.csv").write_text('header\n1,"cut off')
    source_df = make_orders_df(spark, 1)
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_export(source_df, str(tmp_path), "csv", "year")
    assert rows_of(
        read_export(spark, str(tmp_path), "csv", source_df.schema)
    ) == rows_of(source_df)
