"""Tests for the CSV parsers. All input lines are synthetic and most are malformed."""

from datetime import datetime
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from tests.support import rows_of
from tillhouse.functions.csv_records import (
    amount_field,
    parse_csv_fields,
    timestamp_field,
)


def reference_csv_split(line):
    raw_fields = [""]
    for character in line:
        if character == "," and raw_fields[-1].count('"') % 2 == 0:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    fields = []
    for raw_field in raw_fields:
        field = raw_field[1:-1].replace('""', '"') if '"' in raw_field else raw_field
        if '"' in raw_field and raw_field != '"' + field.replace('"', '""') + '"':
            return None
        fields.append(field)
    return fields


def read(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(rows_of(df.select("text", parser(F.col("text")))))


def test_all_short_lines_match_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a",\n', repeat=length)
    ]
    for line, fields in read(
        spark, lambda text: parse_csv_fields(text, 2), lines
    ).items():
        expected = reference_csv_split(line)
        assert fields == (expected if expected and len(expected) == 2 else None), line


def test_parses_very_long_fields(spark):
    memo = 'a ""b"", \\' * 100_000
    valid, unclosed = f'x,"{memo}"', f'x,"{memo}'
    assert read(spark, lambda text: parse_csv_fields(text, 2), [valid, unclosed]) == {
        valid: ["x", memo.replace('""', '"')],
        unclosed: None,
    }


def test_parses_only_valid_timestamps(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
    ]
    invalid += [
        "0000-01-01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00\n",
        "",
    ]
    assert read(spark, timestamp_field, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parses_only_valid_amounts(spark):
    valid = {
        text: Decimal(text) for text in ("0.00", "-0.50", "007.10", "9999999999.99")
    }
    invalid = [
        "10000000000.00",
        "1.0",
        "1.000",
        ".50",
        "+1.00",
        " 1.00",
        "1.00\n",
        "١.٠٠",
        "1e2",
        "",
    ]
    assert read(spark, amount_field, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )
