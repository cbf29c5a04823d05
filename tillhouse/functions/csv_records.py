"""Strict parsing of single CSV records.

``from_csv`` repairs malformed quoting and pads short records, which would hide the lines that
must be quarantined. The patterns use possessive quantifiers to avoid backtracking and recursion
on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_AMOUNT_PATTERN = r"\A-?[0-9]{1,10}\.[0-9]{2}\z"


def parse_csv_fields(line: Column, count: int) -> Column:
    """Parse a record into unquoted fields; return null unless it has ``count`` valid fields.

    A valid field either contains no double quotes or is fully quoted, with inner quotes doubled.
    Backslashes are treated literally and whitespace is preserved.
    """
    well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}\z"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    fields = F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )
    return F.when(well_formed, fields)


def timestamp_field(field: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; return null if the format or value is invalid."""
    return F.when(field.rlike(_TIMESTAMP_PATTERN), field.try_cast("timestamp_ntz"))


def amount_field(field: Column) -> Column:
    """Parse a decimal amount; return null if the format is invalid.

    The format is an optional minus sign, one to ten digits, a decimal point and two digits.
    """
    return F.when(field.rlike(_AMOUNT_PATTERN), field.try_cast("decimal(12,2)"))


def text_field(field: Column) -> Column:
    """Return the field unchanged, or null if it is empty."""
    return F.when(field != "", field)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
