"""Normalization of free-text fields in the source feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_currency_code(currency: Column | str = "currency") -> Column:
    """Trim and uppercase a currency code."""
    return F.upper(F.trim(currency))


def normalize_search_term(text: Column | str) -> Column:
    """Lowercase a search term and trim and collapse its whitespace, preserving accents."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))
