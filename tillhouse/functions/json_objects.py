"""Strict parsing of JSON objects with untrusted keys and value types.

``from_json`` alone is too permissive: it parses ``7`` and ``"7"`` as the same string and ignores
trailing content after the first value. Two preprocessing steps address this:

* Every string in the input is tagged with a space after its opening quote. A *raw value*, as
  returned here, is therefore either a tag-prefixed decoded string or the JSON text of another type.
* The input is parsed as the first element of an array, followed by a sentinel with an untagged
  key that tagged input cannot forge. Finding the sentinel in second position proves that the
  input was exactly one value.

Spark's parser rejects numbers of over 1,000 digits, keys of about 50,000 characters and nesting
about 1,000 levels deep, as the JSON standard allows. Such input is treated as a non-object.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = " "
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``text`` for :func:`get_json_member`; return null unless it is one valid object."""
    return _parse(text, f"struct<{_build_fields_ddl(keys)}, end: string>")


def get_json_member(parsed: Column, key: str) -> Column:
    """Return the last raw value for ``key``, or null if it is missing or JSON null."""
    return parsed[_TAG + key]


def json_members(text: Column) -> Column:
    """Return one (key, raw value) struct per distinct key, or null if ``text`` is not an object."""
    entries = F.map_entries(_parse(text, "map<string, string>"))
    return F.transform(
        F.transform(F.array(entries), _deduplicate_keys)[0],
        lambda entry: F.struct(
            _untag(entry["key"]).alias("key"), entry["value"].alias("value")
        ),
    )


def as_string(raw: Column) -> Column:
    """Return the decoded string, or null if the value is not a string."""
    return F.when(raw.startswith(_TAG), _untag(raw))


def as_int(raw: Column) -> Column:
    """Parse a 32-bit integer with no fraction or exponent; return null for anything else."""
    return F.when(raw.rlike(r"\A-?[0-9]+\z"), raw.try_cast("int"))


def as_object(raw: Column, keys: Sequence[str]) -> Column:
    """Parse a nested object for :func:`get_json_member`; return null for any other type."""
    return F.when(
        raw.startswith("{"), F.from_json(raw, f"struct<{_build_fields_ddl(keys)}>")
    )


def array_length(raw: Column) -> Column:
    """Return the array length, or null if the value is not an array."""
    return F.when(raw.startswith("["), F.json_array_length(raw))


def _build_fields_ddl(keys: Sequence[str]) -> str:
    return ", ".join(f"`{_TAG}{key.replace('`', '``')}`: string" for key in keys)


def _tag(text: Column) -> Column:
    """Insert the tag after the opening quote of every JSON string.

    Without escaped quotes, a plain replace is enough: a space after a closing quote is harmless.
    """
    regex_tagged = F.regexp_replace(text, _STRING_PATTERN, f'"{_TAG}$1')
    all_quotes_tagged = F.replace(text, F.lit('"'), F.lit(f'"{_TAG}'))
    return F.when(text.contains('\\"'), regex_tagged).otherwise(all_quotes_tagged)


def _untag(tagged: Column) -> Column:
    return F.substr(tagged, F.lit(len(_TAG) + 1))


def _parse(text: Column, object_type: str) -> Column:
    wrapped = F.concat(F.lit('{"items":['), _tag(text), F.lit(',{"end":""}]}'))
    parsed = F.from_json(
        wrapped, f"items array<{object_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )
    return F.transform(F.array(parsed), _extract_single_object)[0]


def _extract_single_object(parsed: Column) -> Column:
    items = parsed["items"]
    return F.when(
        parsed["corrupt"].isNull() & F.get(items, 1)["end"].isNotNull(), items[0]
    )


def _deduplicate_keys(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last occurrence. Sort only if a key repeats."""

    def keep_first_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda x, i: ~x["key"].eqNullSafe(F.get(sorted_entries, i - 1)["key"]),
        )

    indexed = F.transform(
        entries,
        lambda entry, i: F.struct(entry["key"].alias("key"), -i, entry.alias("entry")),
    )
    deduplicated = F.transform(F.array(F.sort_array(indexed)), keep_first_per_key)[0][
        "entry"
    ]
    keys = entries["key"]
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )
