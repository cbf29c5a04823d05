"""Compare the JSON parsers with Python's. All inputs are synthetic and most are malformed."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tillhouse.functions.json_objects import (
    array_length,
    as_int,
    as_object,
    as_string,
    json_members,
    parse_json_object,
    get_json_member,
)

TEXTS = [
    ' {"a" : "x\\"y\\\\", "b": {"a": "deep"}, "c": [1, {"a": []}]}\n',
    '{"a":1,"a":"two","b":null,"b":{"a":1,"a":"last"}}',
    '{"a":-0,"\\u0062":{"\\u0061":"\\ud83d\\ude00"},"end":"","corrupt":1,"":2}',
    '{"a":[[],{},"]"],"b":"{\\"a\\":\\"text\\"}","A":true,"$1":"$1"}',
    *[
        f'{{"a":{number}}}'
        for number in "2147483647 -2147483648 2147483648 1.0 1e2 1e999".split()
    ],
    *[f'{{"a":{number}}}' for number in "01 +1 .5 1. NaN Infinity 0x1 tru".split()],
    *[
        '{"a":""}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"z":"\\u12"}',
        "{a:1}",
        '{"a":1/**/}',
        "\ufeff{}",
    ],
    *[
        "{}{}",
        "{},{}",
        "{}]}",
        '{},{"end":""}]}',
        "[{}]",
        '"{}"',
        "null",
        "7",
        "",
        " ",
        "{}\x00",
    ],
    '{"a":"' + 'long \\"text\\" ' * 20_000 + '"}',
    '{"a":"' + 'cut \\"off\\" ' * 20_000,
]


def reject(constant):
    raise ValueError(constant)


def parse(text):
    try:
        value = json.loads(text, parse_constant=reject)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def value_if_type(expected_type, value):
    return value if type(value) is expected_type else None


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(1)
    mutated_texts = []
    for text in [TEXTS[0], TEXTS[1], TEXTS[3]] * 1000:
        position = rng.randrange(len(text))
        replacement = rng.choice(["", *"{}[]\",:\\ 1s'"])
        mutated_texts.append(
            text[:position] + replacement + text[position + rng.randrange(3) :]
        )
    return spark.createDataFrame(
        [(text,) for text in TEXTS + mutated_texts], "text string"
    )


def test_typed_members_match_python_parser(texts):
    parsed_df = texts.withColumn("parsed", parse_json_object(F.col("text"), ["a", "b"]))
    a = get_json_member(F.col("parsed"), "a")
    b = get_json_member(F.col("parsed"), "b")
    nested_col = as_string(get_json_member(as_object(b, ["a"]), "a"))
    typed_cols = [as_string(a), as_int(a), array_length(a), nested_col]
    for text, is_malformed, *actual in parsed_df.select(
        "text", F.isnull("parsed"), *typed_cols
    ).collect():
        document = parse(text)
        assert is_malformed == (document is None), text
        value = (document or {}).get("a")
        nested_object = value_if_type(dict, (document or {}).get("b")) or {}
        assert actual == [
            value_if_type(str, value),
            value if type(value) is int and -(2**31) <= value < 2**31 else None,
            len(value) if type(value) is list else None,
            value_if_type(str, nested_object.get("a")),
        ], text


def test_json_members_match_python_parser(texts):
    for text, members in texts.select("text", json_members(F.col("text"))).collect():
        document = parse(text)
        if document is None:
            assert members is None, text
        else:
            expected = sorted((key, value is None) for key, value in document.items())
            assert (
                sorted((key, value is None) for key, value in members) == expected
            ), text


def test_duplicate_key_in_large_object_keeps_last_value(spark):
    text = (
        "{"
        + "".join(f'"k{number % 50_000}":{number},' for number in range(50_001))
        + '"z":0}'
    )
    (members,) = spark.range(1).select(json_members(F.lit(text))).first()
    assert len(members) == 50_001 and dict(members)["k0"] == "50000"


@pytest.mark.parametrize(
    ("text_of", "accepted", "refused"),
    [
        (lambda n_digits: '{"a":' + "1" * n_digits + "}", 1000, 1200),
        (lambda depth: '{"a":' + "[" * depth + "]" * depth + "}", 990, 1200),
        (lambda length: '{"' + "k" * length + '":1}', 49_000, 60_000),
    ],
)
def test_enforces_parser_limits(spark, text_of, accepted, refused):
    is_parsed_cols = (
        json_members(F.lit(text_of(size))).isNotNull() for size in (accepted, refused)
    )
    assert tuple(spark.range(1).select(*is_parsed_cols).first()) == (True, False)
