"""Tests for the executor-side word tokenizer against a regex reference."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import lower_ascii
from tillhouse.llm.parcels import pack_buckets, unpack_column
from tillhouse.llm.words import (
    ALPHANUMERIC_TOKEN_PATTERN,
    WHITESPACE_TOKEN_PATTERN,
    Words,
    iter_chunk_slices,
)

TEXTS = st.lists(
    st.none() | st.text("aAbZ09_ -\t\n\r\x0b\x00\x1c\xa0Éé😀", max_size=40), max_size=8
)


@pytest.mark.parametrize(
    "pattern", [WHITESPACE_TOKEN_PATTERN, ALPHANUMERIC_TOKEN_PATTERN]
)
@settings(max_examples=200)
@given(texts=TEXTS)
def test_tokens_match_regex_and_map_one_to_one_to_hashes(pattern, texts):
    words = Words.of(pa.array(texts, pa.string()), pattern)
    expected = [re.findall(pattern, lower_ascii(text)) for text in texts]
    tokens = words.spellings(np.arange(len(words.starts))).cast(pa.string()).to_pylist()
    assert words.counts.tolist() == list(map(len, expected))
    assert tokens == [token for text_tokens in expected for token in text_tokens]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))


def test_hash_depends_on_every_byte_of_long_word():
    variants = [
        "a" * position + "b" + "a" * (2999 - position) for position in range(3000)
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 3000


def test_chunking_does_not_split_texts():
    texts = pa.array(["a" * 5000, None, "b", "c" * 900, ""])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts, 1500)] == [
        (0, 1),
        (1, 3),
        (3, 5),
    ]


def test_packed_buckets_round_trip():
    packed = pa.table(
        pack_buckets(np.array([700, 2, 700, 2, 5]), values=np.arange(5.0))
    )
    assert packed["bucket"].to_pylist() == [2, 5, 700]
    assert unpack_column(packed, "values", np.float64).tolist() == [1, 3, 4, 0, 2]
