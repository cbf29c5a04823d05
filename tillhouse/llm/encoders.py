"""A common interface to public tokenizers that reports each token's character offsets."""

import base64
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

# Pre-tokenization regex that public byte-level BPE tokenizers apply before merging bytes.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_RUN_LENGTH = 1 << 14
_OVERLONG_RUN = re.compile(
    rf"(?<!\S)\S{{{_MAX_RUN_LENGTH}}}|(?<!\s)\s{{{_MAX_RUN_LENGTH}}}"
)


class EncodedText(NamedTuple):
    """Token ``ids`` with their character offsets: ``starts`` (inclusive), ``ends`` (exclusive)."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Encoder(Protocol):
    """A tokenizer with added control tokens. ``specials`` holds all special tokens, keyed by id."""

    specials: dict[int, str]

    def encode(self, text: str) -> EncodedText:
        """Tokenize a non-empty text, encoding each special string as a single token."""

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids into text."""


def load_encoder(
    vocabulary: str, control_tokens: Sequence[str], split_pattern: str
) -> Encoder:
    """Load an encoder from ``tokenizers`` JSON, or ``tiktoken`` ranks and a ``split_pattern``."""
    if vocabulary.lstrip().startswith("{"):
        return _JsonEncoder(vocabulary, control_tokens)
    return _RankEncoder(vocabulary, control_tokens, split_pattern)


class _JsonEncoder:
    """Wrapper for any ``tokenizers`` model that disables the steps that would shift offsets."""

    def __init__(self, vocabulary: str, control_tokens: Sequence[str]) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.add_special_tokens(list(control_tokens))
        tokenizer.post_processor = None
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self.specials = {
            token_id: token.content
            for token_id, token in added_tokens.items()
            if token.special
        }

    def encode(self, text: str) -> EncodedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return EncodedText(
            np.array(encoding.ids, np.int32), *np.array(encoding.offsets).T
        )

    def decode(self, ids: Sequence[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)


class _RankEncoder:
    """Byte-level BPE encoder. Tokens are contiguous, so offsets are derived from their lengths."""

    def __init__(
        self, vocabulary: str, control_tokens: Sequence[str], split_pattern: str
    ) -> None:
        fields = vocabulary.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        self.specials = dict(enumerate(control_tokens, 1 + max(ranks.values())))
        special_ids = {token: token_id for token_id, token in self.specials.items()}
        self._bpe = Encoding(
            "chat",
            pat_str=split_pattern,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        self._any_control = re.compile(f"({'|'.join(map(re.escape, control_tokens))})")
        self._n_bytes = np.zeros(self._bpe.n_vocab, np.int64)
        self._n_bytes[list(ranks.values())] = list(map(len, ranks))
        self._n_bytes[list(special_ids.values())] = [
            len(token.encode()) for token in special_ids
        ]

    def encode(self, text: str) -> EncodedText:
        encoded_chunks = [
            self._bpe.encode_to_numpy(s, allowed_special="all")
            for s in self._pieces(text)
        ]
        ids = np.concatenate(encoded_chunks).view(np.int32)
        byte_lengths = self._n_bytes[ids]
        byte_ends = np.cumsum(byte_lengths)
        is_char_start = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        char_counts = np.cumsum(is_char_start)
        return EncodedText(
            ids, char_counts[byte_ends - byte_lengths] - 1, char_counts[byte_ends - 1]
        )

    def decode(self, ids: Sequence[int]) -> str:
        return self._bpe.decode(ids)

    def _pieces(self, text: str) -> Iterator[str]:
        """Yield the whole text, or chunks of it if it contains an overlong word or whitespace run.

        Such runs would otherwise stall or overflow the tokenizer.
        """
        segments = self._any_control.split(text) if len(text) > _MAX_RUN_LENGTH else []
        overlong_flags = [
            len(s) > _MAX_RUN_LENGTH and _OVERLONG_RUN.search(s) for s in segments
        ]
        if not any(overlong_flags):
            yield text
            return
        for segment, is_overlong in zip(segments, overlong_flags):
            chunk_size = _MAX_RUN_LENGTH if is_overlong else len(text)
            yield from (
                segment[i : i + chunk_size] for i in range(0, len(segment), chunk_size)
            )
