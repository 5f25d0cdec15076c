"""Vectorized word tokenization, token hashing and n-gram hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wreckon.llm.arrays import mix64, pack, concat_ranges, unpack

SPACE = ord(" ")

# Byte translation tables that lowercase A-Z and map word delimiters to a space.
_BYTES = [bytes([value]) for value in range(256)]
_WHITESPACE_TRANSLATION = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_PUNCTUATION_TRANSLATION = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower() for byte in _BYTES
)

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]+"
_SCRIPTS_WITHOUT_SPACES = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

# Base of the polynomial hash. Any large odd number works.
_NGRAM_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text i contains ``distinct[index[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every token in every text."""
        return hash_tokens(self.distinct)[self.index]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing A-Z and preserving punctuation."""
    return _tokenize(texts, _WHITESPACE_TRANSLATION)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, or characters for scripts without spaces."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    texts = pc.replace_substring_regex(texts, _SCRIPTS_WITHOUT_SPACES, r" \0 ")
    return _tokenize(texts, _PUNCTUATION_TRANSLATION)


def hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Return 64-bit hashes of non-empty tokens, deterministic across processes."""
    data, offsets = unpack(tokens)
    positions = concat_ranges(np.ones(len(tokens), np.int64), np.diff(offsets))
    return mix64(np.add.reduceat(mix64(positions << 8 | data), offsets[:-1]))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of `length` consecutive token hashes."""
    count = max(len(hashes) - length + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for shift in range(1, length):
        ngram_hashes *= _NGRAM_HASH_BASE
        ngram_hashes += hashes[shift : shift + count]
    return mix64(ngram_hashes)


def _tokenize(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    data, text_offsets = unpack(texts)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_token = normalized != SPACE
    follows_boundary = np.append(True, ~in_token)
    follows_boundary[text_offsets] = True
    is_start = in_token & follows_boundary[:-1]

    token_bytes = normalized[in_token]
    tokens = pack(
        token_bytes, np.append(np.flatnonzero(is_start[in_token]), len(token_bytes))
    )
    encoded = tokens.dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_start), text_offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
