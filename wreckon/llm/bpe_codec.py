"""Speculative byte-level BPE: tokenize each word greedily, then verify the result.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of
its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Greedy longest
matching and pair verification are both vectorized across all words. Only words with an invalid
pair fall back to sequential merging.
"""

import heapq
import json
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wreckon.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack,
    concat_ranges,
    unpack,
)
from wreckon.llm.pretokenizer import Pretokenizer

WORD_CACHE_SIZE = 1 << 17
MAX_CACHED_WORD_BYTES = 32

ID_TYPE = np.dtype("<u4")
_NO_MERGE_RANK = np.iinfo(np.int32).max


class BpeVocabulary(NamedTuple):
    """Token bytes indexed by id, merges as ``left, right, result`` rows, and added token ids."""

    tokens: list[bytes]
    merges: np.ndarray
    added: dict[str, int]


def parse_vocabulary(tokenizer_json: str) -> BpeVocabulary:
    """Parse tokenizers library JSON, rejecting unsupported options that would change the ids."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pretokenizer["add_prefix_space"]
        or not pretokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")

    ids = model["vocab"]
    char_to_byte = _byte_alphabet()
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = [b""] * (1 + max(chain(ids.values(), added.values())))
    for text, token_id in (ids | added).items():
        tokens[token_id] = (
            text.encode() if text in added else bytes(map(char_to_byte.get, text))
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    return BpeVocabulary(tokens, np.array(merges, np.int64).reshape(-1, 3), added)


def _byte_alphabet() -> dict[str, int]:
    """Map the characters of the byte-level alphabet to byte values.

    Visible Latin-1 bytes represent themselves. The rest are assigned code points from U+0100.
    """
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return printable | {chr(256 + i): byte for i, byte in enumerate(remapped)}


class BpeEncoder:
    def __init__(self, vocabulary: BpeVocabulary):
        self._pretokenizer = Pretokenizer(vocabulary.added)
        self._added = {
            text.encode(): (token_id,) for text, token_id in vocabulary.added.items()
        }
        self._merges = _MergeTable(vocabulary)
        self._trie = _Trie(vocabulary.tokens, self._merges.reachable_tokens())
        self._remembered_merge = lru_cache(WORD_CACHE_SIZE)(self._merge)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, packed as little-endian unsigned 32-bit integers."""
        words, text_offsets = self._pretokenizer.split(texts)
        encoded = words.dictionary_encode()
        ids, starts, counts = self._encode_words(encoded.dictionary)
        word_idx = encoded.indices.to_numpy()
        flat_ids = ids.astype(ID_TYPE)[
            concat_ranges(starts[word_idx], counts[word_idx])
        ]
        return pack(
            flat_ids,
            ID_TYPE.itemsize * lengths_to_offsets(counts[word_idx])[text_offsets],
        )

    def speculate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return greedy token ids, per-word offsets and a mask of words that fail verification."""
        ids, offsets = self._trie.greedy_tokens(*unpack(words))
        word_idx = offsets_to_segment_ids(offsets)
        pairs = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[
            word_idx[pairs[~self._merges.compatible(ids[pairs], ids[pairs + 1])]]
        ] = True
        return ids, offsets, needs_fallback

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count."""
        greedy_ids, offsets, needs_fallback = self.speculate(words)
        needs_fallback |= np.asarray(
            pc.is_in(words, pa.array(list(self._added), pa.binary()))
        )
        exact_ids = [
            (
                self._remembered_merge
                if len(word) <= MAX_CACHED_WORD_BYTES
                else self._merge
            )(word)
            for word in words.filter(needs_fallback).to_numpy(zero_copy_only=False)
        ]
        starts = offsets[:-1].copy()
        counts = np.diff(offsets)
        counts[needs_fallback] = list(map(len, exact_ids))
        starts[needs_fallback] = (
            len(greedy_ids) + lengths_to_offsets(counts[needs_fallback])[:-1]
        )
        return (
            np.append(greedy_ids, np.fromiter(chain.from_iterable(exact_ids), int)),
            starts,
            counts,
        )

    def _merge(self, word: bytes) -> tuple[int, ...]:
        return self._added.get(word) or self._merges.apply(word)


class BpeDecoder:
    def __init__(self, vocabulary: BpeVocabulary):
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        data, offsets = unpack(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("Packed token ids take four bytes each.")
        clipped_ids = np.minimum(data.view(ID_TYPE), len(self._tokens) - 1)
        token_bytes, token_offsets = unpack(self._tokens.take(clipped_ids))
        texts = pack(
            token_bytes, token_offsets[offsets // ID_TYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class _VectorizedIntMap:
    """An integer-to-integer map with vectorized lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: int):
        self._keys = pd.Index(keys)
        self._values = np.append(values, default)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


class _MergeTable:
    """BPE merge rules indexed by rank.

    `_born` holds the rank of the merge that creates each token, or -1 for single-byte tokens.
    """

    def __init__(self, vocabulary: BpeVocabulary):
        self._size = len(vocabulary.tokens)
        self._left, self._right, self._result = vocabulary.merges.T
        ranks = np.arange(len(self._result))
        self._born = np.full(self._size, -1)
        self._born[self._result] = ranks
        max_input_ranks = np.maximum(self._born[self._left], self._born[self._right])
        if (self._born[self._result] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, after those of its parts."
            )

        pair_keys = self._left * self._size + self._right
        self._ranks = _VectorizedIntMap(pair_keys, ranks, _NO_MERGE_RANK)
        self._rank_of = dict(zip(pair_keys.tolist(), ranks.tolist()))
        self._result_of = self._result.tolist()
        self._byte_ids = [vocabulary.tokens.index(bytes([byte])) for byte in range(256)]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, min_rank=_NO_MERGE_RANK
    ) -> np.ndarray:
        """Check, for each pair, that no merge ranked below `min_rank` crosses the token boundary.

        The merges that created the two tokens are undone in reverse order. At each step, the two
        tokens at the boundary must not have a merge that precedes the one just undone.
        """
        result = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            result[pair_idx] = self._ranks[left * self._size + right] >= min_rank
            left_rank = self._born[left]
            right_rank = self._born[right]
            active = result[pair_idx] & (np.maximum(left_rank, right_rank) >= 0)
            pair_idx = pair_idx[active]
            left_rank = left_rank[active]
            right_rank = right_rank[active]
            undo_left = left_rank > right_rank
            # Equal ranks merge leftmost first, so a boundary merge precedes one to its right.
            min_rank = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left[active])
            right = np.where(undo_left, right[active], self._left[right_rank])
        return result

    def reachable_tokens(self) -> np.ndarray:
        """Return the ids of tokens that encode to themselves. Only these appear in BPE output."""
        is_valid = self.compatible(
            self._left, self._right, np.arange(len(self._result))
        )
        reachable, count = np.zeros(self._size, bool), 0
        reachable[self._byte_ids] = True
        while count < (count := reachable.sum()):
            reachable[self._result] = (
                is_valid & reachable[self._left] & reachable[self._right]
            )
        return np.flatnonzero(reachable)

    def apply(self, word: bytes) -> tuple[int, ...]:
        """Run exact BPE in O(n log n) with a heap, merging by lowest rank, then leftmost first."""
        size = self._size
        get_rank = self._rank_of.get
        end = len(word)
        ids = [self._byte_ids[byte] for byte in word]
        ranks = [*(get_rank(a * size + b) for a, b in zip(ids, ids[1:])), None]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right_pos = next_pos[pos]
            ids[pos], next_pos[pos] = self._result_of[rank], next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            ids[right_pos] = ranks[right_pos] = ranks[pos] = None
            for left_pos in (prev_pos[pos], pos):
                if left_pos >= 0 and next_pos[left_pos] < end:
                    ranks[left_pos] = get_rank(
                        ids[left_pos] * size + ids[next_pos[left_pos]]
                    )
                    if ranks[left_pos] is not None:
                        heapq.heappush(heap, (ranks[left_pos], left_pos))
        return tuple(token for token in ids if token is not None)


class _Trie:
    """A byte trie of tokens, with a transition table and a terminal token table per depth."""

    def __init__(self, tokens: list[bytes], ids: np.ndarray):
        data, offsets = unpack(pa.array(tokens, pa.binary()))
        self._lengths = np.diff(offsets)
        self._levels = []
        nodes = np.zeros(len(ids), np.int64)
        while len(ids):
            depth = len(self._levels)
            nodes, transitions = pd.factorize(nodes << 8 | data[offsets[ids] + depth])
            is_terminal = self._lengths[ids] == depth + 1
            terminal_ids = np.full(len(transitions) + 1, -1)
            terminal_ids[nodes[is_terminal]] = ids[is_terminal]
            self._levels.append((pd.Index(transitions), terminal_ids))
            ids = ids[~is_terminal]
            nodes = nodes[~is_terminal]

    def greedy_tokens(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by longest match, left to right. Return ids and per-word offsets."""
        longest = self._longest_matches(
            data, offsets[1:][offsets_to_segment_ids(offsets)]
        )
        is_token_start = np.zeros(len(data), bool)
        positions, ends = offsets[:-1], offsets[1:]
        while len(positions):
            is_token_start[positions] = True
            positions = positions + self._lengths[longest[positions]]
            positions, ends = positions[positions < ends], ends[positions < ends]
        starts = np.flatnonzero(is_token_start)
        return longest[starts], np.searchsorted(starts, offsets)

    def _longest_matches(self, data: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        longest = np.empty(len(data), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for depth, (transitions, terminal_ids) in enumerate(self._levels):
            nodes = transitions.get_indexer(nodes << 8 | data[starts + depth])
            tokens = terminal_ids[nodes]
            longest[starts[tokens >= 0]] = tokens[tokens >= 0]
            active = (nodes >= 0) & (starts + depth + 1 < word_ends[starts])
            if not active.any():
                break
            starts, nodes = starts[active], nodes[active]
        return longest
