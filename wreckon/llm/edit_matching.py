"""Approximate matching of benchmark items, allowing word substitutions, insertions and deletions.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, every match
contains at least one piece unchanged (Wu and Manber, 1992). Edit distance is computed only in
windows around these exact matches, using the bit-vector algorithm of Myers (1999).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from wreckon.llm.words import tokenize_alphanumeric, hash_ngrams

LEAK_TYPE = pa.struct(
    {
        "item": pa.string(),
        "item_words": pa.int32(),
        "edits": pa.int32(),
        "end_word": pa.int64(),
    }
)


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring closest to `pattern`.

    Ties resolve to the earliest end offset. The vertical deltas of each distance matrix column are
    stored as bit vectors with one bit per pattern symbol, so each text symbol takes a fixed number
    of integer operations regardless of pattern length.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((eq_mask & vert_pos) + vert_pos) ^ vert_pos | eq_mask | vert_neg
        ) & mask
        horiz_pos = vert_neg | mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & mask
        vert_neg = horiz_pos << 1 & diag_zero
        best = min(best, (distance, end))
    return best


class PieceIndex:
    """An inverted index of benchmark item pieces (word n-grams), keyed by length and hash."""

    def __init__(
        self, item_ids: list[str], texts: pa.Array, error_percent: int, min_words: int
    ):
        words = tokenize_alphanumeric(texts)
        self._names = item_ids
        self._items = np.split(words.hashes(), words.offsets[1:-1])
        self._budgets = [len(item) * error_percent // 100 for item in self._items]
        pieces = defaultdict(lambda: defaultdict(list))
        for item_index, (item, max_edits) in enumerate(zip(self._items, self._budgets)):
            if len(item) >= min_words:
                boundaries = [
                    len(item) * i // (max_edits + 1) for i in range(max_edits + 2)
                ]
                for start, end in zip(boundaries, boundaries[1:]):
                    piece_hash = hash_ngrams(item[start:end], end - start)[0]
                    pieces[end - start][piece_hash].append((item_index, start))
        self._pieces = {
            length: (pd.Index(list(postings), dtype=np.uint64), list(postings.values()))
            for length, postings in pieces.items()
        }

    def __call__(self, texts: pa.Array) -> pa.Array:
        """For each text, return the best match of every item found within its edit limit."""
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        leaks = [[] for _ in range(len(texts))]
        for (row, item_index), starts in self._piece_hits(
            hashes, words.offsets
        ).items():
            text = hashes[words.offsets[row] : words.offsets[row + 1]]
            if match := min(
                self._matches(item_index, text, sorted(starts)), default=None
            ):
                leaks[row].append(
                    (self._names[item_index], len(self._items[item_index]), *match)
                )
        return pa.array(leaks, pa.list_(LEAK_TYPE))

    def _piece_hits(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, set[int]]:
        """Map each (row, item index) to the candidate starts implied by exact piece matches."""
        candidate_starts = defaultdict(set)
        for length, (piece_hashes, postings) in self._pieces.items():
            piece_ids = piece_hashes.get_indexer(hash_ngrams(hashes, length))
            starts = np.flatnonzero(piece_ids >= 0)
            rows = np.searchsorted(offsets, starts, "right") - 1
            hits = zip(
                rows.tolist(),
                (starts - offsets[rows]).tolist(),
                piece_ids[starts].tolist(),
            )
            for row, position, piece_id in hits:
                for item_index, piece_offset in postings[piece_id]:
                    candidate_starts[row, item_index].add(position - piece_offset)
        return candidate_starts

    def _matches(
        self, item_index: int, text: np.ndarray, starts: list[int]
    ) -> Iterator[tuple]:
        item = self._items[item_index].tolist()
        max_edits = self._budgets[item_index]
        is_item_word = set(item).__contains__
        for start, end in _merge_windows(starts, max_edits, len(item) + max_edits):
            window = text[start:end].tolist()
            if sum(map(is_item_word, window)) >= len(item) - max_edits:
                edits, match_end = find_best_match(item, window)
                if edits <= max_edits:
                    yield edits, start + match_end


def _merge_windows(
    positions: list[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield windows around sorted positions, merging overlaps so no word is scanned twice."""
    start = positions[0] - before
    for position, next_position in zip(positions, [*positions[1:], None]):
        if next_position is None or next_position - before > position + after:
            yield max(start, 0), position + after
            start = None if next_position is None else next_position - before
