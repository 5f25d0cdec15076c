"""Odd sketches of MinHash signatures, and the per-task kernels that build and compare them.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd
Sketches", 2014) flips one bit per MinHash value. Values shared by two texts cancel in the XOR of
their sketches, so its population count reflects only the values that differ. The estimate is more
accurate for more similar texts, and uses two bits per value.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from wreckon.llm.arrays import batch_segments, mix64, lengths_to_offsets, pack, unpack
from wreckon.llm.words import hash_ngrams, tokenize_whitespace

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024
# A pair exactly at the threshold shares no LSH band with probability at most `BAND_MISS_RATE`, and
# fails the sketch filter only if its distance is over `SKETCH_MARGIN` standard deviations too high.
BAND_MISS_RATE = 3e-6
SKETCH_MARGIN = 5
MAX_BANDS = 48
# Shingles per MinHash batch, sized so that their hashes stay in the CPU cache.
SHINGLES_PER_PASS = 1 << 16

_MULTIPLIERS = mix64(np.arange(1, NUM_PERMUTATIONS + 1)).astype(np.uint32) | 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`shingle_words`) and minimum Jaccard similarity (`percent`) for a match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and odd sketches a similarity of 50% or more."
            )

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) for the longest bands that can meet `BAND_MISS_RATE`."""
        for rows_per_band in range(NUM_PERMUTATIONS // MAX_BANDS, 0, -1):
            for num_bands in range(1, MAX_BANDS + 1):
                if (
                    1 - (self.percent / 100) ** rows_per_band
                ) ** num_bands <= BAND_MISS_RATE:
                    return num_bands, rows_per_band
        raise ValueError(f"No banding finds similarities of {self.percent}%.")

    def max_odd_bits(self) -> float:
        """Return the largest plausible Hamming distance between sketches of matching texts."""
        threshold = self.percent / 100
        expected_flips = 2 * NUM_PERMUTATIONS * (1 - threshold)
        parity_bias = math.exp(-2 * expected_flips / SKETCH_BITS)
        collision_variance = (
            SKETCH_BITS * (1 - parity_bias**2) / 4 - expected_flips * parity_bias**2
        )
        sampling_variance = 2 * expected_flips * threshold * parity_bias**2
        stddev = math.sqrt(collision_variance + sampling_variance)
        return SKETCH_BITS * (1 - parity_bias) / 2 + SKETCH_MARGIN * stddev


def hamming_distance(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketch ^ others).sum(axis=-1, dtype=np.int32)


def estimate_jaccard(differing_bits: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two sketches."""
    parity_bias = np.maximum(1 - 2 * differing_bits / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Short texts form one shingle."""
    words = tokenize_whitespace(texts)
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if end - start < shingle_words:
            shingle_sets.append(
                hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def fingerprint(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute each text's shingle set ``size`` and ``digest``, LSH ``bands`` and odd ``sketch``."""
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    non_empty = sizes > 0
    shingles = np.concatenate(shingle_sets)
    offsets = lengths_to_offsets(sizes[non_empty])

    signatures = np.zeros((len(shingle_sets), NUM_PERMUTATIONS), np.uint64)
    signatures[non_empty] = _compute_minhashes(shingles, offsets)
    signatures = mix64(signatures | np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32)
    digests = np.zeros((len(shingle_sets), 2), np.uint64)
    for half, values in enumerate((shingles, mix64(shingles))):
        digests[non_empty, half] = np.add.reduceat(values, offsets[:-1])

    num_bands, rows_per_band = similarity.banding()
    band_keys = (
        signatures[:, : num_bands * rows_per_band]
        .reshape(-1, rows_per_band)
        .sum(axis=1)
        .view(np.int64)
    )
    columns = {
        "size": pa.array(sizes),
        "digest": _to_binary_array(digests),
        "bands": pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1, dtype=np.int32) * num_bands, band_keys
        ),
        "sketch": _to_binary_array(_to_parity_bitmaps(signatures)),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def find_cross_block_candidates(
    similarity: SimilarityConfig, tile: pa.Table
) -> pa.Table:
    """Return one row per candidate text in a tile, with the ``other_blocks`` to verify it against.

    Each row outside the main component (not ``settled``) is compared with the other ``side``, or
    with its own if the tile has only one. Pairs within a component or block are already resolved.
    """
    sketches = _unpack_sketches(tile)
    component = tile["component"].to_numpy()
    side = tile["side"].to_numpy()
    is_main = tile["settled"].to_numpy()
    block_codes, block_ids = pd.factorize(tile["block"].to_numpy())
    is_single_side = side.min() == side.max()
    candidate_mask = np.zeros((len(tile), len(block_ids)), bool)
    for row in np.flatnonzero(~is_main):
        unresolved = (component != component[row]) & (block_codes != block_codes[row])
        other_rows = np.flatnonzero(unresolved & (is_single_side | (side != side[row])))
        matches = other_rows[
            hamming_distance(sketches[row], sketches[other_rows])
            <= similarity.max_odd_bits()
        ]
        candidate_mask[row, block_codes[matches]] = candidate_mask[
            matches, block_codes[row]
        ] = True
    candidate_rows = np.flatnonzero(candidate_mask.any(axis=1))
    offsets = lengths_to_offsets(candidate_mask[candidate_rows].sum(axis=1)).astype(
        np.int32
    )
    target_blocks = pa.ListArray.from_arrays(
        offsets, block_ids[np.nonzero(candidate_mask)[1]]
    )
    candidates = tile.select(["id", "version", "component", "block"]).take(
        candidate_rows
    )
    return candidates.append_column("other_blocks", target_blocks)


def find_spanning_edges(similarity: SimilarityConfig, group: pa.Table) -> pa.Table:
    """Return edges ``a, b`` connecting the ``component`` values of all similar texts in a group.

    Sketches filter out most pairs, and exact Jaccard similarity decides the rest. Pairs that are
    already connected are skipped. Texts on the same ``side`` were compared in an earlier pass.
    """
    group = group.sort_by([("popularity", "descending"), ("id", "ascending")])
    sketches = _unpack_sketches(group)
    side = group["side"].to_numpy()
    component = group["component"].to_numpy().copy()
    shingle_index, edges = None, []
    for row in range(len(group) - 1):
        remaining = slice(row + 1, None)
        unresolved = (component[remaining] != component[row]) & (
            side[remaining] != side[row]
        )
        other_rows = row + 1 + np.flatnonzero(unresolved)
        candidates = other_rows[
            hamming_distance(sketches[row], sketches[other_rows])
            <= similarity.max_odd_bits()
        ]
        if len(candidates):
            shingle_index = shingle_index or _ShingleSetIndex(
                group["text"].combine_chunks(), similarity
            )
            matched_components = np.unique(
                component[shingle_index.linked(row, candidates)]
            )
            edges += [(component[row], other) for other in matched_components]
            component[np.isin(component, matched_components)] = component[row]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


class _ShingleSetIndex:
    """A comparison group's shingle sets, dictionary-encoded so intersections are array lookups."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        shingle_sets = []
        for start, end in batch_segments(unpack(texts)[1], 16 * SHINGLES_PER_PASS):
            shingle_sets += compute_shingle_sets(
                texts[start:end], similarity.shingle_words
            )
        codes, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._sets = np.split(codes, lengths_to_offsets(self._sizes)[1:-1])
        self._marked = np.zeros(len(unique_shingles), np.uint8)
        self._percent = similarity.percent

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self._marked[self._sets[row]] = 1
        hits = self._marked[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._marked[self._sets[row]] = 0
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = self._sizes[row] + self._sizes[candidates] - intersection_sizes
        return candidates[100 * intersection_sizes >= self._percent * union_sizes]


def _compute_minhashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each non-empty set's minimum under each of the `NUM_PERMUTATIONS` permutations."""
    minhashes = np.empty((NUM_PERMUTATIONS, len(offsets) - 1), np.uint32)
    for start, end in batch_segments(offsets, SHINGLES_PER_PASS):
        values = shingles[offsets[start] : offsets[end]].astype(np.uint32) | 1
        batch_offsets = offsets[start:end] - offsets[start]
        permuted = np.empty_like(values)
        for multiplier, minhash_row in zip(_MULTIPLIERS, minhashes):
            np.multiply(values, multiplier, out=permuted)
            np.minimum.reduceat(permuted, batch_offsets, out=minhash_row[start:end])
    return minhashes.T


def _to_parity_bitmaps(signatures: np.ndarray) -> np.ndarray:
    """Build a bitmap per signature, setting each bit that an odd number of its values map to."""
    bits = np.zeros((len(signatures), SKETCH_BITS), bool)
    rows = np.arange(len(signatures))
    for positions in (signatures % SKETCH_BITS).astype(np.intp).T:
        bits[rows, positions] ^= True
    return np.packbits(bits, axis=1)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix[0].nbytes)


def _unpack_sketches(table: pa.Table) -> np.ndarray:
    return (
        unpack(table["sketch"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(table), -1)
    )
