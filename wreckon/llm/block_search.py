"""Exact top-k inner product search with block-max pruning, for one query batch and one shard.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning"
(2024). Each signed vector component is treated as a term, so a block's upper bound uses the
component's maximum for positive query weights and its minimum for negative ones.
"""

import math

import numpy as np
import pyarrow as pa

from wreckon.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, concat_ranges

BLOCK_ROWS = 32
MAX_BLOCKS_PER_WAVE = 64

HIT = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()})


def search_tile(
    k: int, exclude_self: bool, queries: pa.Table, docs: pa.Table
) -> pa.Table:
    """Return the top `k` documents per query. Both tables need ``id`` and an integer ``vector``."""
    if not len(queries) or not len(docs):
        return HIT.empty_table()
    docs = docs.sort_by("id")
    query_ids = queries["id"].to_numpy()
    doc_ids = docs["id"].to_numpy()
    weights, vectors = _to_exact_matrices(queries["vector"], docs["vector"])
    self_rows = np.minimum(np.searchsorted(doc_ids, query_ids), len(doc_ids) - 1)
    excluded = np.where(exclude_self & (doc_ids[self_rows] == query_ids), self_rows, -1)
    query_idx, doc_idx, scores = BlockIndex(vectors).search(weights, k, excluded)
    return pa.table([query_ids[query_idx], doc_ids[doc_idx], scores], HIT)


class BlockIndex:
    """Block-max index with a forward index for each block of `BLOCK_ROWS` documents.

    Documents are ranked by a composite key: the score times the document count, plus a remainder
    that is larger for earlier documents. Keys are unique, so upper bounds include tie-breaking.
    """

    def __init__(self, vectors: np.ndarray):
        self._count = len(vectors)
        order = np.concatenate(_partition_by_variance(vectors, np.arange(self._count)))
        self._rows = np.pad(order, (0, -self._count % BLOCK_ROWS), "edge").reshape(
            -1, BLOCK_ROWS
        )
        self._forward = vectors[self._rows] * self._count
        self._remainders = (self._count - 1 - self._rows).astype(vectors.dtype)
        self._remainders.reshape(-1)[self._count :] = -math.inf
        self.blocks_scored = 0

    def search(
        self, weights: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the top `k` hits per query as arrays of query index, document row and score.

        `excluded` holds one document row to skip for each query, or -1 to skip none.
        """
        bounds = (
            np.maximum(weights, 0) @ self._forward.max(axis=1).T
            + np.minimum(weights, 0) @ self._forward.min(axis=1).T
            + self._remainders.max(axis=1)
        )
        block_order = np.argsort(-bounds, axis=1)
        k = min(k, self._count)
        top_k = np.full((len(weights), k), -math.inf, weights.dtype)
        active, offset = np.arange(len(weights)), 0
        # Queries advance in lockstep, each in its own block order. The number of blocks per
        # iteration doubles, up to MAX_BLOCKS_PER_WAVE.
        while len(active) and offset < bounds.shape[1]:
            blocks = block_order[
                active, offset : offset + min(max(offset, 1), MAX_BLOCKS_PER_WAVE)
            ]
            block_mask = bounds[active[:, None], blocks] > top_k[active].min(
                axis=1, keepdims=True
            )
            is_active = block_mask[:, 0]
            active = active[is_active]
            offset = offset + blocks.shape[1]
            keys = self._score(
                weights[active],
                blocks[is_active],
                block_mask[is_active],
                excluded[active],
            )
            top_k[active] = np.partition(np.hstack([top_k[active], keys]), -k, axis=1)[
                :, -k:
            ]

        query_idx, slots = np.nonzero(top_k > -math.inf)
        keys = top_k[query_idx, slots]
        rows = self._count - 1 - (keys % self._count).astype(np.int64)
        return query_idx, rows, (keys // self._count).astype(np.int64)

    def _score(
        self,
        weights: np.ndarray,
        blocks: np.ndarray,
        block_mask: np.ndarray,
        excluded: np.ndarray,
    ) -> np.ndarray:
        """Compute ranking keys for each query's selected blocks, reading each block only once."""
        keys = np.full((*blocks.shape, BLOCK_ROWS), -math.inf, weights.dtype)
        query_idx, slots = np.nonzero(block_mask)
        self.blocks_scored += len(query_idx)
        order = np.argsort(blocks[block_mask])
        unique_blocks, group_starts = np.unique(
            blocks[block_mask][order], return_index=True
        )
        for block, group in zip(unique_blocks, np.split(order, group_starts[1:])):
            block_keys = (
                weights[query_idx[group]] @ self._forward[block].T
                + self._remainders[block]
            )
            block_keys[self._rows[block] == excluded[query_idx[group], None]] = (
                -math.inf
            )
            keys[query_idx[group], slots[group]] = block_keys
        return keys.reshape(len(blocks), blocks.shape[1] * BLOCK_ROWS)


def _partition_by_variance(vectors: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Recursively bisect rows on the highest-variance component to get blocks with tight bounds."""
    if len(rows) <= BLOCK_ROWS:
        return [rows]
    subset = vectors[rows].astype(float)
    rows = rows[np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")]
    middle = BLOCK_ROWS * math.ceil(len(rows) / (2 * BLOCK_ROWS))
    return _partition_by_variance(vectors, rows[:middle]) + _partition_by_variance(
        vectors, rows[middle:]
    )


def _to_exact_matrices(
    queries: pa.ChunkedArray, docs: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert query and document vectors to zero-padded matrices.

    Use doubles if they can represent every ranking key exactly, and Python integers otherwise.
    """
    vectors = pa.concat_arrays(queries.chunks + docs.cast(queries.type).chunks)
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    indices = offsets_to_segment_ids(lengths_to_offsets(lengths)), concat_ranges(
        np.zeros_like(lengths), lengths
    )
    matrix[indices] = vectors.flatten().to_numpy()
    max_key = (np.abs(matrix.astype(float)).max() ** 2 * matrix.shape[1] + 1) * len(
        docs
    )
    return np.split(matrix.astype(float if max_key < 2**52 else object), [len(queries)])
