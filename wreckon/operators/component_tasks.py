"""Executor-side edge contraction for one partition of a graph.

This module is pickled by value and sent to executors, so it must not import the rest of the package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_roots(
    task_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``node, root`` for each chunk of about `task_edges` ``a, b, rank_a, rank_b`` rows."""
    buffer, num_buffered = [], 0
    for batch in batches:
        for offset in range(0, len(batch), task_edges):
            buffer.append(batch.slice(offset, task_edges))
            num_buffered += len(buffer[-1])
            if num_buffered >= task_edges:
                yield _find_roots(pa.concat_batches(buffer))
                buffer, num_buffered = [], 0
    if buffer:
        yield _find_roots(pa.concat_batches(buffer))


def _find_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(edges.columns[:2]).dictionary_encode()
    indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[indices] = pa.concat_arrays(edges.columns[2:]).to_numpy()
    rank_order = np.argsort(ranks)
    a, b = np.split(np.argsort(rank_order)[indices], 2)

    parent = np.arange(len(ranks))
    while (is_unmerged := parent[a] != parent[b]).any():
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})
