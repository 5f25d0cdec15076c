"""Executor-side search of a graph block that is known to fit in one task's memory.

This module is pickled by value and sent to executors, so it must not import the rest of the package.
"""

import heapq
import sys
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def search_outward(edges: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra on one block and return ``node, distance, origin, block``."""
    adjacency = defaultdict(list)
    for a, b in zip(edges.a, edges.b):
        adjacency[a].append(b)
        adjacency[b].append(a)

    queue = sorted(zip(seeds.distance, seeds.origin, seeds.node))
    results = []
    while queue:
        distance, origin, node = heapq.heappop(queue)
        if node in adjacency:
            results.append((node, distance, origin))
            for neighbour in adjacency.pop(node):
                if neighbour in adjacency:
                    heapq.heappush(queue, (distance + 1, origin, neighbour))
    return pd.DataFrame(results, columns=["node", "distance", "origin"]).assign(
        block=edges.block[0]
    )
