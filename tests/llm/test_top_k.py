"""Test pruned top-k search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest

from tests.llm.support import assert_equals_sql, with_clashing_columns
from tests.support import to_multiset, collect_tuples
from wreckon.llm import top_k
from wreckon.llm.block_search import BLOCK_ROWS, BlockIndex
from wreckon.operators.frames import create_literal_df


def table(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "vec_id long, vector array<long>")
    )


def reference_top_k(queries: list[tuple], docs: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, doc)), doc_id)
            for doc_id, doc in docs
            if doc_id != query_id
        ]
        results += [
            (query_id, i + 1, doc_id, -s)
            for i, (s, doc_id) in enumerate(sorted(scores)[:k])
        ]
    return results


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-50, 50, (16, 24))
    vectors = (
        centroids[rng.integers(0, 16, 4000)] + rng.integers(-2, 3, (4000, 24))
    ) * 1.0
    index = BlockIndex(vectors)
    query_indices, row_indices, _ = index.search(vectors[:50], 10, np.full(50, -1))
    expected = np.argsort(-vectors[:50] @ vectors.T, kind="stable")[:, :10]
    assert set(zip(query_indices, row_indices)) == {
        (q, row) for q in range(50) for row in expected[q]
    }
    assert index.blocks_scored < 0.3 * 50 * 4000 / BLOCK_ROWS


@pytest.mark.parametrize("largest", [1, 30, 10**9])
def test_handles_tied_negative_and_large_scores_across_tiles(spark, largest):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(5)] for _ in range(600)]
    docs = list(enumerate(vectors + vectors[:1] * 300, -20))
    queries = table(spark, docs[::9])
    actual = top_k.top_k(queries, table(spark, docs), 7, shard_rows=200, group_rows=40)
    assert to_multiset(actual) == to_multiset(reference_top_k(docs[::9], docs, 7))


def test_handles_edge_case_vectors_and_fewer_than_k_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 5])]
    docs = table(
        spark,
        [*valid_rows, (1, [1, 2]), (2, [4]), (5, None), (6, [1, None]), (None, [9])],
    )
    assert to_multiset(top_k.top_k(docs, docs, 20)) == to_multiset(
        reference_top_k(valid_rows, valid_rows, 20)
    )
    assert collect_tuples(top_k.top_k(docs.limit(1), docs, 1, skip_own=False)) == [
        (1, 1, 1, 5)
    ]
    assert top_k.top_k(docs, docs.limit(0), 3).count() == 0
    assert top_k.top_k(docs.limit(0), docs, 3).count() == 0


def test_quantize_floors_values_and_returns_null_for_non_finite_or_overflow(spark):
    values = [0.5, -0.001, 0.99, None, math.nan, math.inf, -math.inf, 1e30]
    df = create_literal_df(spark, [(values,)], "embedding array<float>")
    assert (
        df.select(top_k.quantize("embedding")).first()[0] == [32, -1, 63] + [None] * 5
    )


def test_sample_nearest_embeddings_match_reference_sql(spark, data_root):
    folder = str(data_root / "sf0.1")
    result = top_k.nearest_embeddings(spark, folder)
    assert_equals_sql(result, folder, top_k.NEAREST_EMBEDDINGS_SQL)
