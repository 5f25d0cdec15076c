"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_equals_sql,
    documents,
    random_text,
    random_words,
    edge_case_rows,
)
from tests.support import as_if_huge, to_multiset, reference_components, collect_tuples
from wreckon.llm import near_duplicates, odd_sketch
from wreckon.llm.odd_sketch import SimilarityConfig


def reference_shingles(text: str | None, size: int) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + size] for i in range(max(len(words) - size + 1, 1))} - {()}


def expected_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [
        (doc_id, reference_shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    pairs = combinations(shingle_sets, 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if x and 5 * len(x & y) >= 4 * len(x | y)
    ]
    min_ids = {
        member: min(group) for group in reference_components(edges) for member in group
    }
    sizes = {
        doc_id: len(shingles)
        for doc_id, shingles in sorted(shingle_sets, key=lambda row: len(row[1]))
    }
    return [
        (
            doc_id,
            count,
            min_ids.get(doc_id, doc_id),
            min_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, count in sizes.items()
    ]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    edited = list(words)
    for pos in random.Random(seed).sample(range(len(words)), num_edits):
        edited[pos] = f"edit{seed}x{pos}"
    return edited


def compute_sketch(text: str) -> np.ndarray:
    fingerprint = odd_sketch.fingerprint(SimilarityConfig(1), pa.array([text]))[0]
    return np.frombuffer(fingerprint["sketch"].as_py(), np.uint64)


@pytest.mark.parametrize(
    ("shared", "tolerance"), [(800, 0.025), (900, 0.02), (980, 0.008)]
)
def test_odd_sketch_estimates_high_jaccard_similarity(shared, tolerance):
    num_unshared, distances = (1000 - shared) // 2, []
    for trial in range(100):
        words = [f"t{trial}w{n}" for n in range(1000)]
        pair = compute_sketch(" ".join(words[num_unshared:])), compute_sketch(
            " ".join(words[:-num_unshared])
        )
        distances.append(odd_sketch.hamming_distance(*pair))
    errors = odd_sketch.estimate_jaccard(np.array(distances)) - shared / 1000
    assert np.sqrt(np.mean(errors**2)) < tolerance
    assert max(distances) < SimilarityConfig().max_odd_bits()


def test_sample_document_groups_match_reference_sql(spark, medium_dir):
    result = near_duplicates.near_duplicate_groups(spark, medium_dir)
    assert_equals_sql(result, medium_dir, near_duplicates.NEAR_DUPLICATE_GROUPS_SQL)


def test_groups_dense_clusters_and_chains_across_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_BYTES", 12 * near_duplicates.MIN_TEXT_BYTES
    )
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 10)
    original = random_words("crowd", 100)
    chain = [random_words("chain", 100)]
    cluster = [apply_random_edits(original, seed, 1 + seed % 8) for seed in range(90)]
    variants = [
        apply_random_edits(words, 1000 + seed, 4) for seed, words in enumerate(cluster)
    ]
    for step in range(60):
        chain.append(apply_random_edits(chain[-1], 2000 + step, 5))
    boilerplate = [original[:50] + random_words(seed, 15) for seed in range(40)]
    texts = list(
        map(" ".join, cluster + variants + chain + boilerplate + cluster[:1] * 130)
    )
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    with as_if_huge(spark):
        actual = to_multiset(
            near_duplicates.find_duplicate_groups(
                documents(spark, rows), SimilarityConfig(2)
            )
        )
    assert actual == to_multiset(expected_groups(rows, 2))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_doc_words = random_words("long", 200_000)
    rows = edge_case_rows(" ".join(long_doc_words)) + [
        (20, " ".join(apply_random_edits(long_doc_words, 0, 100))),
        (21, "WORD"),
        (22, ""),
        (23, "a b c d e"),
        (24, "a b c d e f"),
        (25, "p q r s"),
        (26, "p q r s t"),
        (27, "É"),
        (28, "é"),
        (-5, "one id"),
        (-5, "with two texts"),
        (29, "With two\ntexts"),
    ]
    actual = collect_tuples(
        near_duplicates.find_duplicate_groups(
            documents(spark, rows), SimilarityConfig(2)
        )
    )
    assert to_multiset(actual) == to_multiset(expected_groups(rows, 2))
    assert {doc_id for doc_id, _, _, is_kept in actual if not is_kept} == {
        20,
        21,
        24,
        29,
    }


def test_keeps_one_complete_row_per_group(spark):
    text = random_text(0, 200)
    expected = [
        (1, text),
        (4, None),
        (5, None),
        (6, "twice"),
        (None, text),
        (None, text),
    ]
    docs = documents(spark, [(3, text + " more"), (2, text), (6, "twice"), *expected])
    assert to_multiset(near_duplicates.drop_near_duplicates(docs)) == to_multiset(
        documents(spark, expected)
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (docs.columns, 0)
