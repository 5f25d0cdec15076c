"""Test benchmark leak detection against a dynamic-programming edit distance reference."""

import random
import re

import pyarrow as pa

from tests.llm.support import (
    documents,
    random_text,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_tuples, stored_rows
from wreckon.llm import decontamination
from wreckon.llm.decontamination import Benchmark
from wreckon.llm.edit_matching import PieceIndex, find_best_match
from wreckon.operators.frames import create_literal_df

# Synthetic benchmark question.
QUESTION = "Which river runs through the old town of Zürich every spring?"


def reference_best_match(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def benchmark(spark, items, **options) -> Benchmark:
    items_df = create_literal_df(spark, items, "item_id long, text string")
    return Benchmark(with_clashing_columns(items_df), **options)


def test_bit_vector_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(3), k=rng.randrange(1, 90)) for _ in range(2)
        )
        assert find_best_match(pattern, text) == reference_best_match(pattern, text)


def test_finds_all_matches_within_max_edit_distance():
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randrange(3, 22)) for _ in range(30)]
    texts = [rng.choices("abc", k=rng.randrange(60)) for _ in range(100)]
    index = PieceIndex(list(map(str, range(30))), pa.array(map(" ".join, items)), 20, 5)
    actual = {
        (row, int(leak["item"]), leak["edits"], leak["end_word"])
        for row, leaks in enumerate(index(pa.array(map(" ".join, texts))).to_pylist())
        for leak in leaks
    }
    expected = {
        (row, item_id, *match)
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if len(item) >= 5
        and (match := reference_best_match(item, text))[0] <= len(item) // 5
    }
    assert actual == expected
    assert {edits for _, _, edits, _ in actual} >= {0, 1, 2, 3}


def test_drops_fuzzy_matches_and_keeps_clean_edge_case_rows(spark):
    long_text = random_text(0, 300_000)
    clean_rows = edge_case_rows(long_text) + [
        (20, "Which river runs through a new city by Bern every spring?")
    ]
    contaminated_rows = [
        (21, f"{long_text} {QUESTION}"),
        (22, "“WHICH river” runs—through the town of ZÜRICH each spring"),
        (23, "問題：日本で一番高い山は何ですか。"),
        (None, QUESTION),
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, "word"),
        (None, "日本で一番高い山は何"),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    clean_df = decontamination.drop_contaminated(docs, benchmark(spark, items))
    assert collect_tuples(clean_df) == collect_tuples(documents(spark, clean_rows))


def test_sharded_benchmark_matches_unsharded(spark):
    items = [(n, random_text(n, 10)) for n in range(4)]
    docs = documents(
        spark, [(0, " and ".join(text for _, text in items) * 2), (1, "clean")]
    )
    unsharded_df, sharded_df = (
        decontamination.with_leaks(docs, benchmark(spark, items, max_shard_bytes=size))
        for size in (1000, 150)
    )
    assert sorted(collect_tuples(unsharded_df)) == sorted(collect_tuples(sharded_df))
    assert [tuple(leak) for leak in unsharded_df.first().leaks][:2] == [
        ("0", 10, 0, 10),
        ("1", 10, 0, 21),
    ]


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, QUESTION)])
    assert to_multiset(
        decontamination.drop_contaminated(docs, benchmark(spark, []))
    ) == to_multiset(docs)
    assert (
        decontamination.with_leaks(
            docs.limit(0), benchmark(spark, [(1, QUESTION)])
        ).count()
        == 0
    )


def test_flags_exactly_the_contaminated_sample_documents(spark, medium_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(row["text"]) for row in stored_rows(medium_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in stored_rows(medium_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = decontamination.benchmark_leaks(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values())
    assert dict(collect_tuples(actual)) == expected
