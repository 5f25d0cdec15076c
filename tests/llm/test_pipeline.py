"""Test that each corpus pipeline stage drops exactly the expected documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import documents, random_text, edge_case_rows
from tests.support import stored_rows
from wreckon.workspace import materialize


def test_injected_documents_are_dropped_at_expected_stage(spark, medium_dir):
    item = stored_rows(medium_dir, "benchmark")[0]["text"]
    text = random_text(1, 300)
    # The insults are synthetic, built from words that the sample labels mark as toxic.
    injected = [
        (20, f"{text} idiot, stupid moron, pathetic scum"),
        (21, text),
        (22, text + " end"),
    ]
    rows = (
        edge_case_rows(random_text(0, 50_000))
        + injected
        + [(23, f"{random_text(2, 99)} {item}")]
    )
    docs = documents(spark, rows)
    columns = docs.columns
    expected_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([20], [3, 22], [23], []), strict=True
    ):
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, medium_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            expected_ids, key=str
        )
    assert docs.filter(~F.col("round_trips")).isEmpty()


def test_every_stage_handles_empty_input(spark, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), small_dir).isEmpty()


def test_end_to_end_keeps_most_documents_and_removes_duplicates(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in stored_rows(medium_dir, "documents")}
    output_rows = corpus_pipeline.run(spark, medium_dir).collect()
    assert (
        0.7 * len(texts)
        < len(output_rows)
        == len({texts[row.doc_id] for row in output_rows})
    )
    assert all(
        row.round_trips and len(row.token_ids) == 4 * row.n_tokens
        for row in output_rows
    )
