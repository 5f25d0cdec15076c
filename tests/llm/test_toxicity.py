"""Check GRU gradients against finite differences and the classifier against held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    random_text,
    random_words,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import collect_tuples, stored_rows
from wreckon.llm import gru, toxicity, toxicity_model
from wreckon.llm.words import tokenize_alphanumeric
from wreckon.operators.frames import create_literal_df

# Synthetic insults used as toxic tokens.
INSULTS = ["grobnak", "grobnakker", "snivvelrat", "grobnakface"]


def make_toxic_text(seed: int, word_count: int = 60) -> str:
    rng = random.Random(seed)
    words = random_words(seed, word_count)
    for insult in rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(word_count), insult)
    return " ".join(words)


def make_labels_df(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else random_text(n, 60))
        for n in range(100, 500)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    return toxicity.fit(
        documents(spark, rows + edge_case_rows("long")),
        make_labels_df(spark, labels * 2),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(3, 4, rng)
    weights = {
        name: rng.normal(0, 0.5, value.shape) for name, value in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([1.0, -2.0])
    gradients, d_inputs = gru.compute_logits_with_backward(weights, inputs, mask)[1](
        d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.compute_logits(weights, inputs, mask) @ d_logits
            values[index] += 1e-6
            perturbed = gru.compute_logits(weights, inputs, mask) @ d_logits
            values[index] -= 1e-6
            assert (perturbed - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.mark.parametrize("count", [0, 1, 32, 33, 48, 49, 1000])
def test_windows_cover_all_tokens_without_crossing_documents(count):
    windows = toxicity_model.build_sliding_windows(
        tokenize_alphanumeric(pa.array(["a b", random_text(0, count), "c"]))
    )
    doc_slice = slice(*windows.offsets[1:3])
    spans = zip(windows.starts[doc_slice], windows.lengths[doc_slice])
    assert {pos for start, n in spans for pos in range(start, start + n)} == set(
        range(2, 2 + count)
    )


def test_detects_toxicity_in_long_texts_and_unseen_spellings(model):
    clean_text = random_text("long", 100_000)
    toxic_phrase = "grobnak w1 Snivvelrat!"
    toxic_texts = [
        f"{toxic_phrase} {clean_text}",
        f"{clean_text} {toxic_phrase}",
        "w1 grobnakkish w2 grobnakked w3",
    ]
    assert min(model.score(pa.array(toxic_texts)).to_pylist()) >= toxicity.TOXIC_FROM
    assert model.score(pa.array([clean_text]))[0].as_py() < toxicity.TOXIC_FROM


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = documents(
        spark, edge_case_rows(random_text(1, 50_000)) + [(77, make_toxic_text(77))]
    )
    scores = collect_tuples(docs.select("doc_id", toxicity.toxicity(model)))
    assert scores[:3] == [(0, 0.0), (1, 0.0), (2, 0.0)]
    assert scores[3] == pytest.approx(scores[-3])
    assert collect_tuples(toxicity.drop_toxic(docs, model)) == collect_tuples(docs)[:-1]
    assert toxicity.drop_toxic(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (1, 0)], 1)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    fitted_model = toxicity.fit(
        documents(spark, [(1, "some words")]), make_labels_df(spark, labels)
    )
    scores = fitted_model.score(pa.array(["other words", ""])).to_pylist()
    assert scores == pytest.approx([score, 0], abs=1e-6)


def test_training_sample_respects_count_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda *args: args)
    docs = documents(spark, [(n, "x" * (10 if n % 4 else 100)) for n in range(200)])
    labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    texts, is_toxic, base_rate = toxicity.fit(
        docs, labels, max_texts_per_class=20, max_bytes=1000
    )
    assert (len(texts), is_toxic.sum(), base_rate) == (25, 5, 0.25)


def test_held_out_f1_score_exceeds_threshold(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = {row["doc_id"]: row["toxic"] for row in stored_rows(data_dir, "labels")}
    rows = toxicity.toxicity_scores(spark, str(data_dir)).collect()
    assert len(rows) == len(stored_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    eval_pairs = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = eval_pairs.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + eval_pairs.count((1, 0)) + eval_pairs.count((0, 1)))
        > 0.9
    )
