"""Test word splitting against Python's ``split``, and kernels on empty texts and one-row slices."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from wreckon.llm import bpe, token_counts, toxicity_model
from wreckon.llm.bpe_codec import BpeEncoder
from wreckon.llm.edit_matching import PieceIndex
from wreckon.llm.odd_sketch import SimilarityConfig, fingerprint
from wreckon.llm.unigram import TokenCounter
from wreckon.llm.words import tokenize_whitespace


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.text("aBé \t\n\x0b\x1c\xa0")))
def test_tokenizing_sliced_array_matches_python_split(texts):
    words = tokenize_whitespace(pa.array(["skipped", *texts])[1:])
    tokens = words.distinct.take(words.index).to_pylist()
    actual = [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert actual == [text.encode().lower().split() for text in texts]


@pytest.mark.parametrize(
    "make_kernel",
    [
        lambda: toxicity_model.train(
            pa.array(["a", "b"]), np.array([True, False]), 0.5
        ).score,
        lambda: partial(fingerprint, SimilarityConfig()),
        lambda: PieceIndex(["1", "2"], pa.array(["a b c d e f", ""]), 20, 5),
        lambda: PieceIndex(["1"], pa.array([""]), 20, 5),
        lambda: BpeEncoder(bpe.load_vocabulary()),
        lambda: TokenCounter(token_counts.load_vocabulary()),
    ],
    ids=["toxicity", "fingerprint", "leaks", "no items", "bpe", "counts"],
)
def test_kernel_results_are_independent_of_batching(make_kernel):
    kernel = make_kernel()
    texts = pa.array(["", "a b c", "d e f", " ", "?!", "é" * 5000, "", "a"])
    per_row = [kernel(texts[i : i + 1])[0].as_py() for i in range(len(texts))]
    batched = kernel(texts).to_pylist()
    assert per_row == (
        pytest.approx(batched, abs=1e-5) if isinstance(per_row[0], float) else batched
    )
