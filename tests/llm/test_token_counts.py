"""Test token counts against the Unigram model from the tokenizers library."""

import random

import pyarrow as pa
import pytest
from tokenizers.models import Unigram

from tests.llm.support import documents, random_text, edge_case_rows
from tests.support import to_multiset, collect_tuples, stored_rows
from wreckon.llm import token_counts
from wreckon.llm.unigram import WORD_BOUNDARY_MARKER, TokenCounter, UnigramVocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.load_vocabulary()


def reference_token_counts(vocabulary: UnigramVocabulary, texts) -> list[int]:
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, 0.0) for piece in reserved), *vocabulary.scores.items()]
    model = Unigram(pieces, 0, vocabulary.byte_fallback)
    normalized = (
        f" {text}".replace(" ", WORD_BOUNDARY_MARKER) if text else "" for text in texts
    )
    return [len(model.tokenize(text)) for text in normalized]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_handles_ties_and_unknown_characters_in_random_vocabularies(
    vocabulary, byte_fallback
):
    rng = random.Random(0)
    for _ in range(30):
        lengths = [rng.randint(1, 4) for _ in range(25)]
        pieces = [
            "".join(rng.choices(f"abcé{WORD_BOUNDARY_MARKER}", k=length))
            for length in lengths
        ]
        scores = {piece: -float(rng.randint(1, 3)) for piece in pieces}
        small_vocab = UnigramVocabulary(scores, byte_fallback, vocabulary.model)
        texts = [
            "".join(rng.choices("aabbcé 日", k=rng.randrange(30))) for _ in range(100)
        ]
        assert TokenCounter(small_vocab)(
            pa.array(texts)
        ).to_pylist() == reference_token_counts(small_vocab, texts)


def test_breaks_score_ties_by_longest_final_piece(vocabulary):
    scores = {
        WORD_BOUNDARY_MARKER: -1.0,
        "a": -1.0,
        "b": -1.0,
        "cd": -1.0,
        "abc": -2.0,
        "d": -1.0,
        "c": -9.0,
    }
    counter = TokenCounter(vocabulary._replace(scores=scores))
    assert counter(pa.array(["abcd"])).to_pylist() == [
        len([WORD_BOUNDARY_MARKER, "a", "b", "cd"])
    ]


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary):
    rows = edge_case_rows(random_text(0, 400_000))
    ids, texts = zip(*rows)
    counts_df = documents(spark, rows).select(
        "doc_id", token_counts.count_tokens(vocabulary)
    )
    assert collect_tuples(counts_df) == list(
        zip(ids, reference_token_counts(vocabulary, texts))
    )
    assert (
        collect_tuples(
            documents(spark, []).select(token_counts.count_tokens(vocabulary))
        )
        == []
    )


def test_sample_document_token_counts_match_reference(spark, vocabulary, small_dir):
    ids, texts = zip(
        *((row["doc_id"], row["text"]) for row in stored_rows(small_dir, "documents"))
    )
    expected = zip(ids, reference_token_counts(vocabulary, texts))
    assert to_multiset(token_counts.token_counts(spark, small_dir)) == to_multiset(
        expected
    )
