"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.support import documents, random_text, edge_case_rows
from tests.support import to_multiset, collect_tuples, stored_rows
from wreckon.llm import bpe
from wreckon.llm.bpe_codec import BpeEncoder, parse_vocabulary
from wreckon.llm.tokenizer_files import default_tokenizer_path
from wreckon.operators.frames import create_literal_df

EDGE_CASE_FRAGMENTS = [
    *"ast'1 \n\t!é日\xa0",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "  ",
    "the",
    "ing",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(default_tokenizer_path("byte_bpe_50k.json")))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return BpeEncoder(vocabulary)


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.text(), min_size=1))
def test_encodes_arbitrary_unicode(encoder, library, texts):
    assert encoder(pa.array(texts)).to_pylist() == [
        packed(reference_token_ids(library, t)) for t in texts
    ]


def test_encodes_whitespace_contractions_special_tokens_and_long_words(
    encoder, library
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(5000)
    ]
    texts += [char * 20_001 for char in "a=0 "] + [
        "".join(rng.choices("etaoin", k=50_000))
    ]
    assert encoder(pa.array(texts)).to_pylist() == [
        packed(reference_token_ids(library, t)) for t in texts
    ]


def test_speculate_flags_exactly_the_incorrect_encodings(encoder, library, small_dir):
    corpus = " ".join(row["text"] for row in stored_rows(small_dir, "documents"))
    words = sorted({word for word in corpus.split() if word.isalpha()})
    ids, offsets, failed = encoder.speculate(pa.array(words))
    candidates = np.split(ids, offsets[1:-1])
    assert list(failed) == [
        list(candidate) != reference_token_ids(library, w)
        for candidate, w in zip(candidates, words)
    ]
    assert 0 < failed.sum() < len(words)


def test_does_not_emit_tokens_unreachable_by_merges(library):
    spec = json.loads(library.to_str())
    merges = [
        ["a", "b"],
        ["b", "c"],
        ["a", "bc"],
        ["a", "a"],
        ["a", "aa"],
        ["abc", "c"],
    ]
    tokens = [
        token for token, token_id in spec["model"]["vocab"].items() if token_id < 256
    ]
    ids = {
        token: token_id
        for token_id, token in enumerate(tokens + ["".join(m) for m in merges])
    }
    spec["model"] |= {"vocab": ids, "merges": merges}
    tokenizer_json = json.dumps(spec | {"added_tokens": []})
    texts = [
        "".join(letters) for size in range(7) for letters in product("abc", repeat=size)
    ]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    actual = BpeEncoder(parse_vocabulary(tokenizer_json))(pa.array(texts))
    assert actual.to_pylist() == [
        packed(reference_token_ids(tokenizer, text)) for text in texts
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.load_vocabulary(default_tokenizer_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark, library, vocabulary):
    rows = edge_case_rows(random_text(0, 400_000))
    expected = [
        (doc_id, packed(ids := reference_token_ids(library, text)), len(ids), True)
        for doc_id, text in rows
    ]
    assert collect_tuples(bpe.tokenize(documents(spark, rows), vocabulary)) == expected
    assert bpe.tokenize(documents(spark, []), vocabulary).count() == 0
    assert collect_tuples(
        documents(spark, rows[:5]).select(bpe.encode(vocabulary))
    ) == [row[1:2] for row in expected[:5]]


def test_decodes_invalid_sequences_unknown_ids_and_nulls(spark, library, vocabulary):
    rng = random.Random(0)
    sequences = [
        [50256, 99_999, 31373],
        *(rng.choices(range(300), k=6) for _ in range(300)),
    ]
    df = create_literal_df(
        spark, [(None,), *((packed(ids),) for ids in sequences)], "ids binary"
    )
    expected = [
        "",
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
    ]
    assert [text for (text,) in df.select(bpe.decode(vocabulary)).collect()] == expected


def test_sample_document_digests_match_reference(spark, library, small_dir):
    def reference_digests(text: str) -> tuple:
        ids = reference_token_ids(library, text)
        contents = packed(ids), library.decode(ids, skip_special_tokens=False).encode()
        return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)

    expected = [
        (r["doc_id"], *reference_digests(r["text"]))
        for r in stored_rows(small_dir, "documents")
    ]
    assert to_multiset(bpe.bpe_digests(spark, small_dir)) == to_multiset(expected)
