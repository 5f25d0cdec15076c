"""Test license scanning against a naive word-by-word search and on reworded notices."""

import re

import pytest

from tests.llm.support import documents, random_text, edge_case_rows
from tests.support import to_multiset, collect_tuples, stored_rows
from wreckon.llm import licenses
from wreckon.llm.license_templates import NOTICES, LicenseTemplate

BASE_PHRASE_LABELS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def reference_base_matches(text: str | None) -> tuple:
    words = re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for phrase, label in BASE_PHRASE_LABELS.items()
        for pos in range(len(words))
        if words[pos] in phrase
        and words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_matches_base_phrases_in_edge_case_rows(spark):
    rows = edge_case_rows(random_text(0, 100_000) + " CC BY-NC" * 5000) + [
        (20, "cc by nc"),
        (20, "cc by nc"),
        (
            None,
            "UNDER\nthe_MIT-License; Apache License, Version 2.0; cc cc by nc by nc",
        ),
        (
            21,
            "under the new mit license, apache license version 20, cc by\xa0nc, mit license",
        ),
        (22, "nc license version 2 under the mit"),
    ]
    actual = licenses.scan_licenses(documents(spark, rows))
    assert actual.columns == [*BASE_COLUMNS, "labels", "score"]
    expected = [(doc_id, *reference_base_matches(text)) for doc_id, text in rows]
    assert to_multiset(actual) == to_multiset(
        (*row, row[-1], float(row[2] > 0)) for row in expected
    )


def test_notice_matching_requires_key_phrases_and_word_alignment(spark):
    mit = NOTICES[0].text
    cases = {
        mit.replace("any person", "every single human being").replace(
            "merge, ", ""
        ): "mit",
        mit.replace("free of charge", "for a small charge"): "",
        mit.replace("obtaining", random_text(0, 40)): "",
        "It is hereby granted, free of charge and without restriction, to park here.": "",
        "the GNU Lesser General Public License, version 3": "lgpl-3",
        "All rights reserved. Parts are CC BY-SA 4.0.": "all-rights-reserved,cc-by-sa",
    }
    texts = [*cases, *(f"# {notice.text}" for notice in NOTICES)]
    actual = (
        licenses.scan_licenses(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual[: len(cases)]] == list(cases.values())
    for row, notice in zip(actual[len(cases) :], NOTICES, strict=True):
        assert notice.label in row.labels.split(",")
        assert row.score == 1


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert collect_tuples(licenses.scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="key phrase"):
        licenses.scan_licenses(
            documents(spark, []), notices=[LicenseTemplate("x", "a b", ("b a",))]
        )


def test_sample_document_labels_match_reference(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in stored_rows(medium_dir, "documents")}
    actual = licenses.license_labels(spark, medium_dir).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        (doc_id, *reference_base_matches(t)) for doc_id, t in texts.items()
    )
    for row in actual:
        is_copyleft = "GNU General Public License, version 3" in texts[row.doc_id]
        assert ("gpl-3" in row.labels) == is_copyleft
