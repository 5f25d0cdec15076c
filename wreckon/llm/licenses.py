"""Detect licence notices in documents using a positional inverted index of rare template terms.

A single pass extracts the positions of template terms in each document. Only each template's rarest
terms, by document frequency, are indexed. Each index hit implies a start position for its template.
A template matches when enough hits imply nearly the same start and all of its key phrases match
exactly. Implemented with native DataFrame expressions.
"""

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wreckon.llm.columns import lower_ascii, named, sanitize_text
from wreckon.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from wreckon.llm.tables import repartition_if_small, read_table
from wreckon.workspace import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum number and fraction of a template's words to index, in addition to its key phrases.
RARE_WORDS_PER_TEMPLATE, RARE_SHARE = 8, 1 / 3
# Hits count towards the same match if up to this many words were inserted or deleted between them.
MAX_DRIFT_WORDS = 8

_POSTING_SCHEMA = """
    term string, template int, label string, is_base boolean, key_phrases int,
    slot int, offset int, weight double, phrase array<string>, phrase_offset int
"""


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Run `scan_licenses` on the ``documents`` table."""
    return scan_licenses(read_table(spark, folder, "documents"))


def scan_licenses(
    docs: DataFrame,
    base_phrases: Sequence[LicenseTemplate] = BASE_PHRASES,
    notices: Sequence[LicenseTemplate] = NOTICES,
    min_score: float = 0.6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, base phrase positions and detected licences.

    ``n_base`` counts base phrase occurrences, ``first_word`` and ``last_word`` are their first and
    last start positions (zero-based; null if there are none), and ``base_labels`` lists their
    labels. ``labels`` also includes notices whose IDF-weighted fraction of matched index terms is
    at least `min_score`, and ``score`` is the highest such fraction. Labels are deduplicated,
    sorted and comma-separated.

    Unmatched documents get empty labels and a score of 0. Null text is treated as empty. When terms
    have equal IDF, the earlier one is indexed. Rows are scanned independently, including duplicates
    and rows with a null id. Other columns are ignored.
    """
    templates = [*base_phrases, *notices]
    vocabulary = {word for template in templates for word in _tokenize(template.text)}
    doc_terms = materialize(
        _extract_license_terms(
            repartition_if_small(docs), vocabulary, id_column, text_column
        )
    )
    idf = _compute_idf(doc_terms, vocabulary)
    postings = [
        posting
        for template_id, template in enumerate(templates)
        for posting in _build_postings(
            template_id, template, template_id < len(base_phrases), idf
        )
    ]
    hits = materialize(_join_postings(doc_terms, postings))

    base_stats = (
        hits.filter("is_base AND is_key_phrase")
        .groupBy("file")
        .agg(
            F.count("*").alias("n_base"),
            F.min("start").cast("long").alias("first_word"),
            F.max("start").cast("long").alias("last_word"),
            _concat_distinct("label").alias("base_labels"),
        )
    )
    detected_licenses = (
        _matches(hits, min_score)
        .groupBy("file")
        .agg(_concat_distinct("label").alias("labels"), F.max("score").alias("score"))
    )
    return (
        doc_terms.select("file", "id", "n_words")
        .join(base_stats, "file", "left")
        .join(detected_licenses, "file", "left")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
        .drop("file")
        .withColumnRenamed("id", id_column)
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _concat_distinct(column: str) -> Column:
    return F.array_join(F.sort_array(F.collect_set(column)), ",")


def _find_positions(column: str, terms: set[str]) -> Column:
    return F.array_compact(
        F.transform(column, lambda word, pos: F.when(word.isin(terms), pos))
    )


def _extract_license_terms(
    docs: DataFrame, vocabulary: set[str], id_column: str, text_column: str
) -> DataFrame:
    """Assign each row a ``file`` key and extract its vocabulary ``terms`` and their positions."""
    words = F.regexp_extract_all(
        lower_ascii(sanitize_text(text_column)), F.lit(WORD), 0
    )
    return (
        docs.select(named(id_column).alias("id"), words.alias("words"))
        .withColumn("places", _find_positions("words", vocabulary))
        .select(
            F.monotonically_increasing_id().alias("file"),
            "id",
            F.size("words").cast("long").alias("n_words"),
            "places",
            F.transform("places", lambda pos: F.col("words")[pos]).alias("terms"),
        )
    )


def _compute_idf(doc_terms: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute smoothed IDF over all documents, collecting at most one row per vocabulary term."""
    terms = doc_terms.select(F.explode(F.array_distinct("terms")).alias("term"))
    doc_freq = dict(terms.groupBy("term").count().collect())
    num_docs = doc_terms.count()
    return {
        word: 1 + math.log((1 + num_docs) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    template_id: int, template: LicenseTemplate, is_base: bool, idf: Mapping[str, float]
) -> Iterator[tuple]:
    """Yield postings for each key phrase's rarest term and the template's rarest other terms."""
    words = _tokenize(template.text)
    positions_by_idf = sorted(range(len(words)), key=lambda pos: -idf[words[pos]])
    phrases = [_tokenize(phrase) for phrase in template.key_phrases or [template.text]]
    entries, remaining_positions = [], positions_by_idf
    for phrase in phrases:
        starts = [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]
        if not phrase or not starts:
            raise ValueError(f"A key phrase of {template.label} is not in its text.")
        span = range(starts[0], starts[0] + len(phrase))
        anchor = next(pos for pos in positions_by_idf if pos in span)
        entries.append((anchor, phrase, anchor - span.start))
        remaining_positions = [pos for pos in remaining_positions if pos not in span]
    num_rare_terms = min(
        RARE_WORDS_PER_TEMPLATE, int(RARE_SHARE * len(remaining_positions))
    )
    entries += [(pos, None, 0) for pos in remaining_positions[:num_rare_terms]]
    total_idf = sum(idf[words[pos]] for pos, _, _ in entries)
    metadata = template_id, template.label, is_base, len(phrases)
    for slot, (pos, phrase, phrase_offset) in enumerate(entries):
        yield words[pos], *metadata, slot, pos, idf[
            words[pos]
        ] / total_idf, phrase, phrase_offset


def _join_postings(doc_terms: DataFrame, postings: list[tuple]) -> DataFrame:
    """Join document terms to the postings and compute the template ``start`` implied by each hit.

    The index is broadcast because it has only a few rows per template, regardless of corpus size.
    """
    schema = StructType.fromDDL(_POSTING_SCHEMA)
    postings_json = F.lit(
        json.dumps([dict(zip(schema.names, posting)) for posting in postings])
    )
    index = doc_terms.sparkSession.range(1).select(
        F.inline(F.from_json(postings_json, ArrayType(schema)))
    )
    start = F.col("at") - F.col("phrase_offset")
    length = F.size("phrase")
    is_contiguous = (
        F.get("places", start + length - 1) - F.get("places", start) == length - 1
    )
    has_phrase = F.when(
        is_contiguous, F.slice("terms", start + 1, length) == F.col("phrase")
    )
    return (
        doc_terms.withColumn(
            "rare", _find_positions("terms", {term for term, *_ in postings})
        )
        .withColumn("at", F.explode_outer("rare"))
        .join(F.broadcast(index), F.get("terms", "at") == F.col("term"))
        .filter(F.col("phrase").isNull() | has_phrase)
        .select(
            *("file", "template", "label", "is_base", "key_phrases", "slot", "weight"),
            F.col("phrase").isNotNull().alias("is_key_phrase"),
            (F.get("places", "at") - F.col("offset")).alias("start"),
        )
    )


def _matches(hits: DataFrame, min_score: float) -> DataFrame:
    """Group hits into bands by start, keeping those with all key phrases and at least `min_score`.

    Bands overlap, so starts within `MAX_DRIFT_WORDS` of each other always share a band.
    """
    band = F.floor(F.col("start") / MAX_DRIFT_WORDS)
    return (
        hits.withColumn("band", F.explode(F.array(band, band + 1)))
        .drop("start")
        .distinct()
        .groupBy("file", "template", "label", "key_phrases", "band")
        .agg(
            F.round(F.sum("weight"), 6).alias("score"),
            F.count_if("is_key_phrase").alias("verified"),
        )
        .filter(
            (F.col("verified") == F.col("key_phrases")) & (F.col("score") >= min_score)
        )
    )
