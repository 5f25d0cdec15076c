"""Cluster free-text charges that describe the same offence.

All distinct charges are processed, using only aggregations and equi-joins:

1. Each charge yields candidate phrases, with and without possible trailing remarks. Phrases one
   edit apart are spellings of one *wording*, and each charge is assigned the candidate wording
   that occurs most often as a complete charge.
2. A wording that contains all the significant terms of another, abbreviated or not, belongs to its
   *family*. The rarest of those terms is the join key; stop words are ignored.
3. Term matching misses synonyms, such as ``TOO FAST`` for speeding. If the source has
   ``coded_charges``, wordings and families with the same most frequent code form one *offence*.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions.digests import short_key
from wreckon.operators.components import with_component
from wreckon.operators.frames import create_literal_df
from wreckon.operators.joins import many_to_many_join, skew_join
from wreckon.operators.similarity import build_one_edit_edges
from wreckon.sources.catalog import Source, open_catalog
from wreckon.workspace import materialize

# Delimiters that separate a charge from a trailing remark.
REMARK_DELIMITERS = ("(", " - ", "§", ",", ";", ":", " AT ")
# Words that do not help identify the offence.
STOP_WORDS = (
    "A AN AND AT BY DRIVE DRIVING FAIL FAILED FAILURE FOR ILLEGAL IMPROPER IN MOTOR OF ON OPERATE "
    "OR THE TO UNLAWFUL UNSAFE VEH VEHICLE VIOLATION WHILE WITH"
).split()
# Words that must match but do not identify an offence on their own.
NEGATIONS = ["NO", "NOT"]

# Shorter strings, such as DUI and DWI, can legitimately differ by one letter.
MIN_TYPO_LENGTH = 6
# A spelling is not treated as a typo if its row count reaches both this minimum and this fraction
# of the count of the most frequent spelling in its component.
DELIBERATE_ROWS, DELIBERATE_SHARE = 5, 1 / 3
# A recurring charge keeps its own wording unless a part of it is this many times as frequent.
DOMINANCE_RATIO = 10


def charge_offence_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct charge with its canonical ``wording`` and its ``offence``.

    A wording is labelled with its most frequent spelling, and an offence with its most frequent
    wording. An unmatched charge forms its own wording and offence.
    """
    catalog = open_catalog(spark, source)
    charge_counts = catalog.rows("charges", "charge").dropna().groupBy("charge").count()
    charge_wordings = materialize(
        _with_canonical_wording(charge_counts.withColumnRenamed("count", "charge_rows"))
    )
    wordings = charge_wordings.groupBy("wording").agg(
        F.sum("charge_rows").alias("rows")
    )
    families = materialize(_with_family(wordings))
    if catalog.has("coded_charges"):
        coded_charges = catalog.raw("coded_charges")
    else:
        coded_charges = create_literal_df(
            spark, [], "charge string, offence_code string"
        )
    code_counts = (
        coded_charges.groupBy("charge", "offence_code")
        .count()
        .dropna()
        .join(charge_wordings, "charge")
    )
    offences = materialize(_map_wordings_to_offences(families, code_counts))
    charge_offences = skew_join(charge_wordings, offences, ["wording"])
    return charge_offences.select("charge", "wording", "offence", "charge_rows")


def _normalize_text(text: Column) -> Column:
    """Expand ``&`` to ``AND``, replace each run of non-letters with a space, and trim."""
    expanded = F.replace(text, F.lit("&"), F.lit(" AND "))
    return F.trim(F.regexp_replace(expanded, r"\P{L}+", " "))


def _generate_candidate_phrases(charges: DataFrame) -> DataFrame:
    """Return each charge in full and truncated at each delimiter's first and last occurrence."""
    text, prefixes = F.upper("charge"), []
    for delimiter in REMARK_DELIMITERS:
        suffix_length = F.length(F.substring_index(text, delimiter, -1)) + len(
            delimiter
        )
        prefixes += [
            F.substring_index(text, delimiter, 1),
            F.left(text, F.length(text) - suffix_length),
        ]
    full_text = F.coalesce(F.nullif(_normalize_text(text), F.lit("")), text)
    normalized_prefixes = F.array_remove(
        F.transform(F.array_distinct(F.array(*prefixes)), _normalize_text), ""
    )
    candidates = F.posexplode(
        F.array_union(F.array(full_text), normalized_prefixes)
    ).alias("cut", "spelling")
    return charges.select("*", candidates).withColumn(
        "node", short_key(F.col("spelling"))
    )


def _with_canonical_wording(charges: DataFrame) -> DataFrame:
    candidates = materialize(_generate_candidate_phrases(charges))
    full_text_count = F.sum(
        F.when(F.col("cut") == 0, F.col("charge_rows")).otherwise(0)
    ).alias("uses")
    spellings = materialize(candidates.groupBy("node", "spelling").agg(full_text_count))
    typo_candidates = spellings.filter(F.length("spelling") >= MIN_TYPO_LENGTH)
    clustered = with_component(
        spellings, "node", build_one_edit_edges(typo_candidates, "spelling", "node")
    )
    canonical_spellings = clustered.groupBy("component").agg(
        F.min_by("spelling", F.struct(-F.col("uses"), "spelling")).alias("usual"),
        F.max("uses").alias("usual_uses"),
    )
    typo_threshold = F.greatest(
        F.lit(DELIBERATE_ROWS), DELIBERATE_SHARE * F.col("usual_uses")
    )
    wording = F.when(F.col("uses") >= typo_threshold, F.col("spelling")).otherwise(
        F.col("usual")
    )
    corrected = skew_join(clustered, canonical_spellings, ["component"]).select(
        "node", "usual_uses", wording.alias("wording")
    )

    is_recurring_full_text = (F.col("cut") == 0) & (F.col("usual_uses") > 1)
    support = F.col("usual_uses") * F.when(
        is_recurring_full_text, DOMINANCE_RATIO
    ).otherwise(1)
    sort_key = F.struct(-support, F.length("wording"), "wording")
    return (
        skew_join(candidates, corrected, ["node"])
        .groupBy("charge", "charge_rows")
        .agg(F.min_by("wording", sort_key).alias("wording"))
    )


def _extract_abbreviated_terms(column: str) -> Column:
    """Return distinct abbreviated terms without stop words; SPEEDING, SPEED and SPD map to SPD."""

    def abbreviate(word: Column) -> Column:
        stem = F.regexp_replace(word, r"(?<=\p{L}{4})(ING|ED|S)$", "")
        consonants = F.regexp_replace(stem, "(?<=.)[AEIOU]", "")
        return F.when(F.length(consonants) >= 3, consonants).otherwise(stem)

    tokens = F.array_except(F.split(column, " "), F.lit(STOP_WORDS))
    return F.array_distinct(F.transform(tokens, abbreviate))


def _with_family(wordings: DataFrame) -> DataFrame:
    """Add ``family``: the most general wording whose terms are a subset of this wording's.

    Candidates that are rarer by more than a factor of `DOMINANCE_RATIO` are excluded.
    """
    tokenized = materialize(
        wordings.withColumn("terms", _extract_abbreviated_terms("wording"))
    )
    keyed = tokenized.withColumn("key", short_key(F.col("wording")))
    term_index = keyed.select(
        "key", F.explode(F.array_except("terms", F.lit(NEGATIONS))).alias("term")
    )
    rarest_terms = (
        skew_join(term_index, term_index.groupBy("term").count(), ["term"])
        .groupBy("key")
        .agg(F.min_by("term", F.struct("count", "term")).alias("term"))
    )
    head = F.struct("wording", "rows", "terms").alias("head")
    candidates = materialize(
        keyed.filter("rows > 1").join(rarest_terms, "key").select("term", head)
    )
    is_match = F.expr(
        f"size(array_except(head.terms, terms)) = 0 AND head.rows * {DOMINANCE_RATIO} >= rows"
    )
    sort_key = F.struct(F.size("head.terms"), -F.col("head.rows"), "head.wording")
    families = (
        many_to_many_join(term_index, candidates, ["term"])
        .join(keyed, "key")
        .filter(is_match)
        .groupBy("wording")
        .agg(F.min_by("head.wording", sort_key).alias("family"))
    )
    joined = tokenized.join(families, "wording", "left")
    return joined.select(
        "wording", "rows", F.coalesce("family", "wording").alias("family")
    )


def _map_wordings_to_offences(families: DataFrame, code_counts: DataFrame) -> DataFrame:
    """Return ``wording, offence``, using a wording's own codes or falling back to its family's."""
    wording_counts = materialize(
        code_counts.groupBy("wording", "offence_code").agg(
            F.sum("count").alias("count")
        )
    )
    family_counts = (
        wording_counts.join(families, "wording")
        .groupBy("family", "offence_code")
        .sum("count")
    )

    def get_most_frequent_code(counts: DataFrame, alias: str) -> DataFrame:
        key, code, count = counts.columns
        return counts.groupBy(key).agg(
            F.min_by(code, F.struct(-counts[count], code)).alias(alias)
        )

    coded = skew_join(
        families,
        get_most_frequent_code(family_counts, "family_code"),
        ["family"],
        "left",
    ).join(get_most_frequent_code(wording_counts, "own_code"), "wording", "left")
    code = F.coalesce("own_code", "family_code")
    group_key = F.struct(
        code.isNull().alias("uncoded"), F.coalesce(code, "family").alias("name")
    )
    grouped = materialize(coded.select("wording", "rows", group_key.alias("group")))
    top_wording = F.min_by("wording", F.struct(-F.col("rows"), "wording")).alias(
        "offence"
    )
    labelled = skew_join(grouped, grouped.groupBy("group").agg(top_wording), ["group"])
    return labelled.select("wording", "offence")
