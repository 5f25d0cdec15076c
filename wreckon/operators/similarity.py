"""Exact similarity joins for strings at edit distance 1, without an all-pairs comparison.

Two such strings become equal after deleting the right character, so an equi-join finds them.
Strings sharing a deletion key differ at one known position, so the alphabet bounds the group size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckon.functions.digests import short_key

# Adjacent positions that share a shuffle key. Three alphanumeric characters give at most 46,656
# codes per key, and shuffle a third as many rows as one key per position.
POSITIONS_PER_KEY = 3
# Chunk length, in characters, for comparing free text.
STRETCH_LENGTH = 128


def find_one_substitution_pairs(codes: DataFrame, column: str) -> DataFrame:
    """Return code pairs at Hamming distance 1 as ``a`` < ``b``, with the differing ``position``.

    The codes must be distinct and alphanumeric.
    """
    code = F.col(column)
    start = F.col("_start")
    position = F.col("position")
    length = F.length(code)
    starts = F.sequence(F.lit(1), length, F.lit(POSITIONS_PER_KEY))
    candidates = (
        codes.withColumn("_start", F.explode(starts))
        .withColumn(
            "_outside",
            F.xxhash64(start, _delete_substring(code, start, POSITIONS_PER_KEY)),
        )
        .withColumn("_peers", F.count("*").over(Window.partitionBy("_outside")))
    )
    end = F.least(start + POSITIONS_PER_KEY - 1, length)
    # The grouping key includes the window's partition key, so no additional shuffle is needed.
    variants = (
        candidates.filter(F.col("_peers") > 1)
        .withColumn("position", F.explode(F.sequence(start, end)))
        .groupBy("_outside", "position", _delete_substring(code, position, 1))
        .agg(F.collect_list(F.struct(*codes.columns)).alias("rows"))
        .filter(F.size("rows") > 1)
    )
    return (
        variants.withColumn("a", F.explode("rows"))
        .select("a", F.explode("rows").alias("b"), "position")
        .filter(F.col("a")[column] < F.col("b")[column])
    )


def build_one_edit_edges(df: DataFrame, column: str, node: str) -> DataFrame:
    """Build edges ``a, b`` that connect the nodes of distinct strings at edit distance 1.

    Strings that share a deletion variant are linked to it if it is itself an input string.
    Otherwise, those with the same deleted position are one edit from each other. In both cases,
    linking each to one representative gives the same connected components as linking all pairs.
    """
    variant_key = ["inside", "outside", "start"]
    variants = _generate_deletion_variants(df, column).select(
        F.col(node).alias("a"), "position", *variant_key
    )
    exact_match_node = F.min(F.when(F.col("position") == 0, F.col("a"))).over(
        Window.partitionBy(*variant_key)
    )
    substitution_node = F.min("a").over(Window.partitionBy(*variant_key, "position"))
    return (
        variants.repartition(*variant_key)
        .select("a", F.coalesce(exact_match_node, substitution_node).alias("b"))
        .filter(F.col("a") != F.col("b"))
    )


def _generate_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Return each string unchanged (``position`` 0) and all its single-character deletions.

    A variant is encoded as a chunk's ``start``, the text ``inside`` the chunk and a key for the
    text ``outside`` it, so long strings are hashed per chunk rather than per character.
    """
    text = F.col(column)
    start = F.col("start")
    position = F.col("position")
    width = STRETCH_LENGTH + F.col("deleted")
    chunk = F.col("inside")
    starts = F.sequence(F.lit(1), F.length(text) + 1, F.lit(STRETCH_LENGTH))
    positions = F.sequence("deleted", F.col("deleted") * F.length(chunk))
    return (
        df.withColumn("start", F.explode(starts))
        .withColumn("deleted", F.explode(F.lit([0, 1])))
        .filter(start + F.col("deleted") <= F.length(text) + 1)
        .withColumn("inside", text.substr(start, width))
        .withColumn("outside", short_key(_delete_substring(text, start, width)))
        .withColumn("position", F.explode(positions))
        .withColumn(
            "inside",
            _delete_substring(chunk, F.greatest(position, F.lit(1)), F.col("deleted")),
        )
    )


def _delete_substring(text: Column, position: Column, length: Column | int) -> Column:
    return F.overlay(text, F.lit(""), position, length)
