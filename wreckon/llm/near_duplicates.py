"""Near-duplicate detection: MinHash LSH candidates, odd sketch filtering, exact Jaccard checks.

No step materializes all pairs in a bucket or group, and no task holds more than a block of either:

1. Fingerprint every text in one scan. Skip texts that share no LSH bucket, and keep one
   representative of texts with identical shingle sets.
2. Assign each remaining text to its hub, the most popular text in its buckets. Each hub's texts
   are partitioned into blocks of bounded size, and one task verifies each block with its hub. This
   connects nearly all of a group, however large, at a cost linear in its size.
3. Exhaustively search buckets that still span several components, tile by tile, using only
   sketches. A text whose sketch is close to one in another block is verified against that block.

Every pair that shares a bucket is therefore either connected or rejected as too dissimilar.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.columns import named, sanitize_text
from wreckon.llm.kernels import apply_kernel
from wreckon.llm.odd_sketch import (
    SimilarityConfig,
    fingerprint,
    find_cross_block_candidates,
    find_spanning_edges,
)
from wreckon.llm.tables import repartition_if_small, read_table
from wreckon.operators.components import connected_components
from wreckon.operators.frames import union_by_name
from wreckon.operators.joins import bloom_filter_join, skew_join
from wreckon.workspace import materialize

# Average bytes of text per block. Each text counts as at least `MIN_TEXT_BYTES`, which also bounds
# the number of rows per block.
BLOCK_BYTES = 2 << 20
MIN_TEXT_BYTES = 4 << 10
# Average number of sketches on each side of a tile.
TILE_ROWS = 512

# Composite key of a text. The version distinguishes different texts that share a document id.
_TEXT = ["id", "version"]

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        CASE WHEN len(w) < 2 THEN w ELSE [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))] END
    ) AS shingle
    FROM words
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 80%."""
    return find_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` per integer id.

    A group is a connected component of the similarity graph. A false positive edge requires a
    64-bit shingle hash collision. An edge exactly at the threshold is missed about three times in
    a million, and more similar pairs far less often.

    A text that is null or has no words has no shingles and matches nothing. Rows with a null id
    are ignored. Rows that share an id count as one document, with the edges of all its texts and
    the largest of their shingle counts. Other columns are ignored.
    """
    groups = _compute_groups(docs, similarity, id_column, text_column)
    return groups.select(
        F.col("id").alias(id_column),
        "n_shingles",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each group found by `find_duplicate_groups`.

    If several rows share that id, the one with the smallest text is kept. Rows with a null id are
    always kept. Only rows that may be dropped are shuffled.
    """
    groups = _compute_groups(docs, similarity, id_column, text_column)
    duplicates = materialize(groups.filter("id != component_id OR row_count > 1"))
    duplicate_ids = duplicates.select(F.col("id").alias(id_column))
    has_id = named(id_column).isNotNull()
    candidates, unaffected = (
        bloom_filter_join(docs.filter(has_id), duplicate_ids, id_column, how)
        for how in ("left_semi", "left_anti")
    )
    first_row = F.min_by(
        F.struct(*map(named, docs.columns)), sanitize_text(text_column)
    ).alias("row")
    deduplicated = candidates.groupBy(named(id_column).alias("id")).agg(first_row)
    retained = deduplicated.join(
        duplicates.filter("id != component_id"), "id", "left_anti"
    )
    return unaffected.union(docs.filter(~has_id)).union(retained.select("row.*"))


def _compute_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    texts = (
        repartition_if_small(docs)
        .select(
            named(id_column).cast("long").alias("id"),
            sanitize_text(text_column).alias("text"),
        )
        .dropna(subset=["id"])
    )
    fingerprints = materialize(
        _compute_fingerprints(texts, similarity),
        **{"parquet.enable.dictionary": "false"}
    )
    candidates = materialize(_filter_shared_buckets(fingerprints))
    first_row = F.min_by(F.struct("*"), F.struct(*_TEXT)).alias("first")
    representatives = materialize(
        candidates.groupBy("digest").agg(first_row).select("first.*")
    )
    exact_matches = skew_join(
        candidates.selectExpr("digest", "id AS a"),
        representatives.selectExpr("digest", "id AS b"),
        ["digest"],
    )

    block_assignments = materialize(_assign_blocks(representatives))
    components = connected_components(
        _verify_candidates(
            _build_intra_block_groups(block_assignments), texts, similarity
        )
    )
    cross_block_edges = _verify_candidates(
        _build_cross_block_groups(block_assignments, components, similarity),
        texts,
        similarity,
    )
    edges = union_by_name(
        exact_matches.select("a", "b"), components.toDF("a", "b"), cross_block_edges
    )
    members = connected_components(edges.filter("a != b"))

    min_ids = members.groupBy("component").agg(F.min("node").alias("least"))
    labelled = skew_join(members, materialize(min_ids), ["component"])
    return (
        union_by_name(
            fingerprints.select("id", "size"),
            labelled.selectExpr("node AS id", "least"),
        )
        .groupBy("id")
        .agg(
            F.max("size").alias("n_shingles"),
            F.count("size").alias("row_count"),
            F.coalesce(F.min("least"), "id").alias("component_id"),
        )
    )


def _compute_fingerprints(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "struct<size: long, digest: binary, bands: array<long>, sketch: binary>"
    fingerprint_expr = apply_kernel(
        lambda: partial(fingerprint, similarity), F.col("text"), schema
    )
    weight = F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_BYTES))
    return texts.select(
        "id",
        F.hash("text").alias("version"),
        weight.alias("weight"),
        fingerprint_expr.alias("found"),
    ).select(*_TEXT, "weight", "found.*")


def _filter_shared_buckets(fingerprints: DataFrame) -> DataFrame:
    """Keep fingerprints with shared ``buckets``, adding their total size as ``popularity``."""
    entries = fingerprints.filter("size > 0").select(
        *_TEXT, F.explode("bands").alias("bucket")
    )
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    prefiltered = bloom_filter_join(entries, shared_buckets, "bucket")
    buckets_per_text = (
        skew_join(prefiltered, shared_buckets, ["bucket"], sized_by=[entries])
        .groupBy(*_TEXT)
        .agg(
            F.collect_set("bucket").alias("buckets"), F.sum("count").alias("popularity")
        )
    )
    return fingerprints.drop("bands").join(buckets_per_text, _TEXT)


def _assign_blocks(representatives: DataFrame) -> DataFrame:
    """Assign a ``hub`` and ``block`` to each text that shares a bucket with a different text."""
    entries = representatives.withColumn("bucket", F.explode("buckets"))
    most_popular = F.max(F.struct("popularity", *_TEXT)).alias("hub")
    hubs = entries.groupBy("bucket").agg(most_popular, F.count("*").alias("texts"))
    hubs = materialize(hubs.filter("texts > 1"))
    hub_assignments = (
        skew_join(entries.select(*_TEXT, "bucket"), hubs, ["bucket"])
        .groupBy(*_TEXT)
        .agg(F.max("hub").alias("hub"))
    )
    hub_members = materialize(
        representatives.drop("digest").join(hub_assignments, _TEXT)
    )
    block_counts = hub_members.groupBy("hub").agg(
        F.ceil(F.sum("weight") / BLOCK_BYTES).alias("blocks")
    )
    with_counts = skew_join(
        hub_members, materialize(block_counts.filter("blocks > 1")), ["hub"], "left"
    )
    return with_counts.withColumn(
        "block", F.xxhash64("hub", _hash_bucket(F.coalesce("blocks", F.lit(1))))
    )


def _hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(*_TEXT), num_buckets)


def _build_intra_block_groups(block_assignments: DataFrame) -> DataFrame:
    """Build one comparison group (``meeting``) per block, containing its texts and its hub."""
    members = union_by_name(
        block_assignments.select(*_TEXT, "block"),
        block_assignments.select("hub.id", "hub.version", "block"),
    )
    return (
        members.distinct()
        .join(block_assignments.select(*_TEXT, "sketch", "popularity"), _TEXT)
        .withColumnRenamed("block", "meeting")
        .withColumns({"component": F.col("id"), "side": F.xxhash64(*_TEXT)})
    )


def _build_cross_block_groups(
    block_assignments: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one comparison group per block pair with similar sketches in different components."""
    labelled = block_assignments.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "id"))
    )
    entries = labelled.select(
        *_TEXT, "component", "block", "sketch", F.explode("buckets").alias("bucket")
    )
    tiles = _assign_tiles(
        skew_join(entries, materialize(_find_unresolved_buckets(entries)), ["bucket"])
    )
    candidates = tiles.groupBy("bucket", "tile").applyInArrow(
        lambda tile: find_cross_block_candidates(similarity, tile),
        "id long, version int, component long, block long, other_blocks array<long>",
    )
    # Most of a text's buckets yield the same blocks, so deduplicate the lists before exploding.
    target_blocks = F.array_distinct(F.flatten(F.collect_set("other_blocks"))).alias(
        "hosts"
    )
    group_key = F.xxhash64(F.least("side", "host"), F.greatest("side", "host"))
    return (
        candidates.groupBy(*_TEXT, "component", F.col("block").alias("side"))
        .agg(target_blocks)
        .join(block_assignments.select(*_TEXT, "sketch", "popularity"), _TEXT)
        .withColumn("host", F.explode("hosts"))
        .select(
            *_TEXT,
            "component",
            "side",
            "sketch",
            "popularity",
            group_key.alias("meeting")
        )
    )


def _find_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Find buckets spanning several components and blocks, and their partition (side) counts.

    ``main`` is the bucket's largest component, whose texts need not be compared with each other.
    """
    component_stats = entries.groupBy("bucket", "component").agg(
        F.count("*").alias("texts"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(F.struct("texts", "component")).component.alias("main"),
        F.ceil((F.sum("texts") - F.max("texts")) / TILE_ROWS).alias("stray_sides"),
        F.floor(F.max("texts") / TILE_ROWS).alias("main_sides"),
        (F.min("low") != F.max("high")).alias("spans_blocks"),
    )
    return buckets.filter("stray_sides > 0 AND spans_blocks").drop("spans_blocks")


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Hash-partition each bucket into sides, and create a tile per pair of sides to compare.

    Texts outside the main component get non-negative sides, and a large main component negative
    ones. A small one shares the non-negative sides, so that a small bucket is a single tile.
    """
    is_main = F.col("component") == F.col("main")
    other_sides = F.col("stray_sides")
    main_sides = F.col("main_sides")
    side = F.when(is_main & (main_sides > 0), -1 - _hash_bucket(main_sides)).otherwise(
        _hash_bucket(other_sides)
    )
    first_paired_side = F.when(F.col("side") < 0, 0).otherwise(-main_sides)
    return (
        entries.withColumns({"settled": is_main, "side": side})
        .withColumn(
            "partner", F.explode(F.sequence(first_paired_side, other_sides - 1))
        )
        .withColumn(
            "tile",
            F.xxhash64(F.least("side", "partner"), F.greatest("side", "partner")),
        )
        .drop("main", "stray_sides", "main_sides", "partner")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join candidates to their texts and return each comparison group's verified edges ``a, b``."""
    candidates = materialize(candidates)
    if candidates.isEmpty():
        return candidates.selectExpr("id AS a", "id AS b")
    candidate_texts = bloom_filter_join(texts, candidates, "id")
    return (
        candidates.join(
            candidate_texts.withColumn("version", F.hash("text")).dropDuplicates(_TEXT),
            _TEXT,
        )
        .groupBy("meeting")
        .applyInArrow(
            lambda group: find_spanning_edges(similarity, group), "a long, b long"
        )
    )
