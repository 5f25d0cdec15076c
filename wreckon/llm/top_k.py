"""Exact nearest neighbours by integer inner product."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wreckon.llm.block_search import HIT, search_tile
from wreckon.llm.columns import named
from wreckon.llm.tables import read_table
from wreckon.operators.joins import shuffle_partitions
from wreckon.workspace import materialize

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.v, d.v)::BIGINT AS score
    FROM usable q JOIN usable d ON q.vec_id <> d.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""


def nearest_embeddings(
    spark: SparkSession, folder: str, query_every: int = 20
) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by `query_every`."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(vectors.where(F.col("vec_id") % query_every == 0), vectors, k=20)


def quantize(column: str, scale: int = 64) -> Column:
    """Map each element to ``floor(scale * x)``, or to null for null, NaN or long overflow."""

    def quantize_element(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(named(column), quantize_element)


def top_k(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_rows: int = 16_384,
    group_rows: int = 1024,
) -> DataFrame:
    """Return ``query_id, rank, <id_column>, score`` for each query's `k` highest inner products.

    Documents are hash-partitioned into shards and queries into groups of roughly the given sizes.
    Each (group, shard) pair is searched in a single task and emits at most `k` hits per query.
    Nothing is broadcast. `skip_own` excludes the document with the same id as the query.

    Ties go to the smaller id, and all documents are returned if there are fewer than `k`. Rows with
    a null id, vector or element are ignored. Rows are deduplicated by id, keeping the minimum
    vector in sort order. Shorter vectors are zero-padded. Scores must fit in a long.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    spark = docs.sparkSession
    queries = materialize(_prepare_vectors(queries, id_column, vector_column))
    docs = materialize(_prepare_vectors(docs, id_column, vector_column))
    num_groups = max(math.ceil(queries.count() / group_rows), 1)
    min_shards = math.ceil(spark.sparkContext.defaultParallelism / num_groups)
    num_shards = max(math.ceil(docs.count() / shard_rows), min_shards)
    num_partitions = min(2 * num_groups * num_shards, 4 * shuffle_partitions(spark))

    def group_by_tile(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> GroupedData:
        return (
            df.withColumn(bucket_column, F.pmod(F.hash("id"), F.lit(num_buckets)))
            .withColumn(
                replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            .repartition(num_partitions, "group", "shard")
            .groupBy("group", "shard")
        )

    hits = (
        group_by_tile(queries, "group", num_groups, "shard", num_shards)
        .cogroup(group_by_tile(docs, "shard", num_shards, "group", num_groups))
        .applyInArrow(
            lambda query_group, doc_shard: search_tile(
                k, skip_own, query_group, doc_shard
            ),
            from_arrow_schema(HIT),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = hits.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked.where(F.col("rank") <= k)


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = named(vector_column).cast("array<long>")
    return (
        df.where(named(id_column).isNotNull() & F.forall(vector, F.isnotnull))
        .groupBy(named(id_column).cast("long").alias("id"))
        .agg(F.min(vector).alias("vector"))
    )
