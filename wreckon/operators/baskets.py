"""Count item co-occurrences without a self-join.

Rows are first aggregated into one basket (set of items) per group, so basket size is bounded by
item cardinality regardless of group size. Identical baskets are then merged into one weighted row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.operators.frames import union_by_name
from wreckon.operators.joins import shuffle_partitions, skew_join
from wreckon.workspace import drop_materialized, materialize

# Pairs are generated in chunks of this many items to spread a large basket across tasks.
ITEMS_PER_STRIP = 64


def build_baskets(
    rows: DataFrame, group_columns: Sequence[str], item_column: str
) -> DataFrame:
    """Return each distinct sorted set of ``items`` and the number of ``groups`` with that set."""
    baskets = rows.groupBy(*group_columns).agg(
        F.sort_array(F.collect_set(item_column)).alias("items")
    )
    return baskets.groupBy("items").agg(F.count("*").alias("groups"))


def count_items(baskets: DataFrame) -> DataFrame:
    """Count the ``groups`` that contain each ``item``."""
    exploded = baskets.select(F.explode("items").alias("item"), "groups")
    return exploded.groupBy("item").agg(F.sum("groups").alias("groups"))


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Count the ``groups`` that contain both ``a`` and ``b``, where ``a < b``.

    Each basket emits each of its pairs once, and every generated pair appears in the result.
    """
    size = F.size("items")
    chunks = (
        baskets.filter(size > 1)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), size, F.lit(ITEMS_PER_STRIP)))
        )
        .select("groups", F.slice("items", "start", size).alias("items"))
        .repartition(shuffle_partitions(baskets.sparkSession), "items")
    )
    return (
        chunks.select(
            "*", F.posexplode(F.slice("items", 1, ITEMS_PER_STRIP)).alias("at", "a")
        )
        .withColumn("b", F.explode(F.slice("items", F.col("at") + 2, size)))
        .groupBy("a", "b")
        .agg(F.sum("groups").alias("groups"))
    )


def find_frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return every sorted set of ``items`` that occurs in at least `min_support` ``groups``.

    Itemsets grow by one item per iteration. Each row holds a frequent ``prefix`` and the remaining
    basket items that could extend it, and identical rows are aggregated. Spark's FP-growth is not
    used because baskets of a few hundred items cause a stack overflow in its tasks.
    """
    candidates = materialize(baskets.withColumn("prefix", F.slice("items", 1, 0)))
    extended_prefix = F.array_append("prefix", F.col("item"))
    support = F.sum("groups").alias("groups")
    itemsets = []
    while not itemsets or not candidates.isEmpty():
        counts = (
            candidates.withColumn("item", F.explode("items"))
            .groupBy("prefix", "item")
            .agg(support)
        )
        frequent = materialize(counts.filter(F.col("groups") >= min_support))
        itemsets.append(frequent.select(extended_prefix.alias("items"), "groups"))

        # Apriori pruning: an item that is infrequent with a prefix stays so as the prefix grows.
        extensions = frequent.groupBy("prefix").agg(
            F.collect_list("item").alias("viable")
        )
        suffix = F.slice("items", F.col("at") + 2, F.size("items"))
        previous_candidates = candidates
        candidates = materialize(
            skew_join(candidates, extensions, ["prefix"])
            .select(
                "prefix", "groups", F.array_intersect("items", "viable").alias("items")
            )
            .select("*", F.posexplode("items").alias("at", "item"))
            .filter(F.col("at") + 1 < F.size("items"))
            .groupBy(extended_prefix.alias("prefix"), suffix.alias("items"))
            .agg(support)
        )
        drop_materialized(previous_candidates)
    return union_by_name(*itemsets)
