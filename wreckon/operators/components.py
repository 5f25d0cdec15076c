"""Connected components of an undirected graph ``a, b``, using one distributed method at any scale."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wreckon.operators.component_tasks import local_roots
from wreckon.operators.joins import shuffle_partitions, skew_join
from wreckon.workspace import drop_materialized, materialize

# The number of edges that a task holds in memory at a time.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for every edge endpoint. A component's ID is one of its nodes.

    In each iteration, tasks contract their local edges into trees, each rooted at its node with
    the lowest hash. A node in several trees links their roots, and those links form the next
    iteration's graph. Reseeding the hash each iteration removes a constant fraction of the nodes
    regardless of topology, so a chain of n nodes takes about log n iterations (Boegeholz, Brand
    and Todor, "In-database connected component analysis", 2020). A high-degree node produces one
    row per tree rather than one per neighbour.

    Each iteration reads from shared storage, which truncates lineage and ensures that a retried
    task receives its edges in the same order and builds the same trees.
    """
    input_edges = edges = materialize(edges.select("a", "b"))
    contractions = []
    while not contractions or not edges.isEmpty():
        contractions.append(
            materialize(_contract_edges(edges, len(contractions), edges_per_task))
        )
        edges = (
            contractions[-1]
            .filter("root != leader")
            .selectExpr("root AS a", "leader AS b")
        )
    drop_materialized(input_edges)

    leaders = [
        trees.filter("root = leader").select("node", "leader") for trees in contractions
    ]
    labels = leaders.pop().toDF("node", "component")
    while leaders:
        joined = skew_join(
            leaders.pop(), labels.toDF("leader", "component"), ["leader"], "left"
        )
        previous_labels = labels
        labels = materialize(
            joined.selectExpr("node", "coalesce(component, leader) AS component")
        )
        drop_materialized(previous_labels, contractions.pop())
    return labels


def with_component(nodes: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in `node_column`. Isolated nodes use their own ID."""
    partitioned_edges = edges.repartition(_get_parallelism(edges), "a", "b")
    labels = connected_components(partitioned_edges).withColumnRenamed(
        "node", node_column
    )
    labelled = nodes.join(labels, node_column, "left")
    return materialize(
        labelled.withColumn("component", F.coalesce("component", node_column))
    )


def _get_parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    return min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def _contract_edges(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    """Return each ``node`` with its local ``root`` per tree and its lowest-hash root as ``leader``."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.select(
        "a", "b", *(F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    )
    trees = ranked.mapInArrow(
        partial(local_roots, edges_per_task), f"node {node_type}, root {node_type}"
    )
    min_root = F.min(F.struct(F.xxhash64(F.lit(seed), "root"), "root"))
    return (
        trees.repartition(_get_parallelism(edges), "node")
        .distinct()
        .withColumn("leader", min_root.over(Window.partitionBy("node")).root)
    )
