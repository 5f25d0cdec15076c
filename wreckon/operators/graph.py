"""Multi-source shortest paths in an undirected graph with string endpoints ``a, b``.

Each iteration is written to shared storage to truncate lineage, so losing an executor requires
recomputing only one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.operators.components import connected_components
from wreckon.operators.frames import union_by_name
from wreckon.operators.graph_tasks import search_outward
from wreckon.operators.joins import semi_join, shuffle_partitions, skew_join
from wreckon.workspace import drop_materialized, materialize

# Target number of edges for one task to hold in memory.
TASK_EDGES = 200_000
# Join-based BFS runs for this many steps to let the frontier grow, then continues while each step
# consumes at least this fraction of the edges.
FRONTIER_GROWTH_STEPS = 3
MIN_STEP_FRACTION = 0.05
# Region sizes vary, so keep the average below a task's capacity by this factor.
REGION_HEADROOM = 4


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, edges_per_task: int = TASK_EDGES
) -> DataFrame:
    """Return ``node, distance, origin`` for each origin ``node`` and every node reachable from one.

    Ties go to the smallest origin. While the frontier is large, a breadth-first search (BFS)
    expands it one hop at a time using joins. The remaining graph is searched in blocks of
    neighbouring nodes, so a long chain takes one iteration per block rather than one per edge.
    """
    frontier = materialize(
        origins.selectExpr("node", "0 AS distance", "node AS origin").distinct()
    )
    edges = materialize(edges.select("a", "b"))
    visited_levels, should_expand = [], True
    total_count = remaining_count = edges.count()
    while should_expand and remaining_count:
        visited_levels.append(frontier)
        edges, frontier = _expand_frontier(
            edges, frontier, distance=len(visited_levels)
        )
        previous_count = remaining_count
        remaining_count = edges.count()
        should_expand = (
            len(visited_levels) < FRONTIER_GROWTH_STEPS
            or previous_count - remaining_count >= MIN_STEP_FRACTION * total_count
        )
    return union_by_name(
        *visited_levels,
        _search_blocks(_partition_edges(edges, edges_per_task), frontier),
    )


def _join_endpoint_values(
    edges: DataFrame, nodes: DataFrame, column: str, how: str
) -> DataFrame:
    """Join a node attribute onto both edge endpoints as ``<column>_a`` and ``<column>_b``."""
    joined = edges
    for endpoint in "ab":
        values = nodes.select(
            F.col("node").alias(endpoint), F.col(column).alias(f"{column}_{endpoint}")
        )
        joined = skew_join(joined, values, [endpoint], how, sized_by=[edges])
    return joined


def _expand_frontier(
    edges: DataFrame, frontier: DataFrame, distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges with no endpoint in the frontier, and the next frontier."""
    joined = materialize(_join_endpoint_values(edges, frontier, "origin", "left"))
    a_is_unvisited = F.col("origin_a").isNull()
    b_is_unvisited = F.col("origin_b").isNull()
    origin = F.min(F.coalesce("origin_a", "origin_b"))
    next_frontier = (
        joined.where(a_is_unvisited != b_is_unvisited)
        .groupBy(F.when(a_is_unvisited, F.col("a")).otherwise(F.col("b")).alias("node"))
        .agg(F.lit(distance).alias("distance"), origin.alias("origin"))
    )
    return joined.where(a_is_unvisited & b_is_unvisited).select("a", "b"), materialize(
        next_frontier
    )


def _partition_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Assign each edge to a ``block`` sized for one task, co-locating neighbouring edges.

    A component that fits in a task forms one region. Larger ones are split into connected regions.
    """
    component_edges = _assign_edge_regions(edges, connected_components(edges))
    fits_in_task = F.col("count") <= edges_per_task
    oversized = component_edges.where(~fits_in_task).select("a", "b")
    region_edges = component_edges.where(fits_in_task)
    if oversized_count := oversized.count():
        regions = _grow_regions(
            oversized, REGION_HEADROOM * oversized_count // edges_per_task
        )
        region_edges = union_by_name(
            region_edges, _assign_edge_regions(oversized, regions)
        )
    # Small regions share a block. Regions oversized by a high-degree node are salted across blocks.
    salt = F.pmod(F.xxhash64("a", "b"), F.ceil(F.col("count") / (2 * edges_per_task)))
    num_blocks = max(
        4 * (1 + edges.count() // edges_per_task),
        shuffle_partitions(edges.sparkSession),
    )
    block = F.pmod(F.xxhash64("region", salt), F.lit(num_blocks))
    return materialize(region_edges.select("a", "b", block.alias("block")))


def _assign_edge_regions(edges: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the ``region`` of each edge's first endpoint and that region's edge ``count``."""
    region_edges = skew_join(edges, regions.toDF("a", "region"), ["a"])
    region_sizes = materialize(region_edges.groupBy("region").count())
    return materialize(skew_join(region_edges, region_sizes, ["region"]))


def _grow_regions(edges: DataFrame, max_cut_edges: int) -> DataFrame:
    """Return ``node, region``, contracting the graph evenly to at most `max_cut_edges` edges."""
    merges = []
    while not merges or edges.count() > max_cut_edges:
        merges.append(materialize(_select_leaders(edges, seed=len(merges))))
        previous_df = edges
        edges = materialize(_contract_edges(edges, merges[-1]))
        drop_materialized(previous_df)
    regions = merges.pop()
    for leaders in reversed(merges):
        joined = skew_join(
            leaders, regions.toDF("leader", "region"), ["leader"], "left"
        )
        previous_df = regions
        regions = materialize(
            joined.selectExpr("node", "coalesce(region, leader) AS region")
        )
        drop_materialized(previous_df, leaders)
    return regions


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's ``leader``: the lowest-hash node among itself and its neighbours."""

    def hash_column(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_endpoint = F.when(hash_column("a") <= hash_column("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_column("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    endpoints = ("leader_a", "leader_b")
    return (
        _join_endpoint_values(edges, leaders, "leader", "inner")
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _search_blocks(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Search each block locally, repeating when another block improves a shared node's result."""
    node_blocks = edges.select(F.explode(F.array("a", "b")).alias("node"), "block")
    node_blocks = materialize(node_blocks.distinct())
    distances = seeds
    materialized_dfs = []
    pending = skew_join(node_blocks, seeds, ["node"])
    while not (pending := materialize(pending)).isEmpty():
        candidates = (
            semi_join(edges, pending, ["block"])
            .groupBy("block")
            .cogroup(pending.groupBy("block"))
            .applyInPandas(
                search_outward, "node string, distance int, origin string, block long"
            )
        )
        # Existing results have a null block, which sorts first, so ties do not trigger an update.
        nearest = F.min(
            F.struct("distance", "origin", F.col("block").alias("improved_by"))
        )
        merged = (
            union_by_name(distances, candidates)
            .groupBy("node")
            .agg(nearest.alias("nearest"))
        )
        merged = materialize(merged.select("node", "nearest.*"))
        drop_materialized(pending, *materialized_dfs)
        distances = merged.drop("improved_by")
        materialized_dfs = [merged]
        pending = skew_join(node_blocks, merged.dropna(), ["node"]).where(
            "block != improved_by"
        )
    return distances
