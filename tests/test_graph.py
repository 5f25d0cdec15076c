"""Check graph and fuzzy-matching operators against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import as_if_huge, to_multiset, reference_components, collect_tuples
from wreckon.operators import components, graph, similarity
from wreckon.operators.frames import create_literal_df


def chain(prefix: str, length: int) -> list[tuple]:
    return [(f"{prefix}{n:04}", f"{prefix}{n + 1:04}") for n in range(length)]


def random_edges(num_nodes: int, num_edges: int) -> list[tuple]:
    rng = random.Random(0)
    return [
        (f"t{rng.randrange(num_nodes)}", f"t{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def reference_nearest_origins(edges: list[tuple], origins: list[str]) -> list[tuple]:
    nearest = {origin: (0, origin) for origin in origins}
    previous = None
    while nearest != previous:
        previous = dict(nearest)
        for a, b in edges + [edge[::-1] for edge in edges]:
            if a in nearest:
                candidate = (nearest[a][0] + 1, nearest[a][1])
                nearest[b] = min(nearest.get(b, candidate), candidate)
    return [
        (node, *distance_and_origin) for node, distance_and_origin in nearest.items()
    ]


def compute_components(spark, edges: list[tuple], task_edges: int) -> set[frozenset]:
    edges_df = create_literal_df(spark, edges, "a string, b string").repartition(8)
    labels = collect_tuples(components.connected_components(edges_df, task_edges))
    assert len(labels) == len(dict(labels))
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


@pytest.mark.parametrize("task_edges", [30, components.EDGES_PER_TASK])
def test_components_of_long_chain_and_random_graph(spark, task_edges):
    edges = (
        chain("c", 1000)
        + random_edges(300, 200)
        + [("loop", "loop"), ("", "x"), ("x", "")]
    )
    assert compute_components(spark, edges, task_edges) == reference_components(edges)


@pytest.mark.parametrize("task_edges", [40, components.EDGES_PER_TASK])
def test_components_with_hub_node_and_broadcasts_disabled(spark, task_edges):
    edges = [("hub", f"t{n}") for n in range(60)] + random_edges(200, 100)
    with as_if_huge(spark):
        assert compute_components(spark, edges, task_edges) == reference_components(
            edges
        )


@pytest.mark.parametrize("task_edges", [60, graph.TASK_EDGES])
def test_nearest_origins_with_ties_and_long_paths(spark, task_edges):
    long_paths = [("t1", "a0000"), ("t2", "b0000"), *chain("a", 100), *chain("b", 100)]
    edges = (
        random_edges(80, 120) + long_paths + chain("tie", 4) + chain("unreached", 200)
    )
    origins = ["t7", "t30", "tie0000", "tie0004", "alone"]
    nearest_df = graph.find_nearest_origins(
        create_literal_df(spark, edges, "a string, b string"),
        create_literal_df(spark, zip(origins * 2), "node string"),
        task_edges,
    )
    assert to_multiset(nearest_df) == to_multiset(
        reference_nearest_origins(edges, origins)
    )


def test_nearest_origins_when_chain_leads_to_hub_node(spark):
    hub_edges = [("c0020", f"t{n}") for n in range(0, 300, 2)]
    edges = chain("c", 20) + hub_edges + random_edges(300, 300)
    origins = ["c0000"]
    edges_df = create_literal_df(spark, edges, "a string, b string")
    nearest_df = graph.find_nearest_origins(
        edges_df, create_literal_df(spark, zip(origins), "node string"), 50
    )
    assert to_multiset(nearest_df) == to_multiset(
        reference_nearest_origins(edges, origins)
    )


def random_texts(alphabet: str, lengths: list[int], count: int) -> list[str]:
    rng = random.Random(0)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)}
    )


def test_each_one_substitution_pair_is_found_once(spark):
    codes = random_texts("AB7", [7, 8], 400)
    expected = [
        (a, b, diff_positions[0])
        for a, b in combinations(codes, 2)
        if len(a) == len(b)
        and len(
            diff_positions := [pos for pos, (x, y) in enumerate(zip(a, b), 1) if x != y]
        )
        == 1
    ]
    pairs_df = similarity.find_one_substitution_pairs(
        create_literal_df(spark, zip(codes), "code string"), "code"
    )
    assert len(expected) > 50
    assert to_multiset(pairs_df.select("a.code", "b.code", "position")) == to_multiset(
        expected
    )


def is_one_edit_apart(a: str, b: str) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


@pytest.mark.parametrize("stretch", [1, 2, 128])
def test_one_edit_edges_yield_same_components_as_all_pairs(spark, monkeypatch, stretch):
    monkeypatch.setattr(similarity, "STRETCH_LENGTH", stretch)
    texts = random_texts("abcdé\N{AUTOMOBILE}", [3, 4, 5, 5, 6], 200)
    texts_df = create_literal_df(spark, zip(texts), "text string").withColumn(
        "node", F.col("text")
    )
    edges = collect_tuples(similarity.build_one_edit_edges(texts_df, "text", "node"))
    expected = reference_components(
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    )
    assert len(expected) > 3
    assert reference_components(edges) == expected
