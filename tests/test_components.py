"""Tests for connected components against a pure-Python graph search, and for clustering by shared keys."""

import random
from collections import defaultdict

import pytest

from lauter.operators.components import cluster_by_shared_keys, connected_components
from tests.helpers import make_df, find_connected_components, rows

_draw = random.Random(3)
GRAPHS = {
    "long chain": [(n, n + 1) for n in range(400)],
    "hub and pairs": [(0, n) for n in range(1, 150)]
    + [(n, n + 1) for n in range(200, 260, 2)],
    "random with repeats": [tuple(_draw.sample(range(300), 2)) for _ in range(200)] * 2,
    "empty": [],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_components_match_reference_regardless_of_edge_partitioning(spark, shape):
    edges = GRAPHS[shape]
    edges_df = make_df(spark, "a bigint, b bigint", edges).repartition(4)
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df, edges_per_chunk=40).collect():
        nodes_by_component[component].append(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_clustering_is_transitive_across_shared_keys(spark):
    ids_df = make_df(spark, "id string", [(record_id,) for record_id in "abcdZé"])
    keys_df = make_df(
        spark,
        "id string, key int",
        [("c", 1), ("b", 1), ("b", 2), ("é", 2), ("Z", 2), ("d", 3), ("d", 3)],
    )
    assert rows(
        cluster_by_shared_keys(ids_df, keys_df), "cluster_id", "cluster_size", "id"
    ) == [
        *[("Z", 4, member) for member in "Zbcé"],
        ("a", 1, "a"),
        ("d", 1, "d"),
    ]
