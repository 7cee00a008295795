"""Connected components, against merging the links one by one."""

import random

import pytest

from feedhouse.operators import graph


def merged(nodes, links):
    label = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {n: low if c == high else c for n, c in label.items()}
    return label


RNG = random.Random(5)
GRAPHS = {"chain": [(i, i + 1) for i in range(40)], "ring": [(i, (i + 1) % 41) for i in range(41)],
          "random": [(RNG.randrange(60), RNG.randrange(60)) for _ in range(45)], "greatest in the centre": [(59, i) for i in range(3, 30)],
          "repeated and to itself": [(4, 4), (5, 4), (4, 5), (5, 4)], "none": []}


@pytest.mark.parametrize("name", GRAPHS)
def test_labels_are_the_smallest_linked_nodes(spark, name):
    nodes = spark.range(60).toDF("node")
    found = graph.connected_components(nodes, spark.createDataFrame(GRAPHS[name], "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(merged(range(60), GRAPHS[name]).items())


def test_links_to_the_smallest_node_are_not_rewritten(spark, monkeypatch):
    rounds, rewrite = [], graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda edges: rounds.append(1) or rewrite(edges))
    links = spark.createDataFrame([(7, 3), (3, 9), (12, 3), (1, 2)], "a long, b long")
    found = graph.connected_components(spark.createDataFrame([(n,) for n in (1, 2, 3, 7, 9, 12)], "node long"), links)
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 3), (7, 3), (9, 3), (12, 3)]
    assert not rounds
