"""Graph jobs checked against plain-Python answers on small graphs."""

from __future__ import annotations

import random

from starforge.operators.graph import connected_components, dag_depth_and_ancestors


def python_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(1, 60))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node bigint"),
                               spark.createDataFrame(edges, "src bigint, dst bigint"))
    expected = python_components(nodes, [(a, b) for a, b in edges if a != b])
    assert {r["node"]: (r["component_id"], r["component_size"]) for r in got.collect()} == expected


def test_depth_and_ancestors_with_a_cycle(spark):
    # PR 1: a <- b <- c, and d with parents b and c (a merge). PR 2: x <-> y cycle, z after it.
    nodes = [(1, n) for n in "abcd"] + [(2, n) for n in "xyzw"]
    edges = [(1, "b", "a"), (1, "c", "b"), (1, "d", "b"), (1, "d", "c"),
             (2, "x", "y"), (2, "y", "x"), (2, "z", "y")]
    out = dag_depth_and_ancestors(spark.createDataFrame(nodes, "g bigint, node string"),
                                  spark.createDataFrame(edges, "g bigint, child string, parent string"),
                                  "g")
    got = {(r["g"], r["node"]): (r["depth"], r["ancestors"]) for r in out.collect()}
    assert got == {(1, "a"): (0, 0), (1, "b"): (1, 1), (1, "c"): (2, 2), (1, "d"): (3, 3),
                   (2, "x"): (None, None), (2, "y"): (None, None), (2, "z"): (None, None),
                   (2, "w"): (0, 0)}


def test_a_long_chain_is_one_component(spark):
    n = 1000
    edges = spark.range(1, n).selectExpr("id AS src", "id + 1 AS dst")
    found = connected_components(spark.range(1, n + 1).toDF("node"), edges)
    assert {(r["component_id"], r["component_size"]) for r in found.collect()} == {(1, n)}


def test_depth_and_ancestors_of_a_long_history(spark):
    rng, n = random.Random(3), 150
    parents = {i: {i - 1, rng.randrange(max(0, i - 9), i)} if i % 5 == 0 else {i - 1} for i in range(1, n)}
    ancestors, depth = {0: set()}, {0: 0}
    for i, above in parents.items():
        ancestors[i] = above.union(*[ancestors[p] for p in above])
        depth[i] = 1 + max(depth[p] for p in above)
    edges = [(1, i, p) for i, above in parents.items() for p in above]
    out = dag_depth_and_ancestors(spark.createDataFrame([(1, i) for i in range(n)], "g bigint, node bigint"),
                                  spark.createDataFrame(edges, "g bigint, child bigint, parent bigint"), "g")
    assert {r["node"]: (r["depth"], r["ancestors"]) for r in out.collect()} == {
        i: (depth[i], len(ancestors[i])) for i in range(n)}
