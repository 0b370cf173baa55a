"""Graph algorithms against brute-force versions on small hand-built graphs."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelgraph.operators import network
from reelgraph.session import checkpoint_root
from reelgraph.sinks.bundle import exists, list_dirs

# A hub (1) joined to a ring, a triangle 10-11-12 hanging off the hub,
# a separate component, a duplicate edge, a self-loop and an isolated vertex.
EDGES = [(1, 2), (1, 3), (1, 4), (2, 3), (3, 4), (4, 5), (5, 6), (6, 2), (1, 10), (10, 11), (11, 12),
         (12, 10), (1, 12), (20, 21), (21, 22), (2, 1), (7, 7)]
VERTICES = sorted({v for e in EDGES for v in e} | {99})


def edge_df(spark, edges, weight=False):
    if weight:
        return spark.createDataFrame([(a, b, 1) for a, b in edges], "src bigint, dst bigint, weight bigint")
    return spark.createDataFrame(edges, "src bigint, dst bigint")


def adjacency(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def test_connected_components(spark):
    verts = spark.createDataFrame([(v,) for v in VERTICES], "id bigint")
    got = {r.id: r.component for r in network.connected_components(verts, edge_df(spark, EDGES)).collect()}
    adj = adjacency(EDGES)
    want = {}
    for v in VERTICES:
        seen, todo = {v}, [v]
        while todo:
            for w in adj[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        want[v] = min(seen)
    assert got == want


def test_connected_components_long_chain(spark):
    # A long path with shuffled ids needs many label-propagation rounds but
    # few star rounds.
    ids = list(range(1, 301))
    random.Random(7).shuffle(ids)
    chain = list(zip(ids, ids[1:]))
    verts = spark.createDataFrame([(v,) for v in ids], "id bigint")
    got = {r.component for r in network.connected_components(verts, edge_df(spark, chain)).collect()}
    assert got == {1}


def test_bipartite_hops(spark):
    links = [(1, 100), (2, 100), (2, 101), (3, 101), (4, 102), (3, 103), (5, 103), (1, 100), (6, 104)]
    df = spark.createDataFrame(links, "person bigint, item bigint")
    got = {r.person: r.hops for r in network.bipartite_hops(df, 1).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 5: 3}


def test_pagerank_matches_dense_iteration(spark):
    links = [(1, 100), (2, 100), (2, 101), (3, 101), (3, 102), (4, 102), (1, 101), (5, 103), (6, 103),
             (1, 100), (7, 104)]
    df = spark.createDataFrame(links, "left bigint, right bigint")
    got = {r.id: r.rank for r in network.bipartite_pagerank(df, tol=1e-10).collect()}
    uniq = sorted(set(links))
    ids = sorted({v for e in uniq for v in e})
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    adj = np.zeros((n, n))
    for a, b in uniq:
        adj[idx[a], idx[b]] = adj[idx[b], idx[a]] = 1
    deg = adj.sum(axis=0)
    x = np.full(n, 1 / n)
    for _ in range(5000):
        x = 0.15 / n + 0.85 * adj @ (x / deg)
    assert sum(got.values()) == pytest.approx(1.0)
    for v in ids:
        assert got[v] == pytest.approx(x[idx[v]], rel=1e-6)


def test_rounds_leave_one_table(spark):
    rounds = network.Rounds()
    table = spark.range(5).toDF("n")
    for _ in range(6):
        before = dict(rounds.paths)
        table = rounds.keep("numbers", table.selectExpr("n + 1 AS n"))
        assert not any(exists(spark, p) for p in before.values())
    assert sorted(r.n for r in table.collect()) == [6, 7, 8, 9, 10]


def test_pagerank_disk_does_not_grow_with_rounds(spark):
    def tables():
        return set(list_dirs(spark, checkpoint_root(spark)))

    df = spark.createDataFrame([(i, 100 + i * j % 7) for i in range(20) for j in range(3)], "left bigint, right bigint")
    grown = []
    for tol in (1e-1, 1e-3):
        before = tables()
        network.bipartite_pagerank(df, tol=tol)
        grown.append(len(tables() - before))
    assert grown[0] == grown[1]


def test_triangle_counts(spark):
    got = {r.vertex: (r.degree, r.triangles) for r in network.triangle_counts(edge_df(spark, EDGES)).collect()}
    adj = adjacency(EDGES)
    for v, ns in adj.items():
        tri = sum(1 for x, y in itertools.combinations(sorted(ns), 2) if y in adj[x])
        assert got[v] == (len(ns), tri), v
    assert set(got) == set(adj)


def test_core_numbers(spark):
    got = {r.vertex: r.core for r in network.core_numbers(edge_df(spark, EDGES)).collect()}
    adj = {v: set(ns) for v, ns in adjacency(EDGES).items()}
    core, k = {}, 0
    remaining = dict(adj)
    while remaining:
        v = min(remaining, key=lambda x: len(remaining[x]))
        k = max(k, len(remaining[v]))
        core[v] = k
        for w in remaining[v]:
            remaining[w].discard(v)
        del remaining[v]
    assert got == core


def test_core_numbers_from_few_edges(spark):
    # A dense middle with a long fringe, which falls one vertex after another.
    draw = random.Random(3)
    edges = [(a, b) for a in range(12) for b in range(a) if draw.random() < 0.7]
    edges += [(i, i + 1) for i in range(11, 24)] + [(i, i + 2) for i in range(11, 23)] + [(0, i) for i in range(12, 20)]
    whole, picked = ({r.vertex: r.core for r in network.core_numbers(edge_df(spark, edges), few=n).collect()} for n in (1000, 4))
    adj, core, k = {v: set(ns) for v, ns in adjacency(edges).items()}, {}, 0
    while adj:
        v = min(adj, key=lambda x: len(adj[x]))
        k = max(k, len(adj[v]))
        core[v] = k
        for w in adj.pop(v):
            adj[w].discard(v)
    assert whole == picked == core


def test_placed_edges_are_not_sorted_again(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    edges = network.place_edges(edge_df(spark, EDGES), "src")
    edges.edges.count()
    spark.conf.set(limit, "-1")
    plan = edges.join(spark.range(30).withColumnRenamed("id", "src"))._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(limit, before)
    edges.release()
    assert "SortMergeJoin" in plan
    between = plan.split("SortMergeJoin")[1].split("InMemoryTableScan")[0]
    assert "Sort [" not in between and "Exchange" not in between


def test_label_propagation_stays_within_components(spark):
    labels = {r.vertex: r.label for r in network.label_propagation(edge_df(spark, EDGES, weight=True)).collect()}
    adj = adjacency(EDGES)
    assert set(labels) == set(adj)
    assert labels[20] == labels[21] == labels[22] and labels[20] in (20, 21, 22)
    assert labels[1] not in (20, 21, 22)


def test_label_propagation_is_deterministic(spark):
    first = {r.vertex: r.label for r in network.label_propagation(edge_df(spark, EDGES, weight=True)).collect()}
    shuffled = edge_df(spark, list(reversed(EDGES)), weight=True).repartition(3)
    second = {r.vertex: r.label for r in network.label_propagation(shuffled).collect()}
    assert first == second


def test_label_propagation_sends_only_moved_votes(spark, monkeypatch):
    """Four groups of eight: once they agree on labels, few sums of votes are left of their many edges."""
    kept, keep = [], network.Rounds.keep

    def noted(self, name, df):
        out = keep(self, name, df)
        kept.append((name, out.count()))
        return out

    monkeypatch.setattr(network.Rounds, "keep", noted)
    groups = [range(g, g + 8) for g in (10, 30, 50, 70)]
    edges = [e for g in groups for e in itertools.combinations(g, 2)]
    labels = {r.vertex: r.label for r in network.label_propagation(edge_df(spark, edges, weight=True)).collect()}
    assert all(labels[v] in g for g in groups for v in g)
    votes = [n for name, n in kept if name == "votes"]
    assert votes and votes[-1] <= len(edges)  # 224 votes at first, one for each end of an edge


def test_edges_of_a_hub_are_not_gathered(spark):
    """The centre's edges stay in the partitions they are in when its row is added."""
    edges = spark.range(2, 4002, numPartitions=4).selectExpr("1L AS u", "id AS v").unionByName(
        spark.range(2, 4002, numPartitions=4).selectExpr("id AS u", "1L AS v"))
    known = edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    out = network._with_vertex(edges, 8000, known)
    assert out.count() == 8000 and out.filter("u = 1 AND m = 2").count() == 4000
    parts = out.filter("u = 1").groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) >= 4 and max(r["count"] for r in parts) <= 1000
