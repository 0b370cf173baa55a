"""Iterative graph algorithms on edge DataFrames.

Each algorithm is a loop of joins and aggregations over vertex and edge
tables. Every round's result is written to the session's shared
checkpoint folder, which cuts the lineage (so a lost executor recomputes
at most one round) and keeps plans small. The only values brought to the
driver are per-round scalars that decide when to stop, mostly taken as
observations of the checkpoint job itself rather than by extra jobs.

Hot vertices (a person credited on a large share of all titles) never
gather in one task: per-vertex results are aggregations with map-side
combining; edges that stay in place between rounds are laid out with a hub's
edges over several partitions (``PlacedEdges``); other joins of edges are with
materialised per-vertex tables, which adaptive execution splits when skewed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from reelgraph.session import materialised as _cut
from reelgraph.session import scratch_dir
from reelgraph.sinks.bundle import remove_own

#: Vertices up to which a table of them is copied to every executor.
FEW_VERTICES = 500_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class Rounds:
    """Tables of an iterative job, of which only the latest are kept.

    Each is written as Parquet to the shared checkpoint folder. Once a table is
    complete, the one that had its name is removed, and shuffle files that no
    table needs any more are given up, so disk use does not grow with the rounds."""

    def __init__(self) -> None:
        self.paths: dict[str, str] = {}
        self.written = 0

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        path = scratch_dir(spark, name)
        df.write.parquet(path)
        if name in self.paths:
            remove_own(spark, self.paths[name])
        self.paths[name] = path
        self.written += 1
        if self.written % 4 == 0:
            spark.sparkContext._jvm.System.gc()  # Spark removes shuffle files when their tables are collected
        return spark.read.schema(df.schema).parquet(path)

    def counted(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """The kept table and its number of rows, counted as it is written."""
        obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
        return self.keep(name, df.observe(obs, F.count(F.lit(1)).alias("n"))), obs.get["n"]


@dataclass(frozen=True)
class PlacedEdges:
    """Edges partitioned by one end and kept in executor storage, so that each
    round's join on that end shuffles only the per-vertex side.

    A vertex with more than a quarter of an average partition's edges is a hub:
    its edges are dealt over several parts, and its row of a per-vertex table is
    copied to each of them. Hubs thus number fewer than four per partition,
    which bounds the broadcast table of hubs. The lineage is one shuffle from a
    checkpoint."""

    edges: DataFrame
    by: str
    hubs: DataFrame
    count: int

    def join(self, vertices: DataFrame) -> DataFrame:
        """Edges with the columns of their vertex's row in ``vertices``."""
        parts = F.sequence(F.lit(0), F.coalesce(F.col("_parts"), F.lit(1)) - 1)
        copied = vertices.join(F.broadcast(self.hubs), self.by, "left").withColumn("_part", F.explode(parts)) \
            .drop("_parts").repartition(_partitions(self.edges), self.by, "_part")
        return self.edges.join(copied, [self.by, "_part"]).drop("_part")

    def release(self) -> None:
        self.edges.unpersist()


def place_edges(df: DataFrame, by: str) -> PlacedEdges:
    """Lay out materialised edges for repeated joins on the vertex column ``by``."""
    n = _partitions(df)
    count = df.count()
    share = count // (4 * n) + 1
    hubs = _cut(df.groupBy(by).agg(F.count(F.lit(1)).alias("_d")).filter(F.col("_d") > share)
                .select(by, F.ceil(F.col("_d") / share).cast("int").alias("_parts")))
    part = F.coalesce(F.pmod(F.hash(*df.columns), F.col("_parts")), F.lit(0))
    out = df.join(F.broadcast(hubs), by, "left").withColumn("_part", part).drop("_parts") \
        .repartition(n, by, "_part").sortWithinPartitions(by, "_part").persist(StorageLevel.MEMORY_AND_DISK)
    return PlacedEdges(out, by, hubs, count)


def undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges as (a, b) with a < b; self-loops dropped."""
    return edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")) \
        .filter(F.col("a") != F.col("b")).distinct()


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _with_vertex(edges: DataFrame, count: int, known: DataFrame) -> DataFrame:
    """``edges`` (u, v) with the columns of ``u`` in ``known``, which has a row for
    each ``u`` with the number ``n`` of its edges.

    Vertices with more than a quarter of an average partition's edges number fewer
    than four per partition. Their rows are copied to wherever their edges are; a
    shuffle would bring together and sort millions of edges of one vertex, packed too
    small for adaptive execution to see that they need to be split."""
    share = count // (4 * _partitions(edges)) + 1
    hubs = F.broadcast(known.filter(F.col("n") > share))
    few = edges.join(hubs.select("u"), "u", "left_anti").join(known.filter(F.col("n") <= share), "u")
    return edges.join(hubs, "u").unionByName(few).drop("n")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) with component = smallest vertex id of its component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014):
    each round only relinks vertices to smaller neighbours, and the edge
    set converges to stars centred on each component's minimum in
    O(log^2 n) rounds. No task gathers the edges of such a centre. Isolated vertices are their own component."""
    obs0 = Observation(f"stars-{uuid.uuid4().hex[:8]}")
    rounds, step = Rounds(), 0
    e = rounds.keep("edges-0", undirected(edges).observe(obs0, F.count(F.lit(1)).alias("n")))
    edges_now = obs0.get["n"]
    while True:
        step += 1
        # Large star: link every larger neighbour of u to the minimum of u's neighbourhood.
        both = _both_ways(e)
        m = rounds.keep("smallest", both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n")))
        large = _with_vertex(both, 2 * edges_now, m).filter(F.col("v") > F.col("u")) \
            .select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b")) \
            .filter(F.col("a") != F.col("b")).distinct()
        large, n_large = rounds.counted("large-star", large)
        # Small star: link u and its smaller neighbours to the smallest of them.
        down = _both_ways(large).filter(F.col("v") < F.col("u"))
        m2 = rounds.keep("smaller", down.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n")))
        small = _with_vertex(down, n_large, m2).select(F.col("v").alias("x"), "m") \
            .unionByName(m2.select(F.col("u").alias("x"), "m")) \
            .select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b")) \
            .filter(F.col("a") != F.col("b")).distinct()
        obs = Observation(f"stars-{uuid.uuid4().hex[:8]}")
        # Two names in turn, as the edges before are still compared.
        small = rounds.keep(f"edges-{step % 2}", small.observe(obs, F.count(F.lit(1)).alias("n")))
        changed = obs.get["n"] != edges_now or small.exceptAll(e).limit(1).count() > 0
        edges_now = obs.get["n"]
        e = small
        if not changed:
            break
    comp = _both_ways(e).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    ids = vertices.select("id").distinct()
    return ids.join(comp.withColumnRenamed("u", "id"), "id", "left") \
        .select("id", F.coalesce("component", "id").alias("component"))


def bipartite_hops(links: DataFrame, source: int) -> DataFrame:
    """Breadth-first hops between people who share an item.

    ``links`` holds (person, item) pairs; two people are adjacent when they
    share an item. Returns (person, hops) for every person reachable from
    ``source`` (hops 0 for the source). Each round expands the frontier's
    unvisited items, then those items' unvisited people, so every item and
    person is expanded once. The links stay in executor storage twice,
    partitioned by person and by item, so a round shuffles only the
    frontier and the newly reached items."""
    base = _cut(links.select("person", "item").distinct())
    by_person = place_edges(base, "person")
    by_item = place_edges(base, "item")
    spark = base.sparkSession
    visited = _cut(spark.createDataFrame([(source, 0)], "person bigint, hops int"))
    frontier = visited.select("person")
    seen_items = _cut(spark.createDataFrame([], "item bigint"))
    hop = 0
    while True:
        hop += 1
        reached = by_person.join(frontier).select("item").distinct()
        obs = Observation(f"hops-items-{uuid.uuid4().hex[:8]}")
        items = _cut(reached.join(seen_items, "item", "left_anti").observe(obs, F.count(F.lit(1)).alias("n")))
        if obs.get["n"] == 0:
            break
        seen_items = _cut(seen_items.unionByName(items))
        met = by_item.join(items).select("person").distinct()
        obs = Observation(f"hops-people-{uuid.uuid4().hex[:8]}")
        people = _cut(met.join(visited, "person", "left_anti").observe(obs, F.count(F.lit(1)).alias("n")))
        if obs.get["n"] == 0:
            break
        visited = _cut(visited.unionByName(people.withColumn("hops", F.lit(hop))))
        frontier = people
    by_person.release()
    by_item.release()
    return visited


def bipartite_pagerank(links: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """PageRank of the undirected graph whose vertices are the distinct ends
    of (left, right) links and whose edges are the distinct links.

    r(v) = (1 - d)/N + d * sum over neighbours u of r(u)/deg(u), summing to 1.

    Rather than iterating that map alone (whose error shrinks by about d per
    round), each round mixes its result with the ranks before by Chebyshev's
    weights. The map's eigenvalues lie in [-d, d], as the graph is undirected, so
    the error shrinks by about 0.56 per round for d = 0.85, whatever the
    graph's shape. The weights are known beforehand: a round is one join of the
    edges with the ranks plus an aggregation, and writes one narrow table; the
    edges stay partitioned in executor storage. Stops when every vertex's
    residual is below ``tol`` times (1 - d)/N, which bounds the relative error
    of every rank by ``tol``."""
    rounds = Rounds()
    e = rounds.keep("links", links.select(F.col("left").alias("u"), F.col("right").alias("v")).distinct())
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    placed = place_edges(both, "u")
    vertices = rounds.keep("vertices", e.select(F.col("u").alias("id"), F.lit(0).alias("side")).unionByName(
        e.select(F.col("v").alias("id"), F.lit(1).alias("side"))).groupBy("id").agg(F.count(F.lit(1)).alias("deg"), F.min("side").alias("side")))
    counts = {r.side: r.n for r in vertices.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_left, n_right = counts.get(0, 0), counts.get(1, 0)
    base = (1 - damping) / max(n_left + n_right, 1)

    def side_mass(mine: int, other: int) -> float:
        return base * (mine + damping * other) / (1 - damping * damping)

    # Start from each side's fixed-point mass, spread over its vertices by their degrees.
    links_now = max(placed.count // 2, 1)
    start = F.when(F.col("side") == 0, side_mass(n_left, n_right)).otherwise(side_mass(n_right, n_left)) * F.col("deg") / links_now
    state = vertices.select("id", "deg", start.alias("rank"), F.lit(0.0).alias("before"))
    weight = 1.0
    while True:
        sums = placed.join(state.select(F.col("id").alias("u"), (F.col("rank") / F.col("deg")).alias("w"))) \
            .groupBy(F.col("v").alias("id")).agg(F.sum("w").alias("s"))
        mapped = base + damping * F.col("s")
        stats = Observation(f"pagerank-{uuid.uuid4().hex[:8]}")
        moved = state.join(sums, "id").select(
            "id", "deg", (weight * (mapped - F.col("before")) + F.col("before")).alias("rank"), F.col("rank").alias("before"),
            F.abs(mapped - F.col("rank")).alias("off")).observe(stats, F.max("off").alias("worst")).drop("off")
        state = rounds.keep("ranks", moved)
        worst = stats.get["worst"]
        if worst is None or worst < tol * base:
            break
        weight = 1 / (1 - damping * damping * (weight / 4 if weight > 1 else 1 / 2))
    placed.release()
    return state.select("id", F.col("before").alias("rank"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """(vertex, degree, triangles) for every vertex with an edge.

    Edges are oriented from the lower to the higher (degree, id) end, so
    each vertex keeps at most about sqrt(2m) out-neighbours; the wedges of
    those out-neighbours are closed by a join with the edge set, each
    triangle is found once at its lowest vertex and credited to its three
    corners."""
    e = _cut(undirected(edges))
    both = _both_ways(e)
    deg = _cut(both.groupBy("u").agg(F.count(F.lit(1)).alias("d")))
    da = deg.select(F.col("u").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("u").alias("b"), F.col("d").alias("db"))
    ranked = e.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    out = _cut(ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
                             F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y")))
    o1, o2 = out.alias("o1"), out.alias("o2")
    wedges = o1.join(o2, (F.col("o1.x") == F.col("o2.x")) & (F.col("o1.y") < F.col("o2.y"))) \
        .select(F.col("o1.x").alias("x"), F.col("o1.y").alias("p"), F.col("o2.y").alias("q"))
    closed = wedges.join(e, (F.least("p", "q") == F.col("a")) & (F.greatest("p", "q") == F.col("b")), "left_semi")
    corners = closed.select(F.explode(F.array("x", "p", "q")).alias("u"))
    tri = corners.groupBy("u").agg(F.count(F.lit(1)).alias("triangles"))
    return deg.join(tri, "u", "left").select(F.col("u").alias("vertex"), F.col("d").alias("degree"),
                                             F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def core_numbers(edges: DataFrame, few: int = FEW_VERTICES) -> DataFrame:
    """(vertex, core) by iterating the h-index operator from the degrees
    (Lü et al., 2016): a vertex's estimate becomes the largest h such that
    at least h neighbours have estimates of at least h. Estimates only fall
    and stop at the core numbers.

    A vertex can only fall again when a neighbour's estimate passed its own on
    the way down. Most rounds move a small part of a large graph: once at most
    ``few`` vertices are concerned, only their edges are picked, in place, and
    nothing of the graph's size is shuffled. With less than ten edges for each of
    ``few``, going over all of them takes less than picking. Neighbour estimates are
    counted per (vertex, estimate), so a hub's neighbourhood is combined map-side."""
    rounds = Rounds()
    both = place_edges(_both_ways(rounds.keep("pairs", undirected(edges))), "v")
    state = rounds.keep("estimates", both.edges.groupBy("u").agg(F.count(F.lit(1)).cast("int").alias("k"))
                        .select("u", "k", F.col("k").alias("before")))
    fallen = None
    while fallen != 0:
        known = state.select(F.col("u").alias("v"), F.col("k").alias("kv"))
        due = None
        if fallen is not None and fallen <= few and both.count > 10 * few:
            fell = state.filter("k < before").select(F.col("u").alias("v"), F.col("k").alias("now"), "before")
            passed = both.edges.join(F.broadcast(fell), "v").groupBy("u", "now", "before").agg(F.count(F.lit(1)).alias("c"))
            due, n = rounds.counted("due", rounds.keep("passed", passed).join(state.select("u", "k"), "u")
                                    .filter("now < k AND k <= before").select("u").distinct())
            if n == 0:
                break
            due = due if n <= few else None
        if due is None:
            near = both.join(known)
        else:
            near = rounds.keep("near", both.edges.join(F.broadcast(due), "u").select("u", "v")).join(known, "v")
        near = near.groupBy("u", "kv").agg(F.count(F.lit(1)).alias("c"))
        w = Window.partitionBy("u").orderBy(F.desc("kv")).rowsBetween(Window.unboundedPreceding, 0)
        h = near.withColumn("ge", F.sum("c").over(w)) \
            .groupBy("u").agg(F.max(F.least(F.col("kv").cast("bigint"), F.col("ge"))).cast("int").alias("h"))
        if due is not None:
            h = F.broadcast(h)
        obs = Observation(f"core-{uuid.uuid4().hex[:8]}")
        state = rounds.keep("estimates", state.join(h, "u", "left")
                            .select("u", F.least("k", F.coalesce("h", "k")).alias("k"), F.col("k").alias("before"))
                            .observe(obs, F.count_if(F.col("k") < F.col("before")).alias("fallen")))
        fallen = obs.get["fallen"]
    both.release()
    return state.select(F.col("u").alias("vertex"), F.col("k").alias("core"))


def label_propagation(edges: DataFrame) -> DataFrame:
    """(vertex, label) communities by weighted label propagation.

    ``edges`` holds (src, dst, weight). Every vertex starts with its own id. It
    wants to leave its label when its neighbours hold another with a strictly
    larger total edge weight (ties going to the smallest label). Each round a
    pseudo-random half of the vertices may do so, since two neighbours that move
    at once could swap labels for ever; a vertex moving alone always adds to the
    weight of edges inside communities. Runs until no vertex wants to move.
    Deterministic: the halves follow from vertex ids and round numbers.

    The neighbours' votes are kept, summed by label. A round only sends those of
    vertices that moved, so all rounds together send about as many as the first."""
    w = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight") \
        .filter(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.sum("weight").alias("w"))
    rounds = Rounds()
    pairs = rounds.keep("pairs", w)
    both = place_edges(pairs.select(F.col("a").alias("u"), F.col("b").alias("v"), "w").unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"), "w")), "v")
    # A vertex's own label has ``own`` = 1, also where no neighbour votes for it.
    votes = both.edges.select("u", F.col("v").alias("label"), F.col("w").alias("score"), F.lit(0).cast("bigint").alias("own")) \
        .unionByName(both.edges.select("u").distinct().select("u", F.col("u").alias("label"), F.lit(0).cast("bigint").alias("score"),
                                                              F.lit(1).cast("bigint").alias("own")))
    step = 0
    while True:
        step += 1
        choice = votes.groupBy("u").agg(
            F.max(F.struct("score", (-F.col("label")).alias("neg"))).alias("best"),
            F.max(F.when(F.col("own") > 0, F.struct("score", "label"))).alias("mine"))
        may = F.pmod(F.xxhash64("u", F.lit(step)), F.lit(2)) == 0
        wishes, n = rounds.counted("wishes", choice.filter("best.score > mine.score").select(
            "u", F.col("mine.label").alias("old"), (-F.col("best.neg")).alias("new"), may.alias("may")))
        if n == 0:
            break
        votes = rounds.keep("votes", votes.unionByName(_moved_votes(both, wishes.filter("may").drop("may")))
                            .groupBy("u", "label").agg(F.sum("score").alias("score"), F.sum("own").alias("own"))
                            .filter("score <> 0 OR own <> 0"))
    labels = rounds.keep("labels", votes.filter("own > 0").select(F.col("u").alias("vertex"), "label"))
    both.release()
    return labels


def _moved_votes(both: PlacedEdges, moved: DataFrame) -> DataFrame:
    """What the votes change by when the vertices ``u`` of ``moved`` go from label ``old`` to ``new``."""
    def change(score: Column, own: Column) -> Column:
        return F.inline(F.array(*[F.struct(F.col(label).alias("label"), (sign * score).alias("score"), (sign * own).alias("own"))
                                  for label, sign in (("old", -1), ("new", 1))]))

    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    return both.join(moved.withColumnRenamed("u", "v")).select("u", change(F.col("w"), none)) \
        .unionByName(moved.select("u", change(none, one)))
