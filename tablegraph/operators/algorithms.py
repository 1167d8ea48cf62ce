"""Iterative graph algorithms as DataFrame jobs.

Vertices are one column ``key`` (a string); undirected edges are pairs
``(a, b)``, optionally weighted by ``w``. Each round is a join plus a
partial/final aggregation, so a hub vertex is combined map-side and never
gathered into one list. Lineage is cut with ``checkpoint()`` into the
session's shared checkpoint folder, so a lost executor recomputes at most a
few rounds.

* Connected components use the alternating large-star / small-star rounds
  of Kiveris et al., "Connected Components in MapReduce and Beyond"
  (SoCC 2014), which converge in O(log^2 n) rounds whatever the diameter.
* Hop distances expand a frontier one hop per round.
* PageRank solves the teleport equation by Chebyshev semi-iteration.
* Communities use weighted label propagation, semi-synchronous on bipartite graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    e = edges.select("a", "b")
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_minimum(pairs: DataFrame, total: int) -> DataFrame:
    """(u, v, m): every pair with the smallest ``v`` of its ``u``.

    A hub's pairs would all meet in one task of an ordinary join, so the
    minima of vertices with over a thousandth of the pairs (a thousand of them
    at most) travel to the pairs instead.
    """
    minima = pairs.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    hubs = minima.where(F.col("n") * 1000 > total).select("u", "m")
    near = pairs.join(F.broadcast(hubs), "u", "left")
    rest = near.where("m IS NULL").select("u", "v").join(minima.select("u", "m"), "u")
    return near.where("m IS NOT NULL").select("u", "v", "m").unionByName(rest.select("u", "v", "m"))


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    both = _both_ways(edges).select(F.col("a").alias("u"), F.col("b").alias("v"))
    return _with_minimum(both, 2 * total).where(F.col("v") > F.col("u")).select(
        F.col("v").alias("a"), F.least("m", "u").alias("b")).distinct()


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    # Orient every edge from its larger to its smaller end.
    oriented = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v")
    # The smallest neighbour keeps its edge to u; the others move to it.
    return _with_minimum(oriented, total).select(
        F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("a"), F.col("m").alias("b")).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(key, component) for every end of an edge: the smallest key it reaches.

    ``a`` and ``b`` may be of any type that has an order. Runs until a round
    changes nothing, which a count and a hash of the edges show.
    """
    checkpoint_root(edges.sparkSession)

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    e = edges.select("a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint()
    before, now = None, state(e)
    while now != before:
        e = _small_star(_large_star(e, now[0]), now[0]).checkpoint()
        before, now = now, state(e)
    # Each component is now a star around its smallest key.
    return e.select(F.col("a").alias("key"), F.col("b").alias("component")).union(e.select("b", "b")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(key, component, component_size): component is the smallest key of the
    vertex's weakly connected component (binary string order)."""
    labels = component_labels(edges)
    out = vertices.select("key").join(labels, "key", "left").select(
        "key", F.coalesce("component", "key").alias("component"))
    sizes = out.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return out.join(sizes, "component").select("key", "component", "component_size")


def hop_distances(edges: DataFrame, source: str, max_hops: int | None = None) -> DataFrame:
    """(key, hops): fewest undirected edges from ``source`` to each reachable key."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept hash-partitioned by the near end, so each hop moves only the frontier.
    adj = _both_ways(edges.select("a", "b")).distinct().repartition(parts, "a").persist()
    visited = spark.createDataFrame([(source, 0)], "key string, hops int")
    frontier = visited.select("key")
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        reached = frontier.join(adj, frontier["key"] == adj["a"]).select(F.col("b").alias("key")).distinct()
        new = reached.join(visited, "key", "left_anti").checkpoint()
        if new.isEmpty():
            break
        visited = visited.unionByName(new.select("key", F.lit(hops).alias("hops"))).checkpoint()
        frontier = new
    adj.unpersist()
    return visited


def weighted_adjacency(edges: DataFrame) -> DataFrame:
    """(src, dst, w) in both directions; parallel edges add to the weight."""
    pairs = edges.groupBy("a", "b").agg(F.count(F.lit(1)).alias("w"))
    fwd = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w")
    back = pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    return fwd.unionByName(back).groupBy("src", "dst").agg(F.sum("w").alias("w"))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_iter: int = 300, check_every: int = 3) -> DataFrame:
    """(key, rank) over the undirected weighted multigraph; ranks sum to 1.

    rank(v) = (1-d)/N + d * (sum over neighbours u of rank(u) w(u,v)/W(u) + D/N),
    where D is the rank held by the n0 vertices without edges. Such a vertex
    receives nothing from neighbours, so all of them share the rank
    x = ((1-d)/N) / (1 - d n0/N) at the fixed point, and D = n0 x. The other
    ranks solve r = b + M r with b = (1-d)/N + d D/N and M = d P', where P is
    the random walk of an undirected graph: its eigenvalues are real and lie
    in [-d, d]. Chebyshev semi-iteration (Golub and Varga, 1961) then
    converges at about d / (1 + sqrt(1 - d^2)) per step, 0.56 for d = 0.85,
    instead of d for the plain power iteration, which matters on a bipartite
    graph whose slowest mode is at -d. Each step is one join with the edge
    table and one aggregation; iterates are checkpointed, so plans stay flat.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    adj = weighted_adjacency(edges)
    out_w = adj.groupBy("src").agg(F.sum("w").alias("total_w"))
    norm = adj.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p"))
    # Hash-partitioned once by source and kept, so no step moves the edges again.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    norm = norm.repartition(parts, "src").persist()
    keys = vertices.select("key").distinct()
    linked = out_w.select(F.col("src").alias("key"))
    n = keys.count()
    n_linked = keys.join(linked, "key", "left_semi").count()
    n0 = n - n_linked
    x = ((1 - damping) / n) / (1 - damping * n0 / n)
    base = (1 - damping) / n + damping * n0 * x / n
    isolated = keys.join(linked, "key", "left_anti").select("key", F.lit(x).alias("rank"))
    if n_linked == 0:
        return isolated

    def step(cur: DataFrame) -> DataFrame:
        """b + M cur; the edge table stays put and only ranks move to it."""
        ranks = cur.select(F.col("key").alias("src"), "rank").hint("shuffle_hash")
        contrib = norm.join(ranks, "src").groupBy(F.col("dst").alias("key")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("c"))
        return contrib.select("key", (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank"))

    start = (1 - n0 * x) / n_linked
    prev = keys.join(linked, "key", "left_semi").select("key", F.lit(start).alias("rank")).checkpoint()
    cur = step(prev).checkpoint()
    rho2 = damping * damping
    omega = 1.0 / (1.0 - rho2 / 2.0)
    for i in range(max_iter):
        y = step(cur).withColumnRenamed("rank", "y")
        nxt = y.join(prev.withColumnRenamed("rank", "p0"), "key").select(
            "key", (F.lit(omega) * (F.col("y") - F.col("p0")) + F.col("p0")).alias("rank")).checkpoint()
        omega = 1.0 / (1.0 - rho2 * omega / 4.0)
        prev, cur = cur, nxt
        if (i + 1) % check_every == 0:
            change = cur.join(prev.withColumnRenamed("rank", "old"), "key").agg(
                F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()[0]
            if change is not None and change < tol:
                break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps")
    norm.unpersist()
    return cur.unionByName(isolated)


def label_propagation(vertices: DataFrame, edges: DataFrame, rounds: int = 1000,
                      side: str | None = None) -> DataFrame:
    """(key, label): each round a vertex takes the label of greatest neighbour
    weight, ties to the smaller label. Vertices without edges keep their own.

    Updating every vertex at once can swap labels back and forth forever on a
    bipartite graph. When ``side`` names a column of ``vertices``, rounds
    alternate between its values and only that side's vertices update, the
    semi-synchronous scheme that settles on bipartite graphs (Cordasco and
    Gargano, 2010). Stops when a full cycle of sides changes nothing, and
    raises if that takes more than ``rounds``.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    adj = weighted_adjacency(edges).repartition("dst").checkpoint()
    sides = [None] if side is None else sorted(
        r[0] for r in vertices.select(side).distinct().collect())  # a handful of side values
    cols = ["key", "label"] + ([side] if side else [])
    labels = vertices.select("key", F.col("key").alias("label"), *([side] if side else [])).distinct().checkpoint()
    quiet = 0
    for i in range(rounds):
        turn = sides[i % len(sides)]
        votes = adj.join(labels.select(F.col("key").alias("dst"), "label"), "dst").groupBy("src", "label").agg(
            F.sum("w").alias("sw"))
        best = votes.groupBy("src").agg(F.max("sw").alias("sw"))
        chosen = votes.join(best, ["src", "sw"]).groupBy("src").agg(F.min("label").alias("new"))
        movable = F.lit(True) if turn is None else (F.col(side) == F.lit(turn))
        nxt = labels.join(chosen.withColumnRenamed("src", "key"), "key", "left").select(
            "key", F.when(movable, F.coalesce("new", "label")).otherwise(F.col("label")).alias("label"),
            *([side] if side else [])).select(*cols).checkpoint()
        changed = not nxt.join(labels, ["key", "label"], "left_anti").isEmpty()
        labels = nxt
        quiet = 0 if changed else quiet + 1
        if quiet >= len(sides):
            return labels.select("key", "label")
    raise RuntimeError(f"labels still change after {rounds} rounds")
