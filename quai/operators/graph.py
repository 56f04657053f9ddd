"""Iterative graph algorithms written as DataFrame joins and aggregations.

Graphs are given as an undirected edge table ``(src, dst)`` holding both
directions. Every iteration is one join plus one aggregation; lineage is
cut with a reliable checkpoint every few iterations so long runs keep short
plans and survive a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quai.sources.tables import cut_lineage

#: Iterations between two lineage cuts.
CHECKPOINT_EVERY = 4


def both_directions(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Directed edge table (src, dst) with each undirected edge both ways."""
    return (edges.select(F.col(a).alias("src"), F.col(b).alias("dst"))
            .unionByName(edges.select(F.col(b).alias("src"), F.col(a).alias("dst"))))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Star contraction: in each round every node first hands its larger
    neighbours, then its smaller ones, to the smallest node around it. The
    number of links never grows, and a chain of n nodes needs in the order of
    log n rounds. The end is reached when every link leads from a node straight
    to its label.
    """
    links = cut_lineage(edges.where(F.col("src") > F.col("dst")).select("src", "dst").distinct())
    while not _only_stars(links):
        both = both_directions(links, "src", "dst")
        least = both.groupBy("src").agg(F.min("dst").alias("_least"))
        larger = both.join(least, "src").where(F.col("dst") > F.col("src")).select(
            F.col("dst").alias("src"), F.least("src", "_least").alias("dst")).distinct()
        least = larger.groupBy("src").agg(F.min("dst").alias("_least"))
        smaller = larger.join(least, "src").where(F.col("dst") > F.col("_least")).select(
            F.col("dst").alias("src"), F.col("_least").alias("dst"))
        links = cut_lineage(smaller.union(least).distinct())
    return nodes.select("node").join(links.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("label"))


def _only_stars(links: DataFrame) -> bool:
    """Whether every node with a link has just one, to a node that has none itself."""
    ends = links.select(F.col("src").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("linked")).union(
        links.select("dst", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked")).where(
        "links > 1 or links = 1 and linked = 1").isEmpty()


def bfs_distances(edges: DataFrame, seeds: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Hop distances from each search: rows (source, node, dist), seeds at dist 0.

    ``seeds`` holds (source, node) pairs: every search ``source`` starts from
    all its seed nodes. All searches run breadth-first at once; each round
    expands only the frontier and keeps the pairs not reached before.
    """
    reached = seeds.select("source", "node", F.lit(0).alias("dist")).distinct()
    frontier = reached
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        step = (frontier.join(edges.withColumnRenamed("src", "node"), "node")
                .select("source", F.col("dst").alias("node")).distinct())
        new = step.join(reached.select("source", "node"), ["source", "node"], "left_anti").withColumn(
            "dist", F.lit(depth))
        new = cut_lineage(new)
        if new.limit(1).count() == 0:
            break
        reached = reached.unionByName(new)
        if depth % CHECKPOINT_EVERY == 0:
            reached = cut_lineage(reached)
        frontier = new
    return reached


def fewest_rides(served: DataFrame, starts: DataFrame) -> DataFrame:
    """One way with the fewest lines from the start zones to every zone in reach.

    ``served`` holds distinct (zone_id, line_ref) and ``starts`` distinct zone_id.
    Rows are (zone_id, lines, boarded): the lines ridden and the zones where they are
    boarded. Each round boards the lines that serve the zones just reached, then gets
    off at their zones. Every line and zone is visited once, so the work grows with
    ``served`` and not with the pairs of zones that a line connects.
    """
    none = F.array().cast("array<string>")
    new = cut_lineage(starts.select("zone_id", none.alias("lines"), none.alias("boarded")))
    zones, ridden, depth = new, new.select(F.lit(None).cast("string").alias("line_ref")).limit(0), 0
    while not new.isEmpty():
        depth += 1
        boarded = served.join(ridden, "line_ref", "left_anti").join(new, "zone_id").groupBy("line_ref").agg(
            F.min(F.struct("zone_id", "lines", "boarded")).alias("_from"))
        rides = cut_lineage(boarded.select("line_ref", F.concat("_from.lines", F.array("line_ref")).alias("lines"),
                                           F.concat("_from.boarded", F.array("_from.zone_id")).alias("boarded")))
        new = cut_lineage(served.join(zones, "zone_id", "left_anti").join(rides, "line_ref").groupBy("zone_id").agg(
            F.min(F.struct("lines", "boarded")).alias("_by")).select("zone_id", "_by.lines", "_by.boarded"))
        zones, ridden = zones.unionByName(new), ridden.unionByName(rides.select("line_ref"))
        if depth % CHECKPOINT_EVERY == 0:
            zones, ridden = cut_lineage(zones), cut_lineage(ridden)
    return zones


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 500) -> DataFrame:
    """PageRank on an undirected graph with dangling mass spread uniformly.

    Iterates PR(v) = (1 - d) / N + d * (sum PR(u) / deg(u) + dangling / N)
    until the L1 change is below ``tol``. Each round is one materialised
    rank table and one small aggregate (change and dangling mass).
    """
    n = nodes.count()
    deg = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    ranks = cut_lineage(nodes.join(deg, "node", "left").select(
        "node", F.coalesce("deg", F.lit(0)).alias("deg"), F.lit(1.0 / n).alias("pr")))
    dangling = ranks.where(F.col("deg") == 0).agg(F.coalesce(F.sum("pr"), F.lit(0.0))).first()[0]
    edges = edges.withColumnRenamed("src", "node").cache()
    for i in range(max_iter):
        contrib = (ranks.where(F.col("deg") > 0).join(edges, "node")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("pr") / F.col("deg")).alias("_c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("node", "deg").join(contrib, "node", "left").select(
            "node", "deg", (F.lit(base) + F.lit(damping) * F.coalesce("_c", F.lit(0.0))).alias("pr"))
        new = cut_lineage(new) if (i + 1) % CHECKPOINT_EVERY == 0 else new.cache()
        delta, dangling = new.join(ranks.select("node", F.col("pr").alias("_old")), "node").agg(
            F.sum(F.abs(F.col("pr") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("deg") == 0, F.col("pr"))), F.lit(0.0))).first()
        ranks.unpersist()
        ranks = new
        if delta < tol:
            edges.unpersist()
            return ranks.select("node", "pr")
    raise RuntimeError(f"ranks still change by {delta} after {max_iter} rounds")
