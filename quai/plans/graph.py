"""The line graph of the station export: line codes linked by shared zones.

A line code (field 14 as it stands) serves the distinct non-empty zones
(field 7) of its data lines with at least 15 fields. Two codes are linked
when they serve a common zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quai.operators.graph import bfs_distances, both_directions, connected_components, fewest_rides, pagerank
from quai.operators.stations import LINE_REF_NUMBER, ZONE_ID, data_lines, line_ref_of, line_zone_pairs, with_fields
from quai.plans.disruptions import DEFAULT_ACTIVE_AT, interrupted_periods
from quai.sources.tables import STATION_TEXT, cut_lineage, read_table


def _served(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(line_zone_pairs(read_table(spark, root, STATION_TEXT)))


def _edges(served: DataFrame) -> DataFrame:
    """Unordered pairs a < b of codes sharing zones, with the number of shared zones."""
    a = served.select(F.col("line_id").alias("line_a"), "zone_id")
    b = served.select(F.col("line_id").alias("line_b"), "zone_id")
    return (a.join(b, "zone_id").where(F.col("line_a") < F.col("line_b"))
            .groupBy("line_a", "line_b").agg(F.count(F.lit(1)).alias("shared_zones")))


def _nodes(served: DataFrame) -> DataFrame:
    return served.select(F.col("line_id").alias("node")).distinct()


def line_zone_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges of the line graph with the number of shared zones."""
    return _edges(_served(spark, root))


def line_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Per code: zones served and distinct neighbouring codes."""
    served = _served(spark, root)
    e = both_directions(_edges(served), "line_a", "line_b")
    deg = e.groupBy(F.col("src").alias("line_id")).agg(F.count(F.lit(1)).alias("degree"))
    zones = served.groupBy("line_id").agg(F.count(F.lit(1)).alias("zones"))
    return zones.join(deg, "line_id", "left").select(
        "line_id", "zones", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))


def line_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the line graph, named by their smallest code."""
    served = _served(spark, root)
    edges = cut_lineage(both_directions(_edges(served), "line_a", "line_b"))
    labels = connected_components(_nodes(served), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("line_id"), F.col("label").alias("component"),
                                              "size")


def fewest_transfers(spark: SparkSession, root: str) -> DataFrame:
    """For every ordered pair of connected codes, the fewest links on a chain between them."""
    served = _served(spark, root)
    edges = cut_lineage(both_directions(_edges(served), "line_a", "line_b"))
    seeds = _nodes(served).select(F.col("node").alias("source"), "node")
    d = bfs_distances(edges, seeds)
    return d.where(F.col("dist") > 0).select(F.col("source").alias("from_line"), F.col("node").alias("to_line"),
                                             F.col("dist").cast("int").alias("transfers"))


def busiest_zone(served: DataFrame):
    """Scalar subquery: the zone with the most line codes, ties to the smallest id."""
    per_zone = served.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n"))
    return per_zone.agg(F.min(F.struct((-F.col("n")).alias("k"), "zone_id"))["zone_id"]).scalar()


def reachable_zones(spark: SparkSession, root: str, start_zone: str | None = None, k: int = 2) -> DataFrame:
    """Zones reachable from a start zone within ``k`` changes of line."""
    served = _served(spark, root)
    z = F.lit(start_zone) if start_zone is not None else busiest_zone(served)
    edges = cut_lineage(both_directions(_edges(served), "line_a", "line_b"))
    starts = served.where(F.col("zone_id") == z).select(F.col("line_id").alias("node")).distinct()
    reached = _multi_source_bfs(edges, starts, k)
    per_zone = served.join(reached, served.line_id == reached.node).groupBy("zone_id").agg(
        F.min("dist").alias("changes"))
    via = (served.join(reached, served.line_id == reached.node).join(per_zone, "zone_id")
           .where(F.col("dist") == F.col("changes")).groupBy("zone_id", "changes")
           .agg(F.count_distinct("line_id").alias("via_lines")))
    return via.select("zone_id", F.col("changes").cast("int").alias("changes"), "via_lines")


def _multi_source_bfs(edges: DataFrame, starts: DataFrame, k: int) -> DataFrame:
    """Least hops from any start node, up to ``k``: rows (node, dist)."""
    seeds = starts.select(F.lit("start").alias("source"), "node")
    return bfs_distances(edges, seeds, max_depth=k).select("node", "dist")


def line_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of line codes in the line graph (damping 0.85, uniform dangling mass)."""
    served = _served(spark, root)
    edges = cut_lineage(both_directions(_edges(served).select("line_a", "line_b"), "line_a", "line_b"))
    ranks = pagerank(_nodes(served), edges)
    return ranks.select(F.col("node").alias("line_id"), F.col("pr").alias("pagerank"))


def _zones_of_lines(spark: SparkSession, root: str, at: dt.datetime) -> DataFrame:
    """Distinct (zone_id, line_ref) of the station export, and whether the line is ``stopped`` at an instant."""
    lines = with_fields(data_lines(read_table(spark, root, STATION_TEXT)), zone_id=ZONE_ID, ref=LINE_REF_NUMBER)
    served = lines.where("zone_id != '' and ref != ''").select("zone_id", line_ref_of(F.col("ref")).alias("line_ref")).distinct()
    t = F.lit(at).cast("timestamp")
    stopped = interrupted_periods(spark, root).where((F.col("begin") <= t) & (F.col("end") >= t)).select(
        "line_ref", F.lit(True).alias("stopped")).distinct()
    return cut_lineage(served.join(stopped, "line_ref", "left").withColumn("stopped", F.coalesce("stopped", F.lit(False))))


def zones_cut_off_at(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_ACTIVE_AT) -> DataFrame:
    """Zones that interrupted lines cut off from the main network at an instant.

    Lines and the zones they serve are the two kinds of nodes of one graph, so a
    line with many zones needs as many links, not one for each pair of them.
    """
    served = _zones_of_lines(spark, root, at)

    # A zone's node sorts before any line's, so each group is named by its smallest zone.
    zone, line = F.concat(F.lit("0"), "zone_id"), F.concat(F.lit("1"), "line_ref")
    links = served.where("not stopped").select(zone.alias("a"), line.alias("b"))
    zones = served.groupBy("zone_id").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("stopped")).alias("running"))
    groups = cut_lineage(connected_components(zones.select(zone.alias("node")), both_directions(links)))
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    main = sizes.agg(F.min(F.struct(-F.col("group_size"), "label"))["label"]).scalar()
    return (zones.withColumn("node", zone).join(groups, "node").join(sizes, "label").where(F.col("label") != main)
            .select("zone_id", "lines", "running", "group_size"))


def journeys_around_disruptions(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_ACTIVE_AT,
                                start_zone: str | None = None) -> DataFrame:
    """A journey with the fewest changes to every zone that running lines reach at an instant.

    It starts in ``start_zone``, by default the zone with the most lines. ``lines``
    and ``change_zones`` are in riding order.
    """
    served = _zones_of_lines(spark, root, at)
    start = F.lit(start_zone) if start_zone is not None else busiest_zone(served)
    starts = served.where(F.col("zone_id") == start).select("zone_id").distinct()
    rides = fewest_rides(served.where("not stopped").select("zone_id", "line_ref"), starts)
    return rides.where(F.size("lines") > 0).select(
        "zone_id", (F.size("lines") - 1).alias("changes"), "lines",
        F.slice("boarded", 2, F.size("boarded")).alias("change_zones"))
