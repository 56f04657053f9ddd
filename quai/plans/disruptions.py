"""Queries over the disruptions carried by status-200 feed pages.

All of them start from :func:`quai.operators.feed.disruption_occurrences`
(one row per disruption element of a distinct fetch). Many look at a
disruption on its *current version*: the occurrence with the greatest
updated_at, ties to the latest requested_at, then the greatest fetch_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quai.functions.times import floor_to, hours_between, parse_feed_time, seconds_between, utc_day
from quai.operators.current_table import apply_load, load_name, read_current
from quai.operators.feed import current_versions, disruption_occurrences, effect_or_unknown
from quai.operators.intervals import (
    chain_segments, day_pieces, peak_concurrency, stitch_days, union_by_day,
)
from quai.operators.ranking import rank_desc
from quai.sources.tables import FEED_PAGES, LINE_CATALOG, cut_lineage, read_table, scratch_path

#: Default instant for the in-force listing.
DEFAULT_ACTIVE_AT = dt.datetime(2026, 4, 15, 8, 0, 0, tzinfo=dt.timezone.utc)
#: Default lower bound of the since filter, in the feed's time format.
DEFAULT_SINCE = "20260501T000000"


def occurrences(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Disruption occurrences; ``distinct=False`` keeps copies of repeated landings (see ok_bodies)."""
    return disruption_occurrences(read_table(spark, root, FEED_PAGES), distinct)


def current(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Current version of every disruption id with the given fields."""
    return current_versions(occurrences(spark, root, distinct=False), fields)


def _latest_occurrence(occ: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Per ``keys``: the fields of the occurrence with the latest requested_at, then greatest fetch_id."""
    best = F.max(F.struct("requested_at", "fetch_id", *fields)).alias("_b")
    return occ.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in fields])


def disruption_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per disruption version (id, updated_at), with first and last sighting."""
    occ = occurrences(spark, root)
    fields = ["line_refs", "effect", "cause", "begin_ts", "end_ts", "title"]
    best = F.max(F.struct("requested_at", "fetch_id", *fields)).alias("_b")
    g = occ.groupBy("id", "updated_at").agg(
        best, F.count(F.lit(1)).alias("occurrences"),
        F.min("requested_at").alias("first_seen"), F.max("requested_at").alias("last_seen"))
    return g.select("id", "updated_at", *[F.col(f"_b.{c}").alias(c) for c in fields],
                    "occurrences", "first_seen", "last_seen")


def disruption_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the landed pages into a current-disruptions table and return that table.

    A load is known by the fetches it holds, so different loads add up in any
    order and the same load changes nothing when it is merged again. Without
    ``table``, a new table is started in the shared checkpoint folder.
    """
    pages = read_table(spark, root, FEED_PAGES)
    table = table or scratch_path(spark, "current-disruptions")
    apply_load(pages, table, load_name(pages))
    return read_current(spark, table)


def disruptions_updated_since(spark: SparkSession, root: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Disruption versions updated at or after ``since`` (feed time format, UTC)."""
    occ = occurrences(spark, root, distinct=False).where(F.col("updated_at") >= parse_feed_time(F.lit(since)))
    return _latest_occurrence(occ, ["id", "updated_at"], ["effect"])


def active_disruptions_at(spark: SparkSession, root: str,
                          at: dt.datetime = DEFAULT_ACTIVE_AT) -> DataFrame:
    """Disruptions whose current version has an application period containing ``at``."""
    t = F.lit(at).cast("timestamp")
    cur = current(spark, root, "line_refs", "effect", "periods")
    holding = F.filter("periods", lambda p: (p["begin"] <= t) & (p["end"] >= t))
    chosen = cur.select("id", "line_refs", "effect", F.array_min(holding).alias("_p"))
    return chosen.where(F.col("_p").isNotNull()).select(
        "id", "line_refs", "effect", F.col("_p.begin").alias("begin_ts"), F.col("_p.end").alias("end_ts"))


def interrupted_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods (line_ref, begin, end) in which a current disruption stops a line's service.

    A period that lacks its begin or its end is left out.
    """
    stops = current(spark, root, "line_refs", "effect", "periods").where(F.col("effect") == "NO_SERVICE")
    return stops.select("periods", F.explode("line_refs").alias("line_ref")).select(
        "line_ref", F.inline("periods")).where("begin is not null and end is not null")


def _line_disruptions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (line_ref, id) over all occurrences."""
    occ = occurrences(spark, root, distinct=False)
    return occ.select(F.explode("line_refs").alias("line_ref"), "id").distinct()


def disruptions_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Distinct disruption ids per impacted line id."""
    return _line_disruptions(spark, root).groupBy("line_ref").agg(F.count(F.lit(1)).alias("disruptions"))


def line_disruption_rank(spark: SparkSession, root: str) -> DataFrame:
    """Lines ranked by distinct disruptions, dense ranks, with the catalog code."""
    per_line = cut_lineage(disruptions_by_line(spark, root))
    cat = read_table(spark, root, LINE_CATALOG).select("line_ref", "code")
    ranked = rank_desc(per_line, "disruptions", dense=True)
    return ranked.join(cat, "line_ref", "left").select("line_ref", "code", "disruptions", "rnk")


def disruptions_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Disruption versions per UTC hour of publication and effect."""
    occ = occurrences(spark, root, distinct=False).withColumn("effect", effect_or_unknown())
    versions = _latest_occurrence(occ, ["id", "updated_at"], ["effect"])
    return (versions.where(F.col("updated_at").isNotNull())
            .groupBy(floor_to(F.col("updated_at"), 3600).alias("window_start"), "effect")
            .agg(F.count(F.lit(1)).alias("versions"), F.count_distinct("id").alias("disruptions")))


def latest_report_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Per line, its most recently updated disruption and title.

    Ties go to the smaller id; the id is negated for ``max`` by ranking it
    with a per-line ``min``, so the whole choice stays one partial aggregate.
    """
    occ = occurrences(spark, root, distinct=False)
    m = occ.select(F.explode("line_refs").alias("line_ref"), "id", "updated_at", "effect", "title",
                   "requested_at", "fetch_id")
    never = F.lit(2 ** 62)
    key = F.struct(F.coalesce(-F.unix_micros("updated_at"), never).alias("_u"), F.col("id").alias("_id"),
                   F.coalesce(-F.unix_micros("requested_at"), never).alias("_r"), (-F.col("fetch_id")).alias("_f"),
                   "id", "updated_at", "effect", "title")
    return m.groupBy("line_ref").agg(F.min(key).alias("_b")).select(
        "line_ref", *[F.col(f"_b.{c}").alias(c) for c in ("id", "updated_at", "effect", "title")])


def effect_cause_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct disruptions per (effect, cause) of the current version, with shares."""
    cur = current(spark, root, "effect", "severity_null", "cause").select(effect_or_unknown().alias("effect"),
                                      F.coalesce("cause", F.lit("UNKNOWN")).alias("cause"))
    cells = cur.groupBy("effect", "cause").agg(F.count(F.lit(1)).alias("disruptions"))
    # Every id lies in exactly one cell, so the total is the sum over the
    # (few) cells: one pass over the feed instead of two.
    return cells.withColumn("share", F.col("disruptions") / F.sum("disruptions").over(Window.partitionBy()))


def _durations(spark: SparkSession, root: str) -> DataFrame:
    cur = current(spark, root, "effect", "severity_null", "begin_ts", "end_ts").where(
        F.col("begin_ts").isNotNull() & F.col("end_ts").isNotNull())
    return cur.select("id", effect_or_unknown().alias("effect"),
                      hours_between(F.col("end_ts"), F.col("begin_ts")).alias("hours"))


def disruption_durations_by_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per effect: count and mean, min, max and total hours of the first application period."""
    return _durations(spark, root).groupBy("effect").agg(
        F.count(F.lit(1)).alias("disruptions"), F.avg("hours").alias("mean_h"),
        F.min("hours").alias("min_h"), F.max("hours").alias("max_h"), F.sum("hours").alias("total_h"))


def _line_periods(spark: SparkSession, root: str) -> DataFrame:
    """Application periods of current versions, one row per (line_ref, id, period)."""
    cur = current(spark, root, "line_refs", "periods")
    return cur.select("id", F.explode("line_refs").alias("line_ref"), F.explode("periods").alias("p")).select(
        "line_ref", "id", F.col("p.begin").alias("begin"), F.col("p.end").alias("end"))


def line_incident_episodes(spark: SparkSession, root: str, gap_hours: float = 1.0) -> DataFrame:
    """Per line, overlapping or nearly adjacent disruption periods merged into episodes."""
    gap = gap_hours * 3600.0
    periods = cut_lineage(_line_periods(spark, root).where(F.col("end") >= F.col("begin")))
    episodes = stitch_days(union_by_day(periods, "line_ref", gap_s=gap), "line_ref", gap)
    ep_days = day_pieces(episodes, "episode_start", "episode_end").select("line_ref", "day", "episode_start", "episode_end")
    starts = periods.select("line_ref", "id", "begin", utc_day(F.col("begin")).alias("day"))
    joined = starts.join(ep_days, ["line_ref", "day"]).where(
        (F.col("begin") >= F.col("episode_start")) & (F.col("begin") <= F.col("episode_end")))
    ids = joined.groupBy("line_ref", "episode_start").agg(F.count_distinct("id").alias("disruptions"))
    return episodes.join(ids, ["line_ref", "episode_start"]).select(
        "line_ref", "episode_start", "episode_end", "disruptions",
        hours_between(F.col("episode_end"), F.col("episode_start")).alias("hours"))


def line_disrupted_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per line and UTC day, hours covered by at least one disruption period."""
    seg = union_by_day(_line_periods(spark, root), "line_ref")
    g = seg.groupBy("line_ref", "day").agg(F.sum(hours_between(F.col("s_end"), F.col("s_begin"))).alias("covered_h"))
    return g.where(F.col("covered_h") > 0)


def max_concurrent_disruptions(spark: SparkSession, root: str) -> DataFrame:
    """Per line, the largest number of its disruptions in force at one instant, and when first."""
    periods = _line_periods(spark, root)
    own = chain_segments(day_pieces(periods, "begin", "end"), ["line_ref", "id", "day"])
    pieces = own.withColumnsRenamed({"s_begin": "p_begin", "s_end": "p_end"})
    daily = peak_concurrency(pieces, "line_ref")
    best = F.max(F.struct("peak", (-F.unix_micros("peak_at")).alias("_t"))).alias("_b")
    return daily.groupBy("line_ref").agg(best).select(
        "line_ref", F.col("_b.peak").cast("bigint").alias("peak"), F.timestamp_micros(-F.col("_b._t")).alias("peak_at"))


def _daily_starts(spark: SparkSession, root: str) -> DataFrame:
    """Per line and day from its first to its last start day: disruptions starting that day."""
    cur = current(spark, root, "begin_ts", "line_refs").where(F.col("begin_ts").isNotNull())
    starts = cut_lineage(cur.select("id", utc_day(F.col("begin_ts")).alias("day"), F.explode("line_refs").alias("line_ref"))
                         .groupBy("line_ref", "day").agg(F.count_distinct("id").alias("started")))
    span = starts.groupBy("line_ref").agg(F.min("day").alias("_a"), F.max("day").alias("_z"))
    grid = span.select("line_ref", F.explode(F.sequence("_a", "_z")).alias("day"))
    return grid.join(starts, ["line_ref", "day"], "left").select(
        "line_ref", "day", F.coalesce("started", F.lit(0)).cast("bigint").alias("started"))


def rolling_7d_disruptions(spark: SparkSession, root: str) -> DataFrame:
    """Per line and day: disruptions starting that day and over the trailing seven days.

    The trailing sum is an aggregation of each day's count spread over the
    seven days it contributes to, so no per-line window is needed.
    """
    daily = _daily_starts(spark, root)
    spread = daily.where(F.col("started") > 0).select(
        "line_ref", F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"), "started")
    sums = spread.groupBy("line_ref", "day").agg(F.sum("started").alias("started_7d"))
    return daily.join(sums, ["line_ref", "day"], "left").select(
        "line_ref", "day", "started", F.coalesce("started_7d", F.lit(0)).cast("bigint").alias("started_7d"))


def disruption_spikes(spark: SparkSession, root: str, min_days: int = 7) -> DataFrame:
    """Line-days with at least 3 new disruptions and at least mean + 3 sd of that line's days."""
    daily = _daily_starts(spark, root)
    stats = daily.groupBy("line_ref").agg(F.count(F.lit(1)).alias("_days"), F.avg("started").alias("mean"),
                                          F.stddev_pop("started").alias("sd"))
    j = daily.join(stats.where(F.col("_days") >= min_days), "line_ref")
    return j.where((F.col("started") >= 3) & (F.col("started") >= F.col("mean") + 3 * F.col("sd"))).select(
        "line_ref", "day", "started", "mean", "sd")


def disruption_first_seen_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per disruption version: first sighting in the feed and first landing, with lags."""
    g = occurrences(spark, root, distinct=False).groupBy("id", "updated_at").agg(
        F.min("requested_at").alias("first_seen"), F.min("landed_at").alias("first_landed"))
    return g.select("id", "updated_at", "first_seen", "first_landed",
                    seconds_between(F.col("first_seen"), F.col("updated_at")).alias("seen_lag_s"),
                    seconds_between(F.col("first_landed"), F.col("updated_at")).alias("land_lag_s"))


def disruption_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per disruption, the statuses reported over time with repeats collapsed.

    Repeats are first dropped within each (id, day), so the per-id list is
    built from status changes only.
    """
    occ = occurrences(spark, root, distinct=False).select(
        "id", "requested_at", "fetch_id", "position", F.coalesce("status", F.lit("null")).alias("status"),
        utc_day(F.col("requested_at")).alias("day"))
    w = Window.partitionBy("id", "day").orderBy("requested_at", "fetch_id", "position")
    changes = occ.withColumn("_prev", F.lag("status").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("status")))
    seq = changes.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("requested_at", "fetch_id", "position", "status"))).alias("_s"))
    collapsed = seq.select("id", F.col("_s")[0]["requested_at"].alias("first_status_at"), F.transform(
        F.filter("_s", lambda x, i: (i == 0) | (x["status"] != F.get(F.col("_s"), i - 1)["status"])),
        lambda x: x["status"]).alias("statuses"))
    return collapsed.select("id", "statuses", "first_status_at",
                            (F.size("statuses") - 1).cast("int").alias("changes"))


def operator_disruption_share(spark: SparkSession, root: str) -> DataFrame:
    """Distinct disruptions per operator of the impacted lines, and shares of all disruptions."""
    occ = cut_lineage(occurrences(spark, root, distinct=False).select("id", "line_refs").distinct())
    total = occ.agg(F.count_distinct("id")).scalar()
    pairs = occ.select(F.explode("line_refs").alias("line_ref"), "id").distinct()
    cat = read_table(spark, root, LINE_CATALOG).select("line_ref", "operator")
    j = pairs.join(cat, "line_ref", "left").withColumn("operator", F.coalesce("operator", F.lit("UNKNOWN")))
    return j.groupBy("operator").agg(
        F.count_distinct("line_ref").alias("lines"), F.count_distinct("id").alias("disruptions")
    ).withColumn("share", F.col("disruptions") / total)


def approx_distinct_disruptions_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of update, a HyperLogLog++ estimate of distinct disruption ids."""
    occ = occurrences(spark, root, distinct=False).where(F.col("updated_at").isNotNull())
    return occ.groupBy(utc_day(F.col("updated_at")).alias("day")).agg(
        F.approx_count_distinct("id", rsd).alias("distinct_ids"))


def approx_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per effect: exact count and approximate 50th, 90th and 99th percentile durations."""
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    g = _durations(spark, root).groupBy("effect").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("effect", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_heavy_lines(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Lines named in at least ``support`` of all (disruption element, line) mentions.

    Counting mentions per line is one partial aggregation, as cheap as a
    sketch and exact, so reported counts sit inside any error bound.
    """
    m = occurrences(spark, root).select(F.explode("line_refs").alias("line_ref"))
    counts = m.groupBy("line_ref").agg(F.count(F.lit(1)).alias("est"))
    n = F.sum("est").over(Window.partitionBy())
    return counts.withColumn("_n", n).where(F.col("est") >= F.lit(support) * F.col("_n")).drop("_n")


def sample_disruptions_by_effect(spark: SparkSession, root: str, m: int = 50, seed: int = 7) -> DataFrame:
    """Up to ``m`` current disruptions per effect, uniformly at random for a seed.

    Each id gets a seeded hash as its random key and the ``m`` smallest keys
    of each effect are kept; Spark pushes this per-group limit below the
    shuffle, so a large effect is cut down on the map side.
    """
    cur = current(spark, root, "effect", "severity_null", "title").select("id", effect_or_unknown().alias("effect"),
                                                                           "title")
    keyed = cur.withColumn("_k", F.xxhash64(F.lit(seed), "id"))
    w = Window.partitionBy("effect").orderBy("_k", "id")
    return keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= m).select("id", "effect", "title")
