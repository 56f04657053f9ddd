"""Operators over landed feed responses (``feed_pages``).

A fetch may be landed several times; every query counts a ``fetch_id``
once. Status-200 bodies are JSON objects with ``pagination`` and the three
topic arrays. Disruptions appear in many pages and runs, in successive
versions; an *occurrence* is one disruption element of one distinct fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quai.functions.json import FEED_BODY, PAGINATION, numeric_total, parse_object, with_parsed
from quai.functions.times import parse_feed_time

FETCH_COLUMNS = ("fetch_id", "requested_at", "landed_at", "run_id", "url", "since",
                 "page_size", "start_page", "status", "body")


def latest_copy(pages: DataFrame, columns: list[str] | tuple[str, ...] = FETCH_COLUMNS) -> DataFrame:
    """One row per ``fetch_id``: the copy with the latest ``landed_at``.

    ``max`` over a struct led by ``landed_at`` is a partial aggregate, so
    repeated landings collapse on the map side before the shuffle. Project
    the columns you need first: the body is the heavy one.
    """
    rest = [c for c in columns if c not in ("fetch_id", "landed_at")]
    picked = F.max(F.struct("landed_at", *rest)).alias("_c")
    return (pages.groupBy("fetch_id").agg(picked)
            .select("fetch_id", *[F.col(f"_c.{c}").alias(c) for c in columns if c != "fetch_id"]))


def once_per_fetch(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``fetch_id`` (the latest landing) without sorting every row.

    Only the fetch ids are counted first. Rows of fetches landed once pass
    straight through, and the repeated ones are collapsed by
    :func:`latest_copy`. Spark chooses the join by the measured size of the
    repeated ids.
    """
    repeated = rows.groupBy("fetch_id").count().where("count > 1").select("fetch_id")
    single = rows.join(repeated, "fetch_id", "left_anti").select(*columns)
    return single.unionByName(latest_copy(rows.join(repeated, "fetch_id", "left_semi"), columns))


def ok_bodies(pages: DataFrame, schema: T.StructType = FEED_BODY, extra: tuple[str, ...] = (),
              distinct: bool = True) -> DataFrame:
    """Status-200 fetches with their body parsed as ``j``, each fetch once.

    Copies are collapsed before parsing by :func:`once_per_fetch`, which
    moves only repeated fetches through a shuffle. With ``distinct=False``
    even that is skipped and repeated landings stay as copies: landed rows
    with one fetch_id are exact copies, so callers whose aggregates are
    unchanged by copies (max, min, distinct) need no de-duplication.
    A body that is not a JSON object fails the job.
    """
    cols = ["fetch_id", "run_id", "requested_at", "landed_at", "start_page", "page_size", *extra]
    ok = pages.where(F.col("status") == 200).select(*cols, "status", "body")
    if distinct:
        ok = once_per_fetch(ok, [*cols, "status", "body"])
    guard = F.col("status") == 200
    parsed = with_parsed(ok.select(*cols, "status", "body"), "j",
                         parse_object(F.col("body"), schema, "status-200 feed body", guard))
    return parsed.select(*cols, "j")


def line_ids_of(impacted: Column) -> Column:
    """Sorted distinct pt_object ids of impacted objects of type 'line'."""
    lines = F.filter(F.coalesce(impacted, F.array()), lambda o: o["pt_object"]["embedded_type"] == "line")
    return F.array_sort(F.array_distinct(F.filter(F.transform(lines, lambda o: o["pt_object"]["id"]),
                                                  lambda x: x.isNotNull())))


def stop_area_ids_of(impacted: Column) -> Column:
    """Distinct pt_object ids of impacted objects of type 'stop_area'."""
    areas = F.filter(F.coalesce(impacted, F.array()), lambda o: o["pt_object"]["embedded_type"] == "stop_area")
    return F.array_distinct(F.transform(areas, lambda o: o["pt_object"]["id"]))


def disruption_occurrences(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per disruption element of each distinct status-200 fetch.

    With ``distinct=False``, elements of repeated landings of a fetch are
    kept as copies (see :func:`ok_bodies`); only use it under aggregates
    that copies do not change.

    Columns: fetch_id, run_id, requested_at, landed_at, position, id,
    updated_at (UTC instant), updated_at_text, status, cause, effect,
    severity_null, begin_ts, end_ts (first application period), periods
    (all periods as instants), title (first message text), texts (all
    message texts), line_refs and stop_areas.
    """
    bodies = ok_bodies(pages, distinct=distinct)
    # An outer explode lets Spark infer no filter on the parsed array, which
    # it would push below this projection by re-evaluating the JSON parse;
    # the empty rows it adds for bodies without disruptions are dropped here.
    occ = (bodies.select("fetch_id", "run_id", "requested_at", "landed_at",
                         F.posexplode_outer("j.disruptions").alias("position", "d"))
           .where(F.col("position").isNotNull()))
    d = F.col("d")
    periods = F.transform(d["application_periods"], lambda p: F.struct(
        parse_feed_time(p["begin"]).alias("begin"), parse_feed_time(p["end"]).alias("end")))
    return occ.select(
        "fetch_id", "run_id", "requested_at", "landed_at", "position",
        d["id"].alias("id"),
        parse_feed_time(d["updated_at"]).alias("updated_at"),
        d["updated_at"].alias("updated_at_text"),
        d["status"].alias("status"),
        d["cause"].alias("cause"),
        d["severity"]["effect"].alias("effect"),
        d["severity"].isNull().alias("severity_null"),
        F.get(periods, 0)["begin"].alias("begin_ts"),
        F.get(periods, 0)["end"].alias("end_ts"),
        periods.alias("periods"),
        F.get(d["messages"], 0)["text"].alias("title"),
        F.transform(d["messages"], lambda m: m["text"]).alias("texts"),
        line_ids_of(d["impacted_objects"]).alias("line_refs"),
        stop_area_ids_of(d["impacted_objects"]).alias("stop_areas"),
    )


VERSION_FIELDS = ("status", "cause", "effect", "severity_null", "begin_ts", "end_ts", "periods",
                  "title", "texts", "line_refs", "stop_areas")


def current_versions(occ: DataFrame, fields: tuple[str, ...] = VERSION_FIELDS,
                     with_versions: bool = False) -> DataFrame:
    """One row per disruption id: its occurrence with the greatest updated_at.

    Ties go to the latest requested_at, then the greatest fetch_id. Done as a
    ``max`` over a struct, a partial aggregate: a disruption repeated across a
    third of all pages still combines on the map side. Only ``fields`` ride
    in the struct, so pass just what the caller reads. Copies of an
    occurrence do not change the result. Adds last_fetch_id and, with
    ``with_versions``, n_versions (distinct updated_at).
    """
    best = F.max(F.struct("updated_at", "requested_at", "fetch_id", *fields)).alias("_b")
    aggs = [best, F.count_distinct("updated_at").alias("n_versions")] if with_versions else [best]
    g = occ.groupBy("id").agg(*aggs)
    return g.select("id", F.col("_b.updated_at").alias("updated_at"),
                    *[F.col(f"_b.{c}").alias(c) for c in fields],
                    *(["n_versions"] if with_versions else []), F.col("_b.fetch_id").alias("last_fetch_id"),
                    F.col("_b.requested_at").alias("last_requested_at"))


def effect_or_unknown(effect: str = "effect", severity_null: str = "severity_null") -> Column:
    """Severity effect, 'UNKNOWN' when the severity object is null."""
    return F.when(F.col(severity_null), F.lit("UNKNOWN")).otherwise(F.col(effect))


def first_responses(pages: DataFrame) -> DataFrame:
    """Per run, its first response: start_page NULL, earliest requested_at, then smallest fetch_id.

    Adds total_result (a number or numeric string in the body) for status 200.
    The body is reduced to its total before the shuffle.
    """
    firsts = pages.where(F.col("start_page").isNull()).select(
        "run_id", "requested_at", "fetch_id", "status", "page_size", "url",
        F.when(F.col("status") == 200,
               numeric_total(F.from_json("body", T.StructType([T.StructField("pagination", PAGINATION)]))
                             ["pagination"]["total_result"])).alias("total_result"))
    first = F.min(F.struct("requested_at", "fetch_id", "status", "page_size", "url", "total_result")).alias("_f")
    return firsts.groupBy("run_id").agg(first).select(
        "run_id", *[F.col(f"_f.{c}").alias(c if c != "status" else "first_status")
                    for c in ("requested_at", "fetch_id", "status", "page_size", "url", "total_result")])


def planned_pages(firsts: DataFrame) -> DataFrame:
    """Page requests 1 .. floor(T / c) planned from each successful first response."""
    ok = firsts.where(F.col("first_status") == 200)
    last = (F.col("total_result") / F.col("page_size")).cast("bigint")
    return ok.where(last >= 1).select(
        "run_id", F.explode(F.sequence(F.lit(1), last.cast("int"))).alias("start_page"),
        "page_size", "total_result", "url")
