"""Builders of small landing tables for tests, written as Parquet under a root folder."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import types as T

from quai.operators.stations import STATION_FIELDS

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()), T.StructField("last_modified", T.TimestampType()),
    T.StructField("size", T.LongType()), T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType())])

CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (
    "line_ref", "code", "name", "commercial_mode", "physical_mode", "network", "operator", "color",
    "opening_time", "closing_time")])

HEADER = ";".join(STATION_FIELDS)
T0 = dt.datetime(2026, 3, 1, 7, 0, 0)


def station_line(line_id: str = "", zone_id: str = "", mode: str = "", width: int = 28, **fields) -> str:
    """A ';' station line with the given line code (14), zone (7) and mode (15); others empty."""
    f = [""] * width
    for i, v in ((14, line_id), (7, zone_id), (15, mode)):
        if i < width:
            f[i] = v
    for k, v in fields.items():
        f[int(k[1:])] = v
    return ";".join(f)


def write(spark, root: str, name: str, rows, schema) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def page(fetch_id, run_id, start_page=None, status=200, body=None, page_size=100,
         requested=None, landed=None):
    """One feed_pages row; ``body`` may be a dict (serialised) or a string."""
    req = requested or T0 + dt.timedelta(minutes=fetch_id)
    lan = landed or req + dt.timedelta(seconds=5)
    url = f"https://feed.example.invalid/v2/line_reports/line_reports?since=20260301T070000&count={page_size}"
    if start_page is not None:
        url += f"&start_page={start_page}"
    text = json.dumps(body) if isinstance(body, (dict, list)) else body
    return (fetch_id, req, lan, run_id, url, "20260301T070000", page_size, start_page, status, text)


def body(total=0, start_page=0, line_reports=(), links=(), disruptions=(), drop=()):
    b = {"pagination": {"start_page": start_page, "items_on_page": len(line_reports), "items_per_page": 100,
                        "total_result": total},
         "line_reports": list(line_reports), "links": list(links), "disruptions": list(disruptions),
         "context": {"timezone": "UTC"}}
    for k in drop:
        b.pop(k, None)
    return b


def disruption(id_, updated, lines=(), effect="DETOUR", status="active", cause="travaux", periods=(),
               title="Titre", html="<p>Texte</p>", stop_areas=()):
    objs = [{"pt_object": {"id": line, "embedded_type": "line"}} for line in lines]
    objs += [{"pt_object": {"id": f"stop_area:RVL:SA:{z}", "embedded_type": "stop_area"}} for z in stop_areas]
    return {"id": id_, "status": status, "cause": cause,
            "severity": None if effect is None else {"name": "x", "effect": effect},
            "application_periods": [{"begin": b, "end": e} for b, e in periods],
            "updated_at": updated,
            "messages": [{"text": title}, {"text": html}],
            "impacted_objects": objs}


def write_archive(spark, root: str, objects: dict[str, str]) -> None:
    rows = [(k, T0, len(b.encode("utf-8")), "application/json", b) for k, b in objects.items()]
    write(spark, root, "archive_objects", rows, ARCHIVE_SCHEMA)


def write_catalog(spark, root: str, rows) -> None:
    """Rows of (line_ref, code, physical_mode, operator)."""
    full = [(r, c, f"Ligne {c}", m, m, "network:x", op, None, "050000", "010000") for r, c, m, op in rows]
    write(spark, root, "line_catalog", full, CATALOG_SCHEMA)
