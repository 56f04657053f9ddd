"""Expected results computed row by row in Python, without Spark."""

from __future__ import annotations

import csv
import datetime as dt
import email.utils
import json
import os
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb

TOPICS = ("line_reports", "links", "disruptions")


def table(root: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT * FROM '{os.path.join(root, name)}.parquet{'/*.parquet' if os.path.isdir(os.path.join(root, name + '.parquet')) else ''}'")
    names = [c[0] for c in rows.description]
    naive = lambda v: v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
    return [{n: naive(v) for n, v in zip(names, row)} for row in rows.fetchall()]


def fetches(root: str) -> list[dict]:
    return list({p["fetch_id"]: p for p in table(root, "feed_pages")}.values())


def feed_time(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y%m%dT%H%M%S")


def station_lines(root: str) -> list[dict]:
    rows = table(root, "station_text")
    header = min((r["file_name"], r["line"]) for r in rows if r["line_no"] == 0)[1]
    return [r for r in rows if r["line"] != header]


def interruptions(root: str) -> list[tuple]:
    """(line, begin, end) of all disruptions whose current version stops a line."""
    current = {}
    for page in fetches(root):
        for d in json.loads(page["body"])["disruptions"] if page["status"] == 200 else []:
            key = (d["updated_at"], page["requested_at"], page["fetch_id"])
            current[d["id"]] = max(current.get(d["id"], (key, d)), (key, d), key=lambda x: x[0])
    return [(o["pt_object"]["id"], feed_time(p["begin"]), feed_time(p["end"])) for _, d in current.values()
            if (d["severity"] or {}).get("effect") == "NO_SERVICE" for p in d["application_periods"]
            for o in d["impacted_objects"] if o["pt_object"]["embedded_type"] == "line"]


def paced_refetch_plan(root: str) -> list[tuple]:
    headers = {h["fetch_id"]: h for h in table(root, "feed_headers")}
    pages = sorted(fetches(root), key=lambda p: (p["requested_at"], p["fetch_id"]))
    limits = [headers[p["fetch_id"]]["rate_limit"] for p in pages if (headers.get(p["fetch_id"], {}).get("rate_limit") or 0) > 0]
    groups, plan, sent = defaultdict(list), [], None
    for p in pages:
        groups[p["run_id"], p["start_page"]].append(p)
    for (run, page), tries in groups.items():
        if all(p["status"] != 200 for p in tries):
            last = tries[-1]
            asked, wait = headers.get(last["fetch_id"], {}).get("retry_after"), None
            if asked and asked.isdigit():
                wait = last["requested_at"] + dt.timedelta(seconds=int(asked))
            elif asked:
                wait = email.utils.parsedate_to_datetime(asked).replace(tzinfo=None)
            ready = max(wait or dt.datetime.min, pages[-1]["requested_at"])
            plan.append((ready, run, -1 if page is None else page, page, last["url"], len(tries), last["status"], wait))
    out = []
    for ready, run, _, page, url, attempts, status, wait in sorted(plan, key=lambda x: x[:3]):
        sent = ready if sent is None or not limits else max(ready, sent + dt.timedelta(seconds=60 / limits[-1]))
        out.append((run, page, url, attempts, status, wait, sent))
    return out


def lines_of_zones(root: str, at: dt.datetime) -> tuple[dict[str, set], set]:
    """Lines that serve each zone, and the lines stopped at an instant."""
    served = defaultdict(set)
    for r in station_lines(root):
        f = r["line"].split(";")
        if len(f) > 12 and f[7] and f[12]:
            served[f[7]].add("line:RVL:" + f[12])
    return served, {line for line, begin, end in interruptions(root) if begin <= at <= end}


def zones_cut_off_at(root: str, at: dt.datetime) -> list[tuple]:
    served, stopped = lines_of_zones(root, at)
    zones_of, group = defaultdict(set), {}
    for zone, lines in served.items():
        for line in lines - stopped:
            zones_of[line].add(zone)
    for zone in sorted(served):
        todo = [zone] if zone not in group else []
        while todo:
            z = todo.pop()
            if z not in group:
                group[z] = zone
                todo += [n for line in served[z] - stopped for n in zones_of[line]]
    sizes = Counter(group.values())
    main = min(sizes, key=lambda g: (-sizes[g], g))
    return [(z, len(served[z]), len(served[z] - stopped), sizes[g]) for z, g in group.items() if g != main]


def line_availability(root: str) -> list[tuple]:
    stops, asked = defaultdict(list), [p["requested_at"] for p in table(root, "feed_pages")]
    for line, begin, end in interruptions(root):
        stops[line].append((begin, end))
    out = []
    for c in table(root, "line_catalog"):
        clock = lambda t: dt.timedelta(hours=int(t[:2]), minutes=int(t[2:4]), seconds=int(t[4:]))
        opens, closes = clock(c["opening_time"]), clock(c["closing_time"])
        closes += dt.timedelta(days=closes <= opens)
        day, lost, service = min(asked).date(), 0.0, 0.0
        while day <= max(asked).date():
            start = dt.datetime.combine(day, dt.time())
            reached, end = start + opens, start + closes
            service += (end - reached).total_seconds() / 3600
            for b, e in sorted(stops[c["line_ref"]]):
                b, e = max(b, reached), min(e, end)
                if b < e:
                    lost, reached = lost + (e - b).total_seconds() / 3600, e
            day += dt.timedelta(days=1)
        out.append((c["line_ref"], c["code"], service, lost, 1 - lost / service))
    return out


def line_report_payload_changes(root: str) -> list[tuple]:
    pages, started, reports = fetches(root), {}, {}
    for p in sorted(pages, key=lambda p: (p["requested_at"], p["fetch_id"])):
        started.setdefault(p["run_id"], p["requested_at"])
        for r in json.loads(p["body"])["line_reports"] if p["status"] == 200 else []:
            if r.get("line", {}).get("id") is not None:
                reports.setdefault(r["line"]["id"], {})[p["run_id"]] = r
    out = []
    for line, runs in reports.items():
        order = sorted(runs, key=lambda r: (started[r], r))
        for before, run in zip(order, order[1:]):
            a, b = runs[before], runs[run]
            if a != b:
                changed = sorted(k for k in a.keys() | b.keys() if k not in a or k not in b or a[k] != b[k])
                old, new = set(a.get("impacts") or []), set(b.get("impacts") or [])
                out.append((line, run, before, changed, sorted(new - old), sorted(old - new), json.dumps(b), json.dumps(a)))
    return out


def station_directory(root: str) -> list[tuple]:
    stations = defaultdict(list)
    for line in {r["line"] for r in station_lines(root)}:
        f = next(csv.reader([line], delimiter=";"), [])
        if len(f) == 28 and f[3]:
            stations[f[3]].append(f)
    top = lambda values: min(Counter(v for v in values if v).items(), key=lambda x: (-x[1], x[0]), default=(None,))[0]
    out = []
    for station, fs in stations.items():
        points = []
        for f in fs:
            try:
                lat, lon = map(float, f[0].split(","))
                points.append((lat, lon))
            except ValueError:
                pass
        mean = [sum(x) / len(x) for x in zip(*points)] or [None, None]
        out.append((station, top(unicodedata.normalize("NFC", f[4]) for f in fs), top(f[7] for f in fs),
                    sorted({"line:RVL:" + f[12] for f in fs if f[12]}), *mean))
    return out


def feed_ingest_run(root: str) -> list[tuple]:
    answers = {}
    for p in sorted(fetches(root), key=lambda p: p["fetch_id"]):
        if p["status"] == 200:
            answers.setdefault((p["run_id"], p["start_page"]), p)
    out = []
    for (run, page), first in answers.items():
        if page is None:
            last = int(float(json.loads(first["body"])["pagination"]["total_result"])) // first["page_size"]
            for number in (None, *range(1, last + 1)):
                if (run, number) in answers:
                    body = json.loads(answers[run, number]["body"])
                    out += [(run, number or 0, t, json.dumps(body.get(t)), len(body[t]) if isinstance(body.get(t), list) else None)
                            for t in TOPICS]
    return out


def fewest_changes(served: dict[str, set], start: str) -> dict[str, int]:
    """Fewest changes of line from a zone to every other one in reach."""
    lines, changes, reached = set(), {start: -1}, {start}
    while reached:
        boarded = {line for zone in reached for line in served[zone]} - lines
        lines |= boarded
        reached = {zone for zone, by in served.items() if zone not in changes and by & boarded}
        changes |= dict.fromkeys(reached, max(changes.values()) + 1)
    return {zone: n for zone, n in changes.items() if zone != start}


def topic_restore(root: str) -> list[tuple]:
    same = lambda topic, message: (topic, json.dumps(message, sort_keys=True))
    held = Counter(same(r["topic"], json.loads(r["value"] or "null")) for r in table(root, "topic_log"))
    archived = []
    for o in table(root, "archive_objects"):
        m = re.fullmatch(r"data/([^/]+)/batch_(\d{4}-\d\d-\d\d-\d{6})\.json", o["object_key"])
        if m:
            archived += [(m[1], m[2], i, o["object_key"], e) for i, e in enumerate(json.loads(o["body"]))]
    archived.sort(key=lambda a: a[:3])
    lost = Counter(same(a[0], a[4]) for a in archived) - held
    out, numbers = [], Counter()
    for topic, _, i, key, message in archived:
        if lost[same(topic, message)] > 0:
            lost[same(topic, message)] -= 1
            numbers[topic] += 1
            out.append((topic, numbers[topic], key, i, json.dumps(message)))
    return out


def disruption_history(root: str) -> list[tuple]:
    seen = [("feed", p["requested_at"], json.loads(p["body"])["disruptions"]) for p in fetches(root) if p["status"] == 200]
    seen += [("topic", r["timestamp"], json.loads(r["value"] or "null")) for r in table(root, "topic_log") if r["topic"] == "disruptions"]
    seen += [("archive", o["last_modified"], m) for o in table(root, "archive_objects")
             if o["object_key"].startswith("data/disruptions/batch_") for m in json.loads(o["body"])]
    versions = defaultdict(list)
    for source, at, ds in seen:
        for d in ds or []:
            if d.get("id") is not None and d.get("updated_at") is not None:
                versions[d["id"], feed_time(d["updated_at"])].append((at, source, d))
    out = []
    for (id_, start), found in versions.items():
        d = max(found, key=lambda f: f[0])[2]
        period = (d.get("application_periods") or [{}])[0]
        out.append((id_, start, min((v for i, v in versions if i == id_ and v > start), default=None),
                    (d.get("severity") or {}).get("effect"), d.get("cause"), (d.get("messages") or [{}])[0].get("text"),
                    *(feed_time(period[k]) if period.get(k) else None for k in ("begin", "end")),
                    min(f[0] for f in found), sorted({f[1] for f in found})))
    return out


def line_status(root: str) -> list[tuple]:
    newest, now = {}, dt.datetime.min
    for r in table(root, "topic_log"):
        if r["topic"] == "disruptions":
            now = max(now, r["timestamp"])
            for d in json.loads(r["value"] or "null") or []:
                key = (d["updated_at"], r["timestamp"], r["offset"], r["partition"])
                newest[d["id"]] = max(newest.get(d["id"], (key, d)), (key, d), key=lambda x: x[0])
    lines = defaultdict(dict)
    for id_, (_, d) in newest.items():
        if any(feed_time(p["begin"]) <= now <= feed_time(p["end"]) for p in d["application_periods"]):
            for o in d["impacted_objects"]:
                if o["pt_object"]["embedded_type"] == "line":
                    lines[o["pt_object"]["id"]][id_] = d
    out = []
    for c in table(root, "line_catalog"):
        priority = lambda d: (d["severity"] or {}).get("priority")
        found = sorted(lines[c["line_ref"]].items(), key=lambda x: (priority(x[1]) is None, priority(x[1]) or 0, x[0]))
        worst = (found[0][0], (found[0][1]["severity"] or {}).get("effect"), found[0][1]["messages"][0]["text"]) if found else (None,) * 3
        out.append((c["line_ref"], c["code"], len(found), *worst))
    return out
