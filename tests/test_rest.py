"""The HTTP source with made-up transports (nothing is sent over a network)."""

from __future__ import annotations

import json
import os

import pytest

BASE, ENDPOINT = "https://feed.invalid/v2", "line_reports/line_reports"
SINCE = {"since": "20260301T070000", "count": 100}


def answers(total):
    def transport(url, headers, timeout):
        if headers != {"apiKey": "made-up"}:
            return 401, "no key"
        return (404, "not found") if url.endswith("start_page=2") else (
            200, json.dumps({"pagination": {"total_result": total}}))

    return transport


def test_read_text_files_line_numbers(spark, workdir):
    from quai.sources.station_files import read_text_files
    with open(os.path.join(workdir, "x.csv"), "w", encoding="utf-8") as f:
        f.write("h;1\n\nb;2\n")
    rows = sorted((r.line_no, r.line) for r in read_text_files(spark, os.path.join(workdir, "x.csv")).collect())
    assert rows == [(0, "h;1"), (1, ""), (2, "b;2")]


def test_large_text_files_are_read_in_blocks(spark, workdir):
    from quai.sources.station_files import read_text_files
    files = {name: [f"{name} line {i}" + "é" * (i % 50) for i in range(n)] for name, n in (("a", 5000), ("b", 700), ("c", 0))}
    for name, lines in files.items():
        with open(os.path.join(workdir, name), "w", encoding="utf-8", newline="") as f:
            f.write("\r\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_text_files(spark, workdir)
        rows = {(r.file_name[-1], r.line_no): r.line for r in found.collect()}
        assert spark.read.text(workdir).rdd.getNumPartitions() > 5
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == {(name, i): line for name, lines in files.items() for i, line in enumerate(lines)}
