"""Physical plans: counts before lists in the flagship, pushdown and pruning at the scan, no Python in hot paths."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from quai.plans import stations


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan(spark, tables_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = _plan(stations.station_zones_by_line(spark, tables_root))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    main = p.split("===== Subqueries =====")[0]
    tree = main.split("\n\n")[0]
    # Lines spread by line and zone first; only their counts meet at the line.
    assert tree.count("Exchange (") == 2
    assert re.search(r"Arguments: hashpartitioning\(line_id#\d+, \w+#\d+, \d", main) and re.search(r"hashpartitioning\(line_id#\d+, \d", main)
    assert "partial_count(1)" in main
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,0)]" in p


def test_key_partitioning_is_reused_by_the_aggregation(spark, tables_root):
    from pyspark.sql import functions as F
    from quai.operators.stations import data_lines, with_fields, zones_by_line
    from quai.sources.tables import read_table
    d = with_fields(data_lines(read_table(spark, tables_root, "station_text")), line_id=14, zone_id=7)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = _plan(zones_by_line(d, ["line_id"], partitions=8))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    tree = p.split("===== Subqueries =====")[0].split("\n\n")[0]
    assert tree.count("Exchange (") == 1
    got = zones_by_line(d, ["line_id"], partitions=8).agg(F.sum("n_stations")).first()[0]
    assert got == zones_by_line(d, ["line_id"]).agg(F.sum("n_stations")).first()[0]
