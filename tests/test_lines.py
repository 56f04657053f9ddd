"""Joins of the feed with the station export and the line catalog, on made-up rows."""

from __future__ import annotations

from quai.operators.ranking import preview


def test_preview_is_ordered(spark):
    df = spark.createDataFrame([(k,) for k in "dbeca"], "k string")
    assert [r.k for r in preview(df, "k", 3).collect()] == ["a", "b", "c"]
