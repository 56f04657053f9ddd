"""Batch jobs write their results and side outputs."""

from __future__ import annotations

from quai import jobs
from tests.tables import  write_archive


def test_archive_rejects_written(spark, workdir):
    write_archive(spark, workdir, {"data/links/batch_2024-01-02-030405.json": "[[]]",
                                   "data/links/batch_2024-01-02-030406.json": "{}"})
    rows = jobs.archive_readback(spark, workdir, f"{workdir}/msgs", f"{workdir}/rejects").collect()
    assert len(rows) == 1
    assert [r.object_key for r in spark.read.parquet(f"{workdir}/rejects").collect()] == [
        "data/links/batch_2024-01-02-030406.json"]


def test_ingest_fetches_lands_and_publishes_and_can_be_repeated(spark, workdir):
    import datetime as dt

    def answer(url, headers, timeout):  # a made-up API of three pages whose last one fails
        assert "since=20260301T070000" in url
        return (404, "gone") if "start_page=2" in url else (200, '{"pagination": {"total_result": 25}, "links": [1]}')

    for _ in range(2):
        landed = jobs.ingest_feed(spark, "https://feed.example.invalid", dt.datetime(2026, 3, 1, 7), 7, workdir,
                                  f"{workdir}/topics", count=10, transport=answer)
        assert sorted((r.start_page or 0, r.status) for r in landed.collect()) == [(0, 200), (1, 200), (2, 404)]
        sent = spark.read.parquet(f"{workdir}/topics")
        assert sorted((r.topic, bytes(r.value).decode()) for r in sent.collect()) == [
            (t, v) for t, v in (("disruptions", "null"), ("line_reports", "null"), ("links", "[1]")) for _ in range(2)]
        assert sent.select("topic", "partition", "offset").distinct().count() == 6


def test_classifier_job_reports_its_accuracy_on_held_out_ids(spark, tables_root, workdir):
    assert jobs.effect_classifier(spark, tables_root, f"{workdir}/effects") >= 0.8
    assert spark.read.parquet(f"{workdir}/effects").where("held_out").count() > 0
