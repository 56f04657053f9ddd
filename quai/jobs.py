"""Batch jobs that write a result together with its side outputs.

Each job writes its main table and the rows it sets aside (rejects,
quarantine) as Parquet, or publishes messages, and returns what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quai.functions.times import feed_stamp
from quai.plans import archive, feed, stations, text, topics
from quai.sources.rest import Transport, http_get, land, paged_fetch
from quai.sources.tables import FEED_PAGES, read_table, table_path
from quai.sources.topics import publish


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def ingest_feed(spark: SparkSession, base_url: str, since: dt.datetime, run_id: int, root: str, topics_target: str,
                api_key: str | None = None, count: int = 100, bootstrap_servers: str | None = None,
                transport: Transport = http_get) -> DataFrame:
    """Fetch all pages changed since an instant, land them and publish their messages.

    Every response is landed in ``feed_pages`` under ``root`` before anything
    is published, so a failed run can be inspected; running it again replaces
    its pages, and its messages in a topic folder. Returns the landed pages.
    """
    pages = paged_fetch(spark, base_url, feed_stamp(since), run_id, count, api_key=api_key, transport=transport)
    target = table_path(root, FEED_PAGES)
    land(pages, target)
    landed = spark.read.schema(pages.schema).parquet(target).where(F.col("run_id") == run_id)
    publish(feed.topic_messages(landed), topics_target, bootstrap_servers)
    return landed


def publish_feed(spark: SparkSession, root: str, topics_target: str, rejects_target: str,
                 bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every distinct status-200 page to the three topics and set the other pages aside."""
    messages = feed.topic_messages(read_table(spark, root, FEED_PAGES))
    publish(messages, topics_target, bootstrap_servers)
    _write(feed.rejected_feed_pages(spark, root), rejects_target)
    return messages


def check_station_files(spark: SparkSession, root: str, out: str, quarantine_target: str) -> DataFrame:
    """Write the per-file quality report and quarantine the lines whose field count is not 28."""
    _write(stations.station_file_quality(spark, root), out)
    _write(stations.station_quarantine(spark, root), quarantine_target)
    return spark.read.parquet(out)


def scan_station_csv(spark: SparkSession, root: str, out: str, rejects_target: str) -> DataFrame:
    """Write the quote-aware CSV scan of the station export and its unparsable lines."""
    _write(stations.scan_station_csv(spark, root), out)
    _write(stations.scan_station_csv_rejects(spark, root), rejects_target)
    return spark.read.parquet(out)


def station_directory(spark: SparkSession, root: str, out: str, rejects_target: str) -> DataFrame:
    """Write the table of stations and the export lines that it sets aside."""
    _write(stations.station_directory(spark, root), out)
    _write(stations.station_directory_rejects(spark, root), rejects_target)
    return spark.read.parquet(out)


def effect_classifier(spark: SparkSession, root: str, out: str) -> float:
    """Write the predicted effect of every current disruption and return the accuracy on those held out."""
    _write(text.effect_classifier(spark, root), out)
    return text.held_out_accuracy(spark.read.parquet(out))


def topic_items(spark: SparkSession, root: str, out: str, rejects_target: str) -> DataFrame:
    """Write the item-level view of the topics and the records that are not valid JSON."""
    _write(topics.topic_items(spark, root), out)
    _write(topics.topic_item_rejects(spark, root), rejects_target)
    return spark.read.parquet(out)


def archive_readback(spark: SparkSession, root: str, out: str, rejects_target: str) -> DataFrame:
    """Write the archived messages and the objects whose body is not a JSON array."""
    _write(archive.archive_readback(spark, root), out)
    _write(archive.archive_rejects(spark, root), rejects_target)
    return spark.read.parquet(out)
