"""The history of every disruption, joined from the feed, the topic log and the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quai.functions.json import DISRUPTION
from quai.functions.times import parse_feed_time
from quai.operators.feed import ok_bodies
from quai.operators.messages import decoded
from quai.plans.archive import key_batch_ts, key_topic
from quai.sources.tables import ARCHIVE_OBJECTS, FEED_PAGES, TOPIC_LOG, read_table

#: The members of a disruption that its history tells.
TOLD = T.StructType([DISRUPTION[m] for m in ("id", "cause", "severity", "application_periods", "updated_at", "messages")])


def _seen(df: DataFrame, source: str, at: str, found: Column) -> DataFrame:
    """One row per disruption ``d`` in the array ``found``, with its source and when it was seen there."""
    return df.select(F.lit(source).alias("source"), F.col(at).alias("seen"), F.explode_outer(found).alias("d"))


def disruption_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Disruption objects of all three stores (source, seen, d); repeated rows stay as copies."""
    pages = ok_bodies(read_table(spark, root, FEED_PAGES), T.StructType([T.StructField("disruptions", T.ArrayType(TOLD))]),
                      distinct=False)
    records = read_table(spark, root, TOPIC_LOG).where(F.col("topic") == "disruptions")
    key = F.col("object_key")
    objects = read_table(spark, root, ARCHIVE_OBJECTS).where((key_topic(key) == "disruptions") & key_batch_ts(key).isNotNull())
    messages = objects.select("last_modified", F.explode_outer(F.from_json("body", T.ArrayType(T.ArrayType(TOLD)))).alias("m"))
    return (_seen(pages, "feed", "requested_at", F.col("j.disruptions"))
            .unionByName(_seen(records, "topic", "timestamp", F.from_json(decoded(), T.ArrayType(TOLD))))
            .unionByName(_seen(messages, "archive", "last_modified", F.col("m"))))


def disruption_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per disruption version, and from when to when it held.

    A version holds until the next one of its id; the last one has no end. Where the
    objects of a version differ, one seen last counts. Objects without an id or an
    update time are left out. Copies are combined before the shuffle, so a disruption
    repeated on a third of all pages stays small.
    """
    d = F.col("d")
    period = F.get(d["application_periods"], 0)
    told = F.struct(
        "seen", d["severity"]["effect"].alias("effect"), d["cause"].alias("cause"), F.get(d["messages"], 0)["text"].alias("title"),
        parse_feed_time(period["begin"]).alias("begin_ts"), parse_feed_time(period["end"]).alias("end_ts"))
    objects = disruption_sightings(spark, root).select(
        d["id"].alias("id"), parse_feed_time(d["updated_at"]).alias("valid_from"), "source", "seen", told.alias("_told"))
    versions = objects.where("id is not null and valid_from is not null").groupBy("id", "valid_from").agg(
        F.max("_told").alias("_told"), F.min("seen").alias("first_seen"), F.array_sort(F.collect_set("source")).alias("sources"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return versions.select("id", "valid_from", following.alias("valid_to"), "_told.effect", "_told.cause", "_told.title",
                           "_told.begin_ts", "_told.end_ts", "first_seen", "sources")
