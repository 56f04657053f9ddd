"""The topic archiver: drains topics into JSON array documents of at most C messages.

Each micro-batch cuts its records, in offset order, into documents of at
most ``cap`` records; each document becomes one object
``data/<topic>/batch_<yyyy-MM-dd-HHmmss>-<document_id>.json`` and one row of
the manifest. Documents are numbered on from those of earlier batches. The
manifest is written last, and a replayed batch replaces its part of it, so
objects of an attempt that failed are listed nowhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quai.functions.json import FEED_TOPICS
from quai.sources.topics import decoded_value_text, read_topics_stream
from quai.streaming.object_store import read_objects, write_objects
from quai.streaming.sinks import read_batches, write_batch

#: Messages per archive document, as the archiver has always written them.
DEFAULT_CAP = 5
#: Offsets whose records one task sorts at a time; a document never spans two such ranges.
OFFSETS_TOGETHER = 10_000
#: Files and records that one micro-batch takes in unless the caller says otherwise.
FILES_PER_BATCH, RECORDS_PER_BATCH = 1_000, 10_000_000

MANIFEST_SCHEMA = ("topic string, document_id long, n_messages long, object_key string, "
                   "members array<struct<partition: int, offset: long>>, batch_id long")
ARCHIVE_COLUMNS = ["topic", "document_id", "n_messages", "object_key", "document", "members"]


def pack_documents(records: DataFrame, first_id: int, cap: int = DEFAULT_CAP) -> DataFrame:
    """Cut one micro-batch of records into documents of at most ``cap`` records each.

    Returns topic, document_id (from ``first_id`` on, without gaps within a
    topic), n_messages, document (JSON array of the values in (partition,
    offset) order) and members (their partition and offset). Records are
    sorted per range of offsets, so a large topic spreads over many tasks;
    only the number of documents per range is summed up over a topic.
    """
    recs = records.select(
        "topic", F.coalesce("partition", F.lit(0)).alias("partition"), F.coalesce("offset", F.lit(0)).alias("offset"),
        decoded_value_text().alias("v")).withColumn("_range", F.floor(F.col("offset") / OFFSETS_TOGETHER))
    ranges = ["topic", "partition", "_range"]
    order = F.row_number().over(Window.partitionBy(*ranges).orderBy("offset", "v"))
    docs = recs.withColumn("_nth", F.floor((order - 1) / cap)).groupBy(*ranges, "_nth").agg(
        F.sort_array(F.collect_list(F.struct("offset", "v"))).alias("_m"))
    before = Window.partitionBy("topic").orderBy("partition", "_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = recs.groupBy(*ranges).agg(F.ceil(F.count(F.lit(1)) / cap).alias("_n")).select(
        *ranges, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return docs.join(starts, ranges).select(
        "topic", (F.lit(first_id) + F.col("_start") + F.col("_nth")).cast("long").alias("document_id"),
        F.size("_m").cast("long").alias("n_messages"),
        F.concat(F.lit("["), F.array_join(F.transform("_m", lambda x: x["v"]), ","), F.lit("]")).alias("document"),
        F.transform("_m", lambda x: F.struct(F.col("partition").alias("partition"), x["offset"].alias("offset")))
        .alias("members"))


def with_archive_key(docs: DataFrame, written: dt.datetime) -> DataFrame:
    """Name each document by its topic, the time it is written and its number within the topic."""
    stamp = written.astimezone(dt.timezone.utc).strftime("%Y-%m-%d-%H%M%S")
    return docs.withColumn("object_key", F.format_string(
        f"data/%s/batch_{stamp}-%012d.json", F.col("topic"), F.col("document_id")))


class Archiver:
    """foreachBatch writer of archive documents and their manifest."""

    def __init__(self, out: str, cap: int = DEFAULT_CAP):
        self.out = out.rstrip("/")
        self.cap = cap
        self._next: tuple[int, int] | None = None

    @property
    def manifest_path(self) -> str:
        return f"{self.out}/manifest"

    def _first_id(self, spark: SparkSession, batch_id: int) -> int:
        """Number after the last document of all earlier batches, read from the manifest after a restart."""
        if self._next is None or self._next[0] != batch_id:
            earlier = read_batches(spark, self.manifest_path, MANIFEST_SCHEMA).where(F.col("batch_id") < batch_id)
            self._next = batch_id, earlier.agg(F.coalesce(F.max("document_id") + 1, F.lit(0))).first()[0]
        return self._next[1]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = self._first_id(batch.sparkSession, batch_id)
        docs = with_archive_key(pack_documents(batch, first, self.cap), dt.datetime.now(dt.timezone.utc)).persist()
        try:
            write_objects(docs, self.out)
            write_batch(docs.drop("document"), batch_id, self.manifest_path)
            self._next = batch_id + 1, docs.agg(F.coalesce(F.max("document_id") + 1, F.lit(first))).first()[0]
        finally:
            docs.unpersist()


def run_archiver(spark: SparkSession, source: str, out: str, checkpoint: str, cap: int = DEFAULT_CAP,
                 max_files: int = FILES_PER_BATCH, bootstrap_servers: str | None = None,
                 topics: list[str] | None = None, stop_after_batches: int | None = None,
                 max_offsets: int = RECORDS_PER_BATCH) -> None:
    """Drain the topics into the archive from the checkpointed position, then stop.

    A micro-batch takes at most ``max_files`` files of a topic folder, or
    ``max_offsets`` records of a broker, where ``topics`` defaults to the
    three topics of the feed.
    With ``stop_after_batches`` the run stops once that many micro-batches
    have completed, as an operator stopping the job would.
    """
    if bootstrap_servers and not topics:
        topics = list(FEED_TOPICS)
    stream = read_topics_stream(spark, source, topics, bootstrap_servers, max_files, max_offsets)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(Archiver(out, cap))
    if stop_after_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    q = writer.trigger(processingTime="0 seconds").start()
    try:
        while q.isActive:
            p = q.lastProgress
            if p is not None and p["batchId"] >= stop_after_batches - 1:
                break
            q.awaitTermination(0.2)
    finally:
        q.stop()


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """Archived documents with their manifest: topic, document_id, n_messages, object_key, document, members."""
    out = out.rstrip("/")
    manifest = read_batches(spark, f"{out}/manifest", MANIFEST_SCHEMA).drop("batch_id")
    if manifest.isEmpty():
        return manifest.withColumn("document", F.lit(None).cast("string")).select(*ARCHIVE_COLUMNS)
    return manifest.join(read_objects(spark, out, "data"), "object_key").select(*ARCHIVE_COLUMNS)
