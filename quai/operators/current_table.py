"""A current-disruptions table maintained by merging feed loads.

Each load (any subset of landed pages) is reduced to one summary row per
disruption id: its best occurrence and the set of versions it saw. The
summary is written to ``table/load_id=<id>`` with dynamic partition
overwrite, so re-applying a load replaces its own partition and a load
interrupted mid-write is simply applied again. The current table is the
merge of all load summaries: the best occurrence by (updated_at,
requested_at, fetch_id) and the union of versions. Both are commutative
and idempotent, so loads may be merged in any order, and a newer version
is never replaced by an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quai.operators.feed import disruption_occurrences

_FIELDS = ("status", "effect", "cause", "begin_ts", "end_ts", "line_refs")


def load_summary(pages: DataFrame) -> DataFrame:
    """Per disruption id in a load: best occurrence and the versions seen."""
    occ = disruption_occurrences(pages, distinct=False)
    best = F.max(F.struct("updated_at", "requested_at", "fetch_id", *_FIELDS)).alias("best")
    return occ.groupBy("id").agg(best, F.collect_set("updated_at").alias("versions"))


def load_name(pages: DataFrame) -> str:
    """A name for a load that follows from the fetches in it."""
    fetches = pages.select("fetch_id").distinct()
    n, digest = fetches.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("fetch_id")), F.lit(0))).first()
    return f"{n}-{digest & (1 << 64) - 1:016x}"


def apply_load(pages: DataFrame, table: str, load_id: str) -> None:
    """Merge one load into the table; applying the same load id again changes nothing."""
    (load_summary(pages).withColumn("load_id", F.lit(load_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(table))


def merge_loads(summaries: DataFrame) -> DataFrame:
    """The current row of every disruption id over the given load summaries."""
    g = summaries.groupBy("id").agg(F.max("best").alias("b"),
                                     F.array_distinct(F.flatten(F.collect_list("versions"))).alias("_v"))
    return g.select("id", F.col("b.updated_at").alias("updated_at"), *[F.col(f"b.{c}").alias(c) for c in _FIELDS],
                    F.size("_v").cast("bigint").alias("n_versions"), F.col("b.fetch_id").alias("last_fetch_id"))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current-disruptions table after every load applied so far."""
    return merge_loads(spark.read.parquet(table))
