"""Ranking without a single-partition window over the whole input.

A global ``rank()`` window moves every row into one task. Here the rank
of a value is computed on the histogram of distinct values, which is
small whenever the ranked quantity is a count, then joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quai.sources.tables import cut_lineage


def rank_desc(df: DataFrame, value: str, name: str = "rnk", dense: bool = False) -> DataFrame:
    """Add ``name``: 1 + rows with a larger ``value`` (or the dense rank)."""
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(value).desc())
    if dense:
        ranks = hist.select(value, F.dense_rank().over(w).cast("int").alias(name))
    else:
        above = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ranks = hist.select(value, (above + 1).cast("int").alias(name))
    return df.join(ranks, value, "left")


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: the number of each row within its ``keys``, from 1 without gaps, in ``order``.

    Rows are cut into ranges of the order, so a group of any size spreads over many
    tasks; only the number of rows per range is carried on to the next. The keys
    must not be NULL and the order must be unique within them.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = cut_lineage(df.repartitionByRange(ranges, *keys, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select(*keys, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order))
    return cut.join(before, [*keys, "_range"]).withColumn(name, F.col("_before") + within).drop("_range", "_before")


def top_k_threshold(df: DataFrame, value: str, k: int):
    """Scalar subquery: the k-th largest ``value`` (ties not collapsed)."""
    return df.orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key``: a deterministic look at a result (a top-n, not a sample)."""
    return df.orderBy(F.col(key)).limit(n)
