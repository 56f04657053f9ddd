"""Positions of rows in a sorted order, computed without one task seeing a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, group: list[str], part: Column, order: list[str], to: str) -> DataFrame:
    """Number the rows of each group from 0 by ``part``, then by ``order`` within equal parts.

    ``part`` is a bounded number that splits every group into pieces a task can
    sort. Only the pieces' sizes meet in one place, to give each its first number.
    Null group values form a group of their own.
    """
    parts = df.withColumn("_part", part)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(*group, "_part").count()
    firsts = sizes.select(*(F.col(c).alias(f"_{c}") for c in group), F.col("_part").alias("_of"),
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    same = F.col("_part") == F.col("_of")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = Window.partitionBy(*group, "_part").orderBy(*order)
    return (parts.withColumn("_row", F.row_number().over(within) - 1).join(firsts, same)
            .withColumn(to, F.col("_row") + F.col("_first"))
            .drop("_part", "_of", "_row", "_first", *(f"_{c}" for c in group)))
