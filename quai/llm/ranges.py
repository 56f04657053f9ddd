"""Groups of rows with neighbouring ids, even in size, without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups for each shuffle partition: more than one evens out what partitions receive.
GROUPS_PER_PARTITION = 2


def group_starts(df: DataFrame, column: str) -> list:
    """Values of ``column`` that start groups of about as many rows each, the first one included.

    The number of groups follows ``spark.sql.shuffle.partitions``, the setting
    that sizes every shuffle, so the list stays small. Null ids are ignored.
    """
    groups = GROUPS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low, cuts = df.agg(
        F.min(column), F.percentile_approx(column, [i / groups for i in range(1, groups)], 20 * groups)).first()
    return [] if low is None else sorted({low, *cuts})


def group_of(column: Column, starts: list) -> Column:
    """Index of the group that holds a value: a binary search over ``starts``."""
    bounds = F.array(*map(F.lit, starts))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))))
    return F.aggregate(
        steps, F.lit(0),
        lambda at, step: F.when(F.get(bounds, at + step - 1) <= column, at + step).otherwise(at)) - 1
