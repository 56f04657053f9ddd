"""Shards that each hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quai.llm.ranks import with_rank
from quai.sources.tables import cut_lineage

#: Parts into which rows are split to be numbered, for each shuffle partition.
PARTS_PER_PARTITION = 4


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0, source: str = "source") -> DataFrame:
    """Add ``shard`` and ``slot``: rows spread so that every shard has the mixture of sources.

    Rows are shuffled by a seeded hash within their source. A row's rank divided
    by its source's size places it between 0 and 1, from a start drawn for each source,
    so that small sources spread over all places. All rows in that order are cut into
    shards whose row counts differ by one at most. Slots count from 0 within a shard.
    A null source is a source of its own, null ids are allowed, equal rows take places
    next to each other, and an empty table stays empty. All other columns stay, so
    pass only those that have to move with the rows.
    """
    parts = PARTS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = sorted(c for c in docs.columns if c != source)
    shuffled = docs.withColumn("_key", F.xxhash64(F.lit(seed), *others))
    ranked = with_rank(shuffled, [source], F.pmod(F.shiftright("_key", 32), F.lit(parts)), ["_key", *others], "_rank")
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(F.count(F.lit(1)).alias("_size"))
    start = F.pmod(F.xxhash64(F.lit(seed), F.lit("start"), source), F.lit(1 << 30)) / float(1 << 30)
    placed = cut_lineage(ranked.join(sizes, F.col(source).eqNullSafe(F.col("_source")))
                         .withColumn("_at", (F.col("_rank") + start) / F.col("_size")).drop("_source", "_rank", "_size"))
    total = placed.count()
    ordered = with_rank(placed.withColumn("_all", F.lit(0)), ["_all"], F.floor(F.col("_at") * parts),
                        ["_at", source, "_key", *others], "_place")
    # Shard s begins at place ceil(s * total / shards).
    shard = F.expr(f"int(_place * {shards} div {max(total, 1)})")
    begin = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (ordered.withColumn("shard", shard).withColumn("slot", F.col("_place") - begin)
            .drop("_key", "_at", "_all", "_place"))
