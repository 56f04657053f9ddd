"""Merkle manifest of a dataset: one root digest, and for each row the proof that it belongs to it.

Rows of a group become leaves in order of their ids. On every level of the tree,
each two consecutive nodes become the digest of both; a last one alone becomes
its own digest. What remains of each group are the leaves of a tree over groups.

The leaves lie in blocks of consecutive positions, and one window per block
serves all its levels: a lag or lead by a fixed offset finds the sibling, masked
by the node's slot in its pair and by the number of leaves, and the row of a
pair's first child hashes the parent. Blocks then are the leaves of the next,
much smaller round, so no task ever sees a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quai.llm.ranges import group_of, group_starts
from quai.llm.ranks import with_rank
from quai.sources.tables import cut_lineage

#: Levels that a block spans: 1,024 leaves.
BLOCK_LEVELS = 10
#: Type of a proof: on each level, the sibling's digest before or after the own one.
PROOF = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of values, in lower-case hex; each stands with its length in bytes, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """Add the block of each node, its proof within the block and the block's top digest.

    ``nodes`` has the columns tree, at (position from 0), size (nodes of the tree) and node.
    """
    block = nodes.withColumn("block", F.shiftright("at", levels))
    order = Window.partitionBy("tree", "block").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    at, size = F.col("at"), F.col("size")
    steps = []
    for level in range(levels):
        width = 1 << level
        paired = size > width
        second = at.bitwiseAND(F.lit(width)) != 0
        followed = (F.shiftright(at, level) + 1) * width < size
        # A short last node has fewer leaves than the offset; the block's last row is then in it.
        block = block.withColumn("_lag", F.lag("node", width).over(order)).withColumn(
            "_lead", F.coalesce(F.lead("node", width).over(order), F.last("node").over(whole)))
        block = block.withColumn(f"_step{level}", F.when(paired, F.struct(
            F.when(second, F.col("_lag")).otherwise("").alias("before"),
            F.when(~second & followed, F.col("_lead")).otherwise("").alias("after"))))
        first_child = at.bitwiseAND(F.lit(2 * width - 1)) == 0
        parent = F.when(first_child, F.sha2(F.concat("node", f"_step{level}.after"), 256))
        block = block.withColumn("_parent", parent).withColumn(
            "node", F.when(paired, F.last("_parent", ignorenulls=True).over(so_far)).otherwise(F.col("node")))
        steps.append(f"_step{level}")
    proof = F.filter(F.array(*steps), F.isnotnull) if steps else F.array()
    return block.withColumn("proof", proof.cast(PROOF)).drop("_lag", "_lead", "_parent", *steps)


def climbed(nodes: DataFrame) -> DataFrame:
    """Add to every node its proof up to the top of its tree, and the top's digest as ``node``."""
    largest = nodes.agg(F.max("size")).first()[0] or 1
    levels = min(BLOCK_LEVELS, (largest - 1).bit_length())
    blocks = _climbed(nodes, levels)
    if largest <= 1 << levels:
        return blocks.drop("block")
    tops = blocks.where(F.col("at") == F.shiftleft("block", levels)).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("size") / (1 << levels)).cast("long").alias("size"), "node")
    above = climbed(cut_lineage(tops)).select(
        "tree", F.col("at").alias("block"), F.col("proof").alias("_above"), F.col("node").alias("_top"))
    return blocks.join(above, ["tree", "block"]).withColumn("proof", F.concat("proof", "_above")).withColumn(
        "node", F.col("_top")).drop("block", "_above", "_top")


def manifest(leaves: DataFrame) -> DataFrame:
    """Add the columns subroot, root and proof to rows with the columns id, group and leaf.

    Other columns stay, and those already named like the new ones are replaced.

    Rows of a group are ordered by id, then by leaf; a null id comes first. Groups
    are ordered by the bytes of their names, a null one first. Repeated rows are
    leaves of their own. An empty table stays empty.
    """
    added = ("subroot", "root", "proof")
    kept = F.struct(*(c for c in leaves.columns if c not in added)).alias("_kept")
    rows = cut_lineage(leaves.select("id", "group", "leaf", kept))
    starts = group_starts(rows, "id")
    # Rows without an id are parted by their digests, so that many of them still fit tasks.
    part = F.when(F.col("id").isNull(), F.conv(F.substring("leaf", 1, 2), 16, 10).cast("int") - 256).otherwise(
        group_of(F.col("id"), starts) if starts else F.lit(0))
    ranked = with_rank(rows, ["group"], part, ["id", "leaf"], "at")

    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    groups = cut_lineage(with_rank(sizes.withColumn("all", F.lit(0)), ["all"], F.coalesce(F.ascii("group"), F.lit(-1)),
                                   ["group"], "tree").select("group", "tree", "size"))
    same = F.col("group").eqNullSafe(F.col("_group"))
    nodes = ranked.join(groups.withColumnRenamed("group", "_group"), same).drop("_group").withColumn("node", F.col("leaf"))
    trees = climbed(nodes.withColumn("at", F.col("at").cast("long")))

    count = groups.count()
    subroots = cut_lineage(trees.where("at = 0").select("tree", F.col("node").alias("subroot")))
    over = climbed(subroots.select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("at"),
                                   F.lit(count).cast("long").alias("size"), F.col("subroot").alias("node"), "subroot"))
    over = over.select(F.col("at").alias("tree"), "subroot", F.col("node").alias("root"), F.col("proof").alias("_over"))
    return trees.join(over, "tree").withColumn("proof", F.concat("proof", "_over")).select("_kept.*", *added)
