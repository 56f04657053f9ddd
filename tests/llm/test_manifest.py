"""Merkle manifests against a tree built in one go, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quai.llm import manifest as module
from quai.llm.manifest import digest, folded, manifest, siblings

COLUMNS = "id long, `group` string, text string, size string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_force(leaves):
    """Top of the tree over leaves, and each leaf's siblings level by level."""
    level, where, found = leaves, list(range(len(leaves))), [""] * len(leaves)
    while len(level) > 1:
        found = [f + "".join(x for j, x in enumerate(level) if j // 2 == w // 2 and j != w) for f, w in zip(found, where)]
        level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]
        where = [w // 2 for w in where]
    return level[0], found


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_matches_a_tree_built_in_one_go(spark, monkeypatch, levels):
    monkeypatch.setattr(module, "BLOCK_LEVELS", levels)
    counts = {None: 3, "b": 37, "é": 1, "a": 16, "": 9}
    rows = [(i, group, None if i % 5 == 0 else "é" * i, "kept", "replaced") for group, n in counts.items() for i in range(n)]
    rows += [(None, "b", "x", "kept", None), (None, "b", "y", "kept", None), (4, "b", "éééé", "kept", None)]
    df = spark.createDataFrame(rows, COLUMNS).repartition(5).withColumn("leaf", digest(F.col("id"), F.col("text")))
    got = manifest(df).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).withColumn(
        "siblings", siblings(F.col("proof"))).collect()
    assert len(got) == len(rows)

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = sorted(counts, key=lambda g: (g is not None, (g or "").encode()))
    tops, want = [], {}
    for group in groups:
        keyed = sorted((r[0] is not None, r[0] or 0, sha(field(r[0]), field(r[2]))) for r in rows if r[1] == group)
        top, proofs = brute_force([leaf for _, _, leaf in keyed])
        tops.append(top)
        want[group] = sorted((leaf, top, proof) for (_, _, leaf), proof in zip(keyed, proofs))
    root, over = brute_force(tops)
    for group, above in zip(groups, over):
        mine = [r for r in got if r["group"] == group]
        assert sorted((r["leaf"], r["subroot"], r["siblings"]) for r in mine) == [(a, b, c + above) for a, b, c in want[group]]
        assert all(r["root"] == r["folded"] == root and r["size"] == "kept" for r in mine)


def test_changed_rows_miss_the_root_and_an_empty_table_stays_empty(spark):
    df = spark.range(9).select("id", F.lit("g").alias("group"), digest(F.col("id")).alias("leaf"))
    other = digest(F.col("id") + 1)
    assert manifest(df).where(folded(other, F.col("proof")) == F.col("root")).count() == 0
    assert manifest(df.limit(0)).count() == 0
