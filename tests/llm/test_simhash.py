"""SimHash fingerprints and their groups against brute force on made-up texts and bit patterns."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quai.llm import simhash as module
from quai.llm.simhash import clusters, gray_rank, links, simhash, similar_fingerprints


def brute_force(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits):
    head = np.arange(len(bits))
    for x in bits:
        heads = np.unique(head[np.bitwise_count(bits ^ x) <= module.DISTANCE])
        head[np.isin(head, heads)] = heads[0]
    return head


@pytest.mark.parametrize("piece", [8, 1 << 20])
def test_fingerprints_match_brute_force(monkeypatch, piece):
    monkeypatch.setattr(module, "PIECE_BYTES", piece)
    for text in (None, "", " \n", "One", "one two\tTHREE", "É é a b\x0bc d\xa0e", "a b c d " * 40, "x" * 99 + " y z w v"):
        assert simhash(text, 4) == brute_force(text, 4)


@pytest.fixture(scope="module")
def patterns():
    """Distinct patterns: chains and dense balls of near ones, in random order."""
    rng = np.random.default_rng(3)
    rows = [rng.integers(0, 2**64, 300, dtype=np.uint64)]
    for start in rows[0][:6]:
        flips = np.uint64(1) << rng.integers(0, 64, (120, 3)).astype(np.uint64)
        rows.append(start ^ np.bitwise_or.reduce(flips, axis=1))
    chain = np.bitwise_xor.accumulate(np.uint64(15) << np.arange(0, 60, 4, dtype=np.uint64))
    return rng.permutation(np.unique(np.concatenate([*rows, chain])))


def test_index_finds_all_clusters_of_a_bucket(patterns):
    bits = patterns[np.argsort(gray_rank(patterns))]
    assert (clusters(bits, np.zeros(len(bits), dtype=np.int64)) == components(bits)).all()


@pytest.mark.parametrize("block", [20, 4096])
def test_links_join_all_near_patterns(spark, monkeypatch, patterns, block):
    monkeypatch.setattr(module, "BLOCK", block)
    df = spark.createDataFrame(list(enumerate(patterns.view(np.int64).tolist())), "doc_id long, bits long")
    head = np.arange(len(patterns))
    for a, b in links(df).collect():
        assert np.bitwise_count(patterns[a] ^ patterns[b]) < 64 and a != b
        low, high = sorted((head[a], head[b]))
        head[head == high] = low
    assert (head == components(patterns)).all()


def test_groups_of_odd_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(7, base, "x"), (3, base + " more", "x"), (3, base + " more", "x"), (9, None, None), (8, " ", ""), (5, "alone", "x"),
            (None, base, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = sorted(((r.doc_id, r.component_id, r.fingerprint) for r in similar_fingerprints(df, 4).collect()), key=str)
    want = {7: 3, 3: 3, 9: 8, 8: 8, 5: 5, None: None}
    assert got == sorted(((i, want[i], f"{brute_force(t, 4):016x}") for i, t, _ in rows), key=str)
    assert similar_fingerprints(df.where(F.lit(False))).count() == 0
