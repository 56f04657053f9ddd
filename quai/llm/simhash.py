"""Groups of documents whose SimHash fingerprints differ in few bits.

Fingerprints are dealt to buckets: of their segments, two that differ in at most
``DISTANCE`` bits agree in all but ``DISTANCE`` ones, so each choice of the others
is a bucket key. Within a bucket, a hierarchical index finds the links. It sorts
fingerprints by Gray rank, which puts those with long common patterns together,
and moves the bits that a run of them shares into an upper node. A search adds up
the differences from the top and leaves a whole run as soon as there are too many.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from quai.operators.graph import both_directions, connected_components
from quai.sources.tables import cut_lineage

#: Bits in which linked fingerprints may differ.
DISTANCE = 4
#: Segments of a fingerprint. More of them make more but smaller buckets.
SEGMENTS = 6
#: Children of an index node, and fingerprints searched together.
FANOUT, TOGETHER = 16, 512
#: Fingerprints in a block of a large bucket.
BLOCK = 4096
#: Texts are split into words in pieces of about this many bytes.
PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
SEED = 42


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded number at a time."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + PIECE_BYTES)
        stop = space.start() if space else len(text)
        yield text[start:stop].split()
        start = stop


def simhash(text: str | None, size: int) -> int:
    """Fingerprint of 64 bits: each is 1 if it is set in over half the hashes of the word shingles.

    Shingles count as often as they occur. A text with fewer words has one
    shingle of them all, a text without words has the fingerprint 0.
    """
    ones, count, words = np.zeros(64, dtype=np.int64), 0, []
    for piece in _pieces((text or "").encode("utf-8", "replace").lower()):
        words = words[max(0, len(words) - size + 1) :] + piece
        if len(words) < size:
            continue
        runs = map(b" ".join, zip(*(words[i:] for i in range(size))))
        hashes = np.frombuffer(b"".join([xxh64_digest(run, SEED) for run in runs]), dtype=np.uint8).reshape(-1, 8)
        ones += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
        count += len(hashes)
    if not count:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """Rows (doc_id, bits) with the fingerprint of every text as a signed number."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([simhash(t, size) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits.view(np.int64)})

    # Ids travel as text: pandas would turn a column with nulls into floating point.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, "doc_id string, bits long").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def bucket_keys(bits: Column) -> Column:
    """The buckets of a fingerprint, one for each choice of segments that have to agree."""
    cuts = [64 * i // SEGMENTS for i in range(SEGMENTS + 1)]
    segments = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(segments, SEGMENTS - DISTANCE)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.xxhash64(F.lit(i), bits.bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)))


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Place of each value in the sequence of Gray codes, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


class GrayIndex:
    """Hierarchical index over fingerprints sorted by bucket, then by Gray rank.

    Each level has nodes with a pattern, the mask of bits that the node itself
    decides (those of its upper nodes are left out) and the place of its first
    child. The top level has one node per bucket.
    """

    def __init__(self, bits: np.ndarray, buckets: np.ndarray):
        self.bits, self.levels = bits, []
        pattern, mask = bits, np.full(len(bits), 2**64 - 1, dtype=np.uint64)
        while True:
            border = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
            sizes = np.diff(np.append(border, len(buckets)))
            if len(self.levels) and sizes.max() == 1:
                break
            place = np.arange(len(buckets)) - np.repeat(border, sizes)
            first = np.flatnonzero(place % FANOUT == 0)
            count = np.diff(np.append(first, len(buckets)))
            differ = np.bitwise_or.reduceat(pattern ^ np.repeat(pattern[first], count), first)
            shared = np.bitwise_and.reduceat(mask, first) & ~differ
            self.levels.append((pattern, mask & ~np.repeat(shared, count), np.append(first, len(buckets))))
            pattern, mask, buckets = pattern[first] & shared, shared, buckets[first]
        self.top = pattern, mask, buckets

    def later_neighbours(self, start: int, stop: int, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of fingerprints start .. stop - 1 and those after them within the distance."""
        query, node = np.arange(start, stop), roots[start:stop]
        pattern, mask, _ = self.top
        differences = np.bitwise_count((self.bits[query] ^ pattern[node]) & mask[node]).astype(np.int64)
        for pattern, mask, first in reversed(self.levels):
            near = differences <= DISTANCE
            query, node, differences = query[near], node[near], differences[near]
            count = first[node + 1] - first[node]
            query, differences = np.repeat(query, count), np.repeat(differences, count)
            node = np.repeat(first[node] - (np.cumsum(count) - count), count) + np.arange(len(query))
            differences += np.bitwise_count((self.bits[query] ^ pattern[node]) & mask[node])
        near = (differences <= DISTANCE) & (node > query)
        return query[near], node[near]


def clusters(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """For sorted fingerprints, the first member of each one's cluster within its bucket."""
    index = GrayIndex(bits, buckets)
    roots = np.cumsum(np.append(0, buckets[1:] != buckets[:-1]))
    head = np.arange(len(bits))
    for start in range(0, len(bits), TOGETHER):
        one, other = index.later_neighbours(start, min(start + TOGETHER, len(bits)), roots)
        while len(one):
            a, b = head[one], head[other]
            apart = a != b
            one, other, a, b = one[apart], other[apart], a[apart], b[apart]
            np.minimum.at(head, np.maximum(a, b), np.minimum(a, b))
            while (head != head[head]).any():
                head = head[head]
    return head


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between rows (doc_id, bits) that join all that are within the distance.

    Buckets above BLOCK members are cut into blocks, and each two blocks meet in a
    task of bounded size.
    """
    parts = 8 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = prints.select("doc_id", "bits", F.explode(bucket_keys(F.col("bits"))).alias("bucket"))
    large = dealt.groupBy("bucket").count().where(F.col("count") > BLOCK)
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    meeting = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(
        "bucket", F.least(own, other), F.greatest(own, other)))
    rows = dealt.join(large, "bucket", "left").select("doc_id", "bits", F.explode(meeting).alias("bucket"))

    def within(part: pd.DataFrame) -> pd.DataFrame:
        bits, buckets = part["bits"].to_numpy().view(np.uint64), part["bucket"].to_numpy()
        order = np.lexsort((gray_rank(bits), buckets))
        ids, head = part["doc_id"].to_numpy()[order], clusters(bits[order], buckets[order])
        moved = np.flatnonzero(head != np.arange(len(head)))
        return pd.DataFrame({"a": ids[moved], "b": ids[head[moved]]})

    kind = prints.schema["doc_id"].dataType.simpleString()
    return rows.groupBy(F.pmod("bucket", F.lit(parts)).alias("part")).applyInPandas(within, f"a {kind}, b {kind}").distinct()


def similar_fingerprints(docs: DataFrame, size: int = 5) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) for all documents, by shingles of ``size`` words.

    Documents are linked if their fingerprints differ in at most DISTANCE bits;
    ``component_id`` is the smallest doc_id that links lead to. Null and empty texts
    have the fingerprint 0, which is linked like any other. Repeated rows share a
    component. A null doc_id has a null component and links nothing. An empty table
    stays empty.
    """
    prints = cut_lineage(fingerprints(docs, size))
    firsts = cut_lineage(prints.where(F.col("doc_id").isNotNull()).groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    edges = both_directions(cut_lineage(links(firsts)))
    nodes = edges.select(F.col("src").alias("node")).distinct()
    moved = connected_components(nodes, edges).withColumnRenamed("node", "doc_id")
    named = firsts.join(moved, "doc_id", "left").select("bits", F.coalesce("label", "doc_id").alias("component_id"))
    return prints.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
