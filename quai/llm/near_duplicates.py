"""Groups of near-duplicate documents, found by HyperMinHash and confirmed on full sets.

A document's set holds the hashes of its word shingles. Documents with the same
set count as one from then on. HyperMinHash deals the hashes to registers and
keeps, of the smallest hash in each, the number of leading zeros and the next
ten bits. Sets of Jaccard similarity 0.8 agree in all registers of at least one
band with a probability above 0.99999.

Documents that share a band are compared by the similarity that their registers
estimate. Chains of promising pairs form families, and within a family the full
sets decide every link. Large bands and families are cut into blocks, and blocks
are compared pair by pair in tasks of bounded size, so nothing is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quai.llm.words import portions, runs, split_words, utf8
from quai.operators.graph import both_directions, connected_components
from quai.sources.tables import cut_lineage

BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Estimated similarity from which a pair is checked on full sets: six standard errors under 0.8.
PROMISING = 0.6
#: Documents in a block.
BLOCK = 1024
#: Bits of the filter that keeps texts without a near copy out of the last shuffle: 8 MB, at any table size.
FILTER_BITS = 1 << 26


def shingle_sets(texts, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, in lower case; all words if there are fewer."""
    for part in portions(texts):
        words = split_words(utf8(part, lower=True))
        hashes = runs(words.hashes, size)
        for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if stop - start >= size:
                yield np.unique(hashes[start : stop - size + 1])
            else:
                yield runs(words.hashes[start:stop], stop - start) if stop > start else words.hashes[:0]


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set: leading zeros and mantissa, 0 for an empty one.

    The registers divide the range of hashes, so each one's smallest hash is the
    first at or after its start.
    """
    starts = np.array([(i << 64) // REGISTERS for i in range(REGISTERS + 1)][:-1], dtype=np.uint64)
    at = np.searchsorted(hashes, np.append(starts, np.uint64(2**64 - 1)))
    least = (hashes[np.minimum(at[:-1], len(hashes) - 1)] - starts).astype(np.float64) + 1
    width = 2.0**64 / REGISTERS
    fraction, exponent = np.frexp(np.minimum(least / width, 1 - 2**-53))
    zeros = np.minimum(-exponent, 62)
    mantissa = ((fraction * 2 - 1) * 2**MANTISSA_BITS).astype(np.int64)
    return np.where(at[1:] > at[:-1], 1 + (zeros << MANTISSA_BITS | mantissa), 0).astype("<u2")


def estimated(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one document to many, by registers, less the expected chance agreements."""
    used = (many != 0) | (one != 0)
    equal = ((many == one) & used).sum(axis=1)
    sizes = np.maximum((many != 0).sum(axis=1), 1) / max(int((one != 0).sum()), 1)
    chance = 0.1699 * REGISTERS / 2**MANTISSA_BITS * 4 * sizes / (1 + sizes) ** 2
    return np.maximum(equal - chance, 0) / np.maximum(used.sum(axis=1), 1)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Rows (doc_id, n_shingles, set_id, registers); set_id is null for documents without words."""
    from hashlib import blake2b

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), blake2b(s.tobytes(), digest_size=16).digest(), registers(s).tobytes()) if len(s)
                    else (0, None, None) for s in shingle_sets(batch["text"], size)]
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "registers"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        sketch, "doc_id string, n_shingles long, set_id binary, registers binary").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def band_keys() -> Column:
    """Hashes of the bands of a document, without empty bands."""
    width = 2 * BAND_REGISTERS
    band = lambda i: F.col("registers").substr(i * width + 1, F.lit(width))
    return F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                    lambda i: F.when(band(i) != F.lit(b"\0" * width), F.xxhash64(i, band(i)))), F.isnotnull)


def in_blocks(members: DataFrame, group: str, size: Column) -> DataFrame:
    """Deal the members of each group to pairs of blocks: columns low, high and part.

    Two members of a group meet in at least one pair. A group of up to BLOCK
    members has a single pair.
    """
    blocks = F.ceil(size / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    return (members.withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other"))
            .drop("_own", "_other"))


def linked(rows: DataFrame, group: str, data: str, link: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Links (a, b) between the members of each group and pair of blocks.

    ``link`` gets the members' data and returns for each the index of a member
    that stands for its cluster. Many small groups share a task.
    """
    parts = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def within(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["group", "low", "high", "doc_id"], ignore_index=True)
        key = part[["group", "low", "high"]].to_numpy()
        first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
        ids, values = part["doc_id"].to_numpy(), part["data"].to_numpy()
        a, b = [], []
        for start, stop in zip(first.tolist(), [*first[1:].tolist(), len(part)]):
            if stop - start > 1:
                heads = link(values[start:stop]) + start
                moved = np.flatnonzero(heads != np.arange(start, stop)) + start
                a.append(ids[moved])
                b.append(ids[heads[moved - start]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)} if a else {"a": ids[:0], "b": ids[:0]})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.select(F.col(group).alias("group"), "low", "high", "doc_id", F.col(data).alias("data"),
                        F.pmod(F.xxhash64(group, "low", "high"), F.lit(parts)).alias("part"))
            .groupBy("part").applyInPandas(within, f"a {kind}, b {kind}"))


def _clusters(count: int, near: Callable[[int], np.ndarray]) -> np.ndarray:
    """First member of each member's cluster, where ``near(i)`` are the members linked with i."""
    head = np.arange(count)
    for i in range(count):
        heads = np.unique(head[np.append(near(i), i)])
        if len(heads) > 1:
            head[np.isin(head, heads)] = heads[0]
    return head


def promising(values: list[bytes]) -> np.ndarray:
    """Clusters by the estimate from registers."""
    table = np.frombuffer(b"".join(values), dtype="<u2").reshape(len(values), -1)
    return _clusters(len(values), lambda i: i + 1 + np.flatnonzero(estimated(table[i], table[i + 1 :]) >= PROMISING))


def confirmed(values: list[bytes], percent: int) -> np.ndarray:
    """Clusters by the exact similarity of full sets.

    For each shingle the members that hold it are listed; counting a document's
    members over all its shingles gives its intersection with every other one.
    """
    sets = [np.frombuffer(v, dtype="<u8") for v in values]
    sizes = np.array([len(s) for s in sets])
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    stops, ends = np.cumsum(sizes), np.cumsum(holders)

    def near(i: int) -> np.ndarray:
        own = shingle[stops[i] - sizes[i] : stops[i]]
        count = holders[own]
        places = np.arange(count.sum()) + np.repeat(ends[own] - count - (np.cumsum(count) - count), count)
        common = np.bincount(member[places], minlength=len(sets))
        return np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))

    return _clusters(len(sets), near)


def is_probably_in(ids: DataFrame) -> Callable[[str], Column]:
    """A test for a column: true for every given doc_id and, by chance, for few others.

    It is a Bloom filter with one hash, built as bitmaps by Spark. The more ids
    there are, the more others pass, so whoever uses it checks again.
    """
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(FILTER_BITS)) + 1
    maps = ids.select(place("doc_id").alias("at")).groupBy(F.bitmap_bucket_number("at").alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect()
    width = 1 << 12
    filled = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for number, bits in maps:
        filled[(number - 1) * width : number * width] = np.frombuffer(bits, dtype=np.uint8)

    @F.pandas_udf("boolean")
    def test(at: pd.Series) -> pd.Series:
        bit = at.to_numpy() - 1
        return pd.Series(filled[bit >> 3] >> (bit & 7) & 1 == 1)

    return lambda name: test(place(name))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept) for all documents.

    Two documents are linked if their sets of ``size``-word shingles share at least
    ``percent`` of their union, which has to be 80 or more. ``component_id`` is the
    smallest doc_id that links lead to, and ``kept`` marks that document. Null and
    empty texts have no shingles and no links, and a null doc_id is its own
    component and kept. Repeated rows share a component. An empty table stays empty.
    """
    if percent < 80:
        raise ValueError("bands and estimates are laid out for a similarity of 80 percent or more")
    sketched = cut_lineage(sketches(docs, size))
    sets = sketched.where(F.col("doc_id").isNotNull()).groupBy("set_id").agg(F.min("doc_id").alias("first"))
    sets = sets.where(F.col("set_id").isNotNull())
    firsts = cut_lineage(sketched.join(sets.withColumnRenamed("first", "doc_id"), ["set_id", "doc_id"])
                         .select("doc_id", "registers").dropDuplicates(["doc_id"]))

    bands = firsts.select("doc_id", F.explode(band_keys()).alias("band"))
    shared = (bands.groupBy("band").agg(F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who"))
              .where("members > 1")
              # Bands with the same members need one comparison.
              .groupBy("members", "who").agg(F.min("band").alias("band")))
    candidates = bands.join(shared, "band").join(firsts, "doc_id")
    edges = cut_lineage(linked(in_blocks(candidates, "band", F.col("members")), "band", "registers", promising).distinct())
    families = _components(edges)

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(
                data=[s.astype("<u8").tobytes() for s in shingle_sets(batch["text"], size)])

    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = (docs.select("doc_id", "text").where(is_probably_in(families)("doc_id")).join(families.join(sizes, "family"), "doc_id").dropDuplicates(["doc_id"])
             .mapInPandas(full_sets, f"doc_id {kind}, family {kind}, members long, data binary"))
    links = cut_lineage(linked(in_blocks(texts, "family", F.col("members")), "family", "data",
                               lambda values: confirmed(values, percent)).distinct())
    components = _components(links).withColumnRenamed("family", "component")
    named = sets.join(components.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "set_id", F.coalesce("component", "first").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _components(edges: DataFrame) -> DataFrame:
    """Rows (doc_id, family): the smallest member of each linked document's component."""
    both = both_directions(edges)
    nodes = both.select(F.col("src").alias("node")).distinct()
    return connected_components(nodes, both).select(F.col("node").alias("doc_id"), F.col("label").alias("family"))
