"""Packing of tokenised documents into sequences of a fixed length.

Pieces of equal length are interchangeable, so the packing is decided on the
number of pieces of each length, which is small at any corpus size. First,
dominance fixes sequences for good: when no other way to fill a sequence with
the longest piece can beat a given one, that one is taken for as many sequences
as there are pieces. What remains is packed best fit, longest first.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quai.llm.bpe import encoder
from quai.llm.ranks import with_rank
from quai.sources.tables import cut_lineage

#: Parts into which pieces of one length are split to be numbered.
RANK_PARTS = 64


def fix_dominant(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Take out piece sets that dominate every other set with their longest piece.

    A set dominates if each other feasible set can be exchanged for it without
    needing more sequences. Sure cases are: the piece fills a sequence with one
    partner exactly; no two further pieces fit, so the longest partner is best;
    nothing fits. Returns (lengths, number of sequences) and lowers ``counts``.
    """
    fixed = []
    lengths = sorted(counts, reverse=True)
    for longest in lengths:
        while counts[longest]:
            counts[longest] -= 1  # the piece in hand is no partner of its own
            room = size - longest
            partner = next((n for n in lengths if n <= room and counts[n]), None)
            small = next((n for n in reversed(lengths) if counts[n]), size)
            second = small if counts.get(small, 0) > 1 else next(
                (n for n in reversed(lengths) if n > small and counts[n]), size)
            counts[longest] += 1
            if partner is None:
                times, piece_set = counts[longest], (longest,)
            elif partner == room or small + second > room:
                piece_set = (longest, partner)
                times = counts[longest] // 2 if partner == longest else min(counts[longest], counts[partner])
            else:
                break
            for n in piece_set:
                counts[n] -= times
            fixed.append((piece_set, times))
    return fixed


def best_fit(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack the rest best fit, longest first, many equal sequences at a time."""
    open_: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_ if r >= length), default=None)
            if room is None:
                per = min(left, size // length)
                times = left // per
                open_[size - per * length][(length,) * per] += times
                left -= times * per
                continue
            sets = open_[room]
            piece_set, there = next(iter(sets.items()))
            per = min(left, room // length)
            times = min(there, left // per)
            sets[piece_set] -= times
            if not sets[piece_set]:
                del sets[piece_set]
            if not sets:
                del open_[room]
            open_[room - per * length][piece_set + (length,) * per] += times
            left -= times * per
    return [(s, n) for sets in open_.values() for s, n in sets.items()]


def plan(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Sets of piece lengths with the number of sequences that each fills."""
    counts = dict(counts)
    return fix_dominant(counts, size) + best_fit({n: c for n, c in counts.items() if c}, size)


def slots(piece_sets: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, which numbers of its pieces go to which sequences, and where in them.

    Pieces ``first`` to ``last`` of ``length`` go to the sequences from
    ``sequence`` on, one each, at ``offset``.
    """
    rows, used, sequence = [], defaultdict(int), 0
    for piece_set, times in piece_sets:
        offset = 0
        for n in piece_set:
            rows.append((n, used[n], used[n] + times - 1, sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "last", "sequence", "offset"], dtype="int64")


def pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int = 0) -> DataFrame:
    """Tokenise each text, close it with ``end_id``, and cut what is longer than ``size``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), size)):
                    part = ids[start : start + size]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # Nullable ids would reach pandas as floating-point numbers, which lose digits.
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def pack(docs: DataFrame, vocabulary: str, size: int = 2048) -> DataFrame:
    """Place every document, as one or more pieces, in sequences of at most ``size`` tokens.

    Returns per piece its document, number, start, length, the CRC-32 of its ids,
    its sequence and its offset there. A null or empty text is one piece that
    holds only the end token; null and repeated ids are packed like any other row;
    an empty table gives an empty result. Columns other than doc_id and text are
    not read. The plan grows with the number of piece lengths, at most ``size``.
    """
    cut = cut_lineage(pieces(docs, vocabulary, size))
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    places = docs.sparkSession.createDataFrame(
        slots(plan(counts, size)), "length long, first long, last long, sequence long, offset long")
    ranked = with_rank(cut, ["length"], F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)),
                       ["doc_id", "piece", "ids_crc32"], "rank")
    return ranked.join(F.broadcast(places), "length").where(F.col("rank").between(F.col("first"), F.col("last"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
