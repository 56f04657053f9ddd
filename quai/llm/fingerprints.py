"""Text fingerprints from prefix polynomial hashes.

The prefix array of a text holds the polynomial hash of every prefix. From it
the hash of any span follows by one subtraction and one multiplication, so
equal spans are found without reading them again, and the longest common
extension of two places is found by binary search over lengths.

A fingerprint joins the length and the hash of the whole text with the hashes of
some prefixes and the smallest hashes of its spans of a fixed length. The share of
spans that two fingerprints have in common estimates how much of their texts is the
same, and a binary search over the prefixes finds how far they start alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The prime modulus 2**31 - 1 and two bases: together, spans have hashes of 62 bits.
PRIME = np.uint64((1 << 31) - 1)
BASES = (1_103_515_245, 1_812_433_253)
#: Code points in a compared span, and spans kept in a fingerprint.
SPAN, KEPT = 24, 64
#: Lengths of the prefixes whose hashes a fingerprint keeps, each 1.4 times the one before.
CUTS = np.unique(np.round(2 ** (np.arange(2, 81) / 2)).astype(np.int64))

_powers: dict[int, np.ndarray] = {}


def _modulo(x: np.ndarray) -> np.ndarray:
    """x modulo 2**31 - 1 for x below 2**62 - 1, without a division."""
    x = (x & PRIME) + (x >> np.uint64(31))  # now below twice the prime
    return np.minimum(x, x - PRIME)  # below zero wraps around to a large number


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo the prime; the table doubles when it is too short."""
    table = _powers.get(base, np.ones(1, dtype=np.uint64))
    while len(table) < count:
        table = np.concatenate((table, _modulo(table * np.uint64(pow(base, len(table), int(PRIME))))))
    _powers[base] = table
    return table[:count]


class PrefixHashes:
    """Prefix arrays of one text, by code points."""

    def __init__(self, text: str | None):
        points = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        self.sums = []
        for base in BASES:
            terms = _modulo(points * powers(base, len(points)))
            self.sums.append(np.concatenate((np.zeros(1, dtype=np.uint64), _modulo(np.cumsum(terms)))))

    def spans(self, starts, length) -> np.ndarray:
        """Hashes of the spans of ``length`` code points that begin at ``starts``."""
        starts = np.asarray(starts)
        out = np.zeros(starts.shape, dtype=np.uint64)
        for base, sums in zip(BASES, self.sums):
            inverse = powers(pow(base, -1, int(PRIME)), self.length + 1)
            out = out << np.uint64(31) | _modulo(_modulo(sums[starts + length] + PRIME - sums[starts]) * inverse[starts])
        return out

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal spans from two places, by binary search."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans([start], middle)[0] == other.spans([other_start], middle)[0]:
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Length, whole hash, prefix hashes at the cut points and smallest span hashes, in hexadecimal."""
        if self.length <= SPAN:
            spans = self.spans(np.zeros(1, dtype=np.int64), self.length)
        else:
            spans = self.spans(np.arange(self.length - SPAN + 1), SPAN)
        spans = spans * np.uint64(0x9E3779B97F4A7C15)  # odd: spreads the order, keeps values apart
        limit = 2.0**64 * 2 * KEPT / len(spans)
        while True:
            low = np.unique(spans[spans < limit] if limit < 2**63 else spans)
            if len(low) >= KEPT or limit >= 2**63:
                break
            limit *= 4
        whole = self.spans(np.zeros(1, dtype=np.int64), self.length)
        cuts = CUTS[: np.searchsorted(CUTS, self.length, side="right")]
        packed = self.spans(np.zeros(len(cuts), dtype=np.int64), cuts).astype(">u8").tobytes().hex()
        return f"{self.length:x}:{int(whole[0]):016x}:{packed}:{low[:KEPT].astype('>u8').tobytes().hex()}"


def fingerprint_of(text: str | None) -> str:
    """Fingerprint of one text."""
    return PrefixHashes(text).fingerprint()


@F.pandas_udf(T.StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint_of(t) for t in texts], dtype=object)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text. Equal texts have equal ones; a null text counts as empty."""
    return _fingerprint(text)


def common_start(one: list[str], other: list[str]) -> int:
    """Longest cut point up to which two texts are the same, by binary search over their prefix hashes."""
    a, b = (x[2] for x in (one, other))
    low, high = 0, min(len(a), len(b)) // 16
    while low < high:
        middle = (low + high + 1) // 2
        at = slice(16 * (middle - 1), 16 * middle)
        low, high = (middle, high) if a[at] == b[at] else (low, middle - 1)
    return int(CUTS[low - 1]) if low else 0


def shared_part(one: str, other: str) -> float:
    """Estimated part of the longer of two fingerprinted texts that the other has as well.

    Of the smallest spans of both together, J is the part that both have; the
    texts then share 2J / (1 + J) of their spans. A common start, which also short
    texts have, counts if it is more.
    """
    if one == other:
        return 1.0
    one, other = one.split(":"), other.split(":")
    a, b = (np.frombuffer(bytes.fromhex(x[3]), dtype=">u8") for x in (one, other))
    spans, counts = np.unique(np.concatenate((a, b)), return_counts=True)
    part = (counts[:KEPT] == 2).mean()
    longer = max(int(one[0], 16), int(other[0], 16))
    return float(max(2 * part / (1 + part), common_start(one, other) / longer))


@F.pandas_udf(T.DoubleType())
def _likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([None if a is None or b is None else shared_part(a, b) for a, b in zip(one, other)], dtype="float64")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of two texts that is the same, from 0 to 1, by their fingerprints; null if either is null."""
    return _likeness(one, other)
