"""Words of many texts as flat numpy arrays, hashed without a Python loop per word.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return, so texts are split on their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

#: Multiplier of the polynomial word hash; odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Words from this many bytes on get a hash of their own: modulo a power of two, patterned long ones can collide.
LONG_WORD = 128
#: Texts are hashed in slices of about this many bytes, which bounds the work arrays.
SLICE_BYTES = 1 << 20
#: Texts that a task works on together have about this many characters.
PORTION_CHARACTERS = 2 << 20

#: Kind of each byte: 0 for white space. A word is a run of bytes of one other kind.
WORDS = np.ones(256, dtype=np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
#: The same with runs of ASCII punctuation as words of their own.
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the table grows by doubling."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = 1 << max(10, (n - 1).bit_length())
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte spans within their text, and offsets by text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # words of text i: offsets[i] .. offsets[i + 1]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def _slices(texts: Sequence[bytes]) -> Iterator[Sequence[bytes]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= SLICE_BYTES:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def portions(texts: Sequence[str | None]) -> Iterator[list[str | None]]:
    """Consecutive lists of texts, so that work arrays stay small however large a batch is."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text) if text else 0
        if size >= PORTION_CHARACTERS:
            yield part
            part, size = [], 0
    if part:
        yield part


def utf8(texts, lower: bool = False) -> list[bytes]:
    """UTF-8 bytes of texts, a null text as an empty one; ``lower`` changes only A to Z."""
    out = [t.encode() if isinstance(t, str) else b"" for t in texts]
    return [t.lower() for t in out] if lower else out


def split_words(texts: Sequence[bytes], kinds: np.ndarray = WORDS) -> Words:
    """Split and hash the words of every text, by the kinds of its bytes."""
    hashes, starts, ends, counts = [], [], [], []
    inverse_base = pow(BASE, -1, 1 << 64)
    for part in _slices(texts):
        data = np.frombuffer(b" " + b" ".join(part) + b" ", dtype=np.uint8)
        kind = kinds[data]
        edge = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        word = kind[edge[:-1]] != 0
        first, last = edge[:-1][word], edge[1:][word]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(BASE, len(data))[: len(data)], out=sums[1:])
        found = mixed((sums[last] - sums[first]) * _power_table(inverse_base, len(data))[first])
        for i in np.flatnonzero(last - first >= LONG_WORD).tolist():
            found[i] = int.from_bytes(blake2b(data[first[i] : last[i]], digest_size=8).digest(), "little")
        hashes.append(found)
        at = np.concatenate(([0], np.cumsum([len(t) + 1 for t in part]))) + 1
        bounds = np.searchsorted(first, at)
        origin = np.repeat(at[:-1], np.diff(bounds))
        starts.append(first - origin)
        ends.append(last - origin)
        counts.append(np.diff(bounds))
    if not hashes:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint64), none, none, np.zeros(1, dtype=np.int64))
    return Words(np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends),
                 np.concatenate(([0], np.cumsum(np.concatenate(counts)))))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each position, text borders ignored."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * np.uint64(pow(BASE, k, 1 << 64))
    return mixed(total)


def inside(words: Words, size: int) -> np.ndarray:
    """For each position of :func:`runs`, whether that run lies within one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    stop = np.repeat(words.offsets[1:], words.lengths())[:n]
    return np.arange(n) + size <= stop
