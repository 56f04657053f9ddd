"""Byte-pair encoding of whole texts with a public vocabulary, in batches.

Every distinct word is merged once and remembered by its hash. The words of a
batch that are new go through numpy merge rounds together: all their symbols
lie in one flat array, and each round finds the ranks of neighbouring pairs by
binary search over the sorted pair keys, then merges each word's lowest pair.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from quai.llm.words import portions, split_words, utf8

NO_RANK = np.iinfo(np.int32).max
#: Words remembered by one Python worker before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Lower-case pieces remembered beside them, from which new words are put together.
REMEMBERED_PIECES = 200_000
#: Words merged together: their symbols stay in the processor's cache.
MERGED_TOGETHER = 8192


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def letters_and_numbers(pattern: str) -> tuple[str, str]:
    """Bodies of the character classes of letters and of numbers, as ``tokenizers`` sees them.

    The standard library and the ``regex`` package follow other Unicode versions
    than ``tokenizers``, so code points that only some of them know are looked up there.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    kinds = {}
    for kind in "LN":
        known = {c for c in regex.findall(rf"\p{{{kind}}}", every)}
        kinds[kind] = {c for c in known if unicodedata.category(c)[0] == kind}
        unsure = known - kinds[kind]
        split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        apart = {p for p, _ in split(" ".join("!" + c for c in unsure))}
        if kind == "L":
            apart = {"!" + p[1:] for p, _ in split(" ".join("a" + c for c in unsure)) if len(p) == 2}
            kinds[kind] |= {c for c in unsure if "!" + c in apart}
        else:
            kinds[kind] |= {c for c in unsure if "!" + c not in apart}
    return tuple(_class_body(sorted(map(ord, kinds[k]))) for k in "LN")


def _class_body(points: list[int]) -> str:
    points = np.array(points)
    cut = np.flatnonzero(np.diff(points) != 1)
    first, last = points[np.append(0, cut + 1)], points[np.append(cut, len(points) - 1)]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(first.tolist(), last.tolist()))


_normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str


def lowered(text: str) -> str:
    """Composed Unicode in lower case, as ``tokenizers`` maps letters."""
    return text.lower() if text.isascii() else _normal(text)


def _parted(values: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
    stops = stops.tolist()
    return [values[a:b] for a, b in zip([0, *stops[:-1]], stops)]


class WordEncoder:
    """Encodes texts by the word-end vocabulary file that ``path`` names.

    The file's own rules hold: composed Unicode, lower case, the split pattern,
    special tokens wherever their strings stand in the text, and no space tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_strings = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if "pattern" in p)
        pattern += r"|\n"  # no piece holds white space, so line breaks can stand between words
        self.ascii_pieces = regex.compile(pattern, regex.ASCII).findall
        letters, numbers = letters_and_numbers(pattern)
        self.pieces = regex.compile(pattern.replace(r"\p{L}", letters).replace(r"\p{N}", numbers)).findall
        self.tokens = np.full(1 + max(*vocab.values(), *self.special.values()), "", dtype=object)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.uint32)
        self.final = np.array([vocab[c + end] for c in letters], dtype=np.uint32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = np.uint32(len(self.tokens))
        if len(self.tokens) >= 1 << 16:
            raise ValueError("pair keys of 32 bits need a vocabulary of fewer than 65,536 tokens")
        keys = np.array([vocab[a] * len(self.tokens) + vocab[b] for a, b in pairs], dtype=np.uint32)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.uint32)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # word hashes in order
        self.place = np.zeros((0, 2), dtype=np.int64)  # first token and number of tokens of each
        self.ids = np.zeros(0, dtype=np.uint16)
        self.piece_ids: dict[str, np.ndarray] = {}

    def _merge(self, words: Sequence[str]) -> list[np.ndarray]:
        """Token ids of each word, by merge rounds over all words at once."""
        raw = [w.encode() for w in words]
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        lengths = np.array([len(r) for r in raw])
        word = np.repeat(np.arange(len(raw), dtype=np.int32), lengths)
        symbols = self.inner[data]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        rank = np.append(self._rank(symbols[:-1], symbols[1:]), NO_RANK)
        rank[last] = NO_RANK
        done = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, first)
            size = np.diff(np.append(first, len(word)))
            lowest = np.repeat(best, size)
            hit = (rank == lowest) & (lowest != NO_RANK)
            twins = hit[1:] & hit[:-1]
            if twins.any():  # in "aaa" the pairs overlap: of such a run every other pair merges
                start = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
                which = np.flatnonzero(hit)
                hit[which[(which - start[np.searchsorted(start, which, "right") - 1]) % 2 == 1]] = False
            at = np.flatnonzero(hit)
            symbols[at] = self.merged[rank[at]]
            rank[at] = rank[at + 1]
            stay = np.ones(len(symbols), dtype=bool)
            stay[at + 1] = False
            ended = np.repeat(best == NO_RANK, size)
            if ended.any():
                done.append((word[ended], symbols[ended]))
                stay &= ~ended
            moved = np.cumsum(stay) - 1
            at = moved[at]
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            for left in (at[at > 0] - 1, at):  # only the neighbours of merged pairs are looked up again
                left = left[left + 1 < len(word)]
                same = word[left] == word[left + 1]
                rank[left[~same]] = NO_RANK
                left = left[same]
                rank[left] = self._rank(symbols[left], symbols[left + 1])
        word, symbols = (np.concatenate(x) for x in zip(*done))
        ids = symbols[np.argsort(word, kind="stable")].astype(np.uint16)
        return _parted(ids, np.cumsum(np.bincount(word, minlength=len(raw))))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], NO_RANK)

    def _parts(self, word: str) -> list[str]:
        """Pieces of a word between white space, by the split pattern."""
        out = []
        for part in self.special_strings.split(word) if "<|" in word else (word,):
            if part in self.special:
                out.append(part)
            elif part:
                part = lowered(part)
                out += (self.ascii_pieces if part.isascii() else self.pieces)(part)
        return out

    def _parts_of_each(self, words: list[str]) -> list[list[str]]:
        """Pieces of many words: all but those with special tokens are split in one call."""
        parts = {w: [w] if w.isascii() and w.isalpha() and w.islower() else self._parts(w) if "<|" in w else None
                 for w in words}
        open_ = [(w, lowered(w)) for w, ps in parts.items() if ps is None]
        for find, some in ((self.ascii_pieces, [x for x in open_ if x[1].isascii()]),
                           (self.pieces, [x for x in open_ if not x[1].isascii()])):
            pieces = find("\n".join(low for _, low in some))
            breaks = [-1, *(i for i, piece in enumerate(pieces) if piece == "\n"), len(pieces)]
            parts.update((w, pieces[a + 1 : b]) for (w, _), a, b in zip(some, breaks, breaks[1:]))
        return [parts[w] for w in words]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.piece_ids) > REMEMBERED_PIECES:
            self.piece_ids = {}
        parts = self._parts_of_each(words)
        new = sorted({p for ps in parts for p in ps} - self.piece_ids.keys() - self.special.keys(), key=len)
        for i in range(0, len(new), MERGED_TOGETHER):
            some = new[i : i + MERGED_TOGETHER]
            self.piece_ids.update(zip(some, self._merge(some)))
        for token in self.special:
            self.piece_ids[token] = np.array([self.special[token]], dtype=np.uint16)
        ids = [self.piece_ids[p] for ps in parts for p in ps]
        sizes = np.array([len(x) for x in ids] + [0])
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([0] + [len(ps) for ps in parts])]
        place = np.stack((ends[:-1] + len(self.ids), np.diff(ends)), axis=1)
        self.ids = np.concatenate((self.ids, *ids))
        at = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, at, hashes), np.insert(self.place, at, place, axis=0)

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Token ids of each text as an array; a null text has none."""
        return [ids for part in portions(texts) for ids in self._encode(utf8(part))]

    def _encode(self, raw: list[bytes]) -> list[np.ndarray]:
        words = split_words(raw)
        if not len(words.hashes):
            return [np.zeros(0, dtype=np.uint16)] * len(raw)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        distinct, where = np.unique(words.hashes, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != distinct[at < len(self.known)]
        if new.any():
            one = np.zeros(len(distinct), dtype=np.int64)
            one[where] = np.arange(len(where))
            one = one[new]
            text = np.searchsorted(words.offsets, one, "right") - 1
            self._learn(distinct[new], [raw[t][a:b].decode() for t, a, b in zip(
                text.tolist(), words.starts[one].tolist(), words.ends[one].tolist())])
            at = np.searchsorted(self.known, distinct)
        first, size = self.place[at[where]].T
        stops = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.repeat(first - stops[:-1], size) + np.arange(stops[-1])]
        return _parted(ids, stops[words.offsets[1:]])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids joined by one space, special tokens included."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    return WordEncoder(path)
