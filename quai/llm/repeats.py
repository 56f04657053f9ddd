"""Removal of word passages that an earlier document already holds.

A window is a run of 13 words. Documents lie in groups of neighbouring ids.
Each group's texts are cut into blocks of 7 words that do not overlap, so every
window holds exactly one whole block. These blocks are the anchors: all runs of
7 words, at every position, are looked up among them. Only around hits between
groups are windows compared, which extends each hit to the longest exact repeat.

What groups compare are sorted hashes, packed by range of hash. A passage found
in many documents of a group is sent once, and known within the group at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quai.llm.ranges import group_of, group_starts
from quai.llm.words import Words, inside, runs, split_words, utf8

WINDOW = 13
#: Words in an anchor block: the longest for which each window holds a whole block.
BLOCK = (WINDOW + 1) // 2
#: Bytes kept of the hash of a block (hits are checked again) and of a window.
BLOCK_BYTES, WINDOW_BYTES = 5, 8

#: Column added to documents while they are grouped.
GROUP = "_quai_group"
PACKED = "group int, range int, hashes binary, anchors binary"
ANSWER = "group int, range int, shared binary"


def _pack(group: int, hashes: np.ndarray, anchors: np.ndarray, ranges: int, width: int) -> pa.Table:
    """Rows of sorted hashes, one per range of values, stored byte by byte so that they compress."""
    cuts = np.searchsorted(hashes, _range_starts(ranges)).tolist() + [len(hashes)]
    return _table(PACKED, [(group, i, _planes(hashes[a:b], width), np.packbits(anchors[a:b]).tobytes())
                           for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a])


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [f.split(" ") for f in schema.split(", ")]
    columns = zip(*rows) if rows else ([] for _ in fields)
    return pa.table({name: pa.array(list(c), kinds[kind]) for (name, kind), c in zip(fields, columns)})


def _range_starts(ranges: int) -> np.ndarray:
    return np.array([(i << 64) // ranges for i in range(ranges)], dtype=np.uint64)


def _unpack(hashes: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(hashes, dtype=np.uint8).reshape(width, -1)
    full = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    full[:, :width] = planes.T
    return full.view(">u8").ravel().astype(np.uint64)


def _compare(rows: pa.Table, width: int, both: bool) -> pa.Table:
    """Tell each group which of its hashes an earlier group has as an anchor.

    With ``both``, also which of its anchors a later group asks for.
    """
    rows = rows.sort_by("group").to_pydict()
    lists = [_unpack(h, width) for h in rows["hashes"]]
    sizes = np.array([len(x) for x in lists])
    hashes = np.concatenate(lists)
    anchors = np.concatenate([np.unpackbits(np.frombuffer(a, np.uint8), count=n) for a, n in zip(rows["anchors"], sizes)])
    order = np.argsort(hashes, kind="stable")  # equal hashes stay in the order of their groups
    ordered, anchor = hashes[order], anchors[order] == 1
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(ordered))))
    place = np.arange(len(ordered))
    shared = np.minimum.reduceat(np.where(anchor, place, len(ordered)), first)[run] < place
    if both:
        shared |= anchor & (place < np.append(first[1:], len(ordered))[run] - 1)
    answer = np.zeros(len(hashes), dtype=bool)
    answer[order] = shared
    parts = np.split(answer, np.cumsum(sizes)[:-1])
    return _table(ANSWER, [(g, r, _planes(x[p], width)) for g, r, x, p in zip(rows["group"], rows["range"], lists, parts)
                           if p.any()])


def _planes(hashes: np.ndarray, width: int) -> bytes:
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _shared(answers: pa.Table, width: int) -> np.ndarray:
    """All shared hashes of one group, sorted."""
    lists = [_unpack(x, width) for x in answers.sort_by("range")["shared"].to_pylist()]
    return np.concatenate(lists) if lists else np.zeros(0, dtype=np.uint64)


def _member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(of):
        return np.zeros(len(values), dtype=bool)
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values


def _blocks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Truncated hashes of all runs of block length, which lie in one text, and which are anchors."""
    keep = np.uint64((1 << 64) - (1 << (64 - 8 * BLOCK_BYTES)))
    hashes = runs(words.hashes, BLOCK) & keep
    place = np.arange(len(hashes)) - np.repeat(words.offsets[:-1], words.lengths())[: len(hashes)]
    whole = inside(words, BLOCK)
    return hashes, whole, whole & (place % BLOCK == 0)


def _ask_blocks(docs: pa.Table, ranges: int) -> pa.Table:
    """What a group has in runs of block length, to be compared with other groups."""
    hashes, whole, anchor = _blocks(split_words(utf8(docs["text"].to_pylist())))
    distinct = np.unique(hashes[whole])
    return _pack(docs[GROUP][0].as_py(), distinct, _member(distinct, np.unique(hashes[anchor])), ranges, BLOCK_BYTES)


def _ask_windows(docs: pa.Table, answers: pa.Table, ranges: int) -> pa.Table:
    """The windows of a group that hold a block shared with another group."""
    shared = _shared(answers, BLOCK_BYTES)
    if not len(shared):
        return _table(PACKED, [])
    words = split_words(utf8(docs["text"].to_pylist()))
    hashes, whole, _ = _blocks(words)
    hit = whole & _member(hashes, shared)
    windows = runs(words.hashes, WINDOW)
    near = np.zeros(len(windows), dtype=bool)
    for k in range(WINDOW - BLOCK + 1):
        near |= hit[k : k + len(windows)]
    hashes = np.unique(windows[near & inside(words, WINDOW)])
    return _pack(docs[GROUP][0].as_py(), hashes, np.ones(len(hashes), dtype=bool), ranges, WINDOW_BYTES)


def _cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Take the words of repeated windows out of a group's texts, and count them."""
    docs = docs.sort_by("doc_id")
    texts = docs["text"].to_pylist()
    raw = utf8(texts)
    words = split_words(raw)
    windows, whole = runs(words.hashes, WINDOW), inside(words, WINDOW)
    repeated = _member(windows, _shared(answers, WINDOW_BYTES))
    # Within the group, the first document with a window is known here.
    ids = docs["doc_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    owner = np.repeat(ids, words.lengths())[: len(windows)]
    at = np.flatnonzero(whole)
    order = at[np.argsort(windows[at], kind="stable")]
    if len(order):
        first = np.append(True, windows[order][1:] != windows[order][:-1])
        repeated[order] |= owner[order[np.flatnonzero(first)[np.cumsum(first) - 1]]] < owner[order]
    start = np.flatnonzero(repeated & whole)
    depth = np.bincount(start, minlength=len(words.hashes) + 1) - np.bincount(
        start + WINDOW, minlength=len(words.hashes) + 1)
    gone = np.cumsum(depth[:-1]) > 0
    removed = np.diff(np.append(0, np.cumsum(gone))[words.offsets])
    for i in np.flatnonzero(removed):
        texts[i] = _without(raw[i], words, gone, *words.offsets[i : i + 2])
    new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(words.lengths(), pa.int64()),
           "n_removed": pa.array(removed, pa.int64())}
    for name, column in new.items():
        docs = docs.set_column(docs.column_names.index(name), name, column)
    return docs.drop_columns(GROUP)


def _without(text: bytes, words: Words, gone: np.ndarray, start: int, stop: int) -> str:
    """A text without some of its words; the white space before each kept word stays."""
    edge = np.flatnonzero(np.diff(np.concatenate(([True], gone[start:stop], [True])).astype(np.int8)))
    begins, ends = words.starts[start:stop], words.ends[start:stop]
    return b"".join(text[(ends[a - 1] if i else begins[a]) : ends[b - 1]]
                    for i, (a, b) in enumerate(zip(edge[0::2], edge[1::2]))).decode()


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller doc_id.

    All columns stay; ``text`` loses the repeated words, and ``n_words`` and
    ``n_removed`` count those of the whole text and those taken out. Texts without
    a repeat stay as they are, null ones included, and so do all rows with a null
    doc_id, which have no place in the order. Of rows with the same doc_id, none is
    earlier than another. An empty table stays empty.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = group_starts(docs, "doc_id") or [0]
    counted = docs.withColumn("n_words", F.lit(0).cast("long")).withColumn("n_removed", F.lit(0).cast("long"))
    placed = counted.where(F.col("doc_id").isNotNull()).withColumn(GROUP, group_of(F.col("doc_id"), starts))
    groups = placed.groupBy(GROUP)
    blocks = groups.applyInArrow(lambda docs: _ask_blocks(docs, ranges), PACKED)
    shared = blocks.groupBy("range").applyInArrow(lambda rows: _compare(rows, BLOCK_BYTES, True), ANSWER)
    windows = groups.cogroup(shared.groupBy("group")).applyInArrow(
        lambda docs, answers: _ask_windows(docs, answers, ranges), PACKED)
    repeated = windows.groupBy("range").applyInArrow(lambda rows: _compare(rows, WINDOW_BYTES, False), ANSWER)
    cut = groups.cogroup(repeated.groupBy("group")).applyInArrow(_cut, counted.schema)
    apart = counted.where(F.col("doc_id").isNull()).withColumn(
        "n_words", F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long"))
    return cut.unionByName(apart)
