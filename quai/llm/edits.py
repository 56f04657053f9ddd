"""What an edit does to fingerprints: every text against its edited form and against the next text.

Documents lie in groups of neighbouring ids. A task streams a sorted group in small
portions and carries one row along, so each text is fingerprinted once, however many
documents a group has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quai.llm.fingerprints import fingerprint_of, shared_part
from quai.llm.ranges import group_of, group_starts

#: Result rows that a task passes on together.
ROWS_TOGETHER = 256
COMPARED = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
            "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}


def with_guests(docs: DataFrame) -> DataFrame:
    """Rows (group, guest, doc_id, text), dealt by ranges of doc_id.

    The first row of each group also ends the group before, as a guest, and the
    first of all also ends the last group, so every document has its successor
    at hand.
    """
    starts = group_starts(docs, "doc_id") or [0]
    group = group_of(F.col("doc_id"), starts)
    own = F.struct(group.alias("group"), F.lit(False).alias("guest"))
    first = F.get(F.array(*map(F.lit, starts)), group) == F.col("doc_id")
    also = F.struct(F.pmod(group - 1, F.lit(len(starts))).alias("group"), F.lit(True).alias("guest"))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.explode(F.when(first, F.array(own, also)).otherwise(F.array(own))).alias("_at")).select(
        "_at.group", "_at.guest", "doc_id", "text")


def edited_fingerprints(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """Fingerprint every text and ``edit(text, next text)``, and compare both with it.

    ``docs`` has whole numbers as doc_id; rows without one are left out. The next
    text is that of the next larger doc_id, for the last document that of the first.
    Repeated ids follow each other in any order. Null texts count as empty. An empty
    table stays empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, before = [], None
        for batch in batches:
            for i in range(batch.num_rows):
                group, guest, doc_id, text = (column[i].as_py() for column in batch.columns)
                row = group, guest, doc_id, text, fingerprint_of(text)
                if before and before[0] == group and not before[1]:
                    edited = edit(before[3], text)
                    known = before[4] if edited == before[3] else fingerprint_of(edited)
                    out.append((before[2], len(before[3]), sha256(edited.encode("utf-8", "replace")).hexdigest(), before[4], known,
                                shared_part(before[4], known), shared_part(before[4], row[4])))
                before = row
                if len(out) == ROWS_TOGETHER:
                    yield _batch(out)
                    out = []
        if out:
            yield _batch(out)

    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    rows = with_guests(docs.where(F.col("doc_id").isNotNull()))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "group").sortWithinPartitions("group", "guest", "doc_id").mapInArrow(run, kinds)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), COMPARED.values())], names=list(COMPARED))
