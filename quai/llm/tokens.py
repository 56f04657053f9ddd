"""Token ids of a text column, by the vocabulary file that the caller names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quai.llm.bpe import encoder
from quai.llm.words import portions


def _with_columns(docs: DataFrame, source: str, added: dict[str, T.DataType],
                  compute: Callable[[list], list[list]]) -> DataFrame:
    """Add columns computed from one column, a small portion of rows at a time."""
    kept = docs.select([c for c in docs.columns if c not in added or c == source])
    schema = T.StructType([f for f in kept.schema.fields if f.name not in added]
                          + [T.StructField(name, kind) for name, kind in added.items()])
    kinds = [pa.string() if isinstance(kind, T.StringType) else pa.binary() for kind in added.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in portions(batch.column(source).to_pylist()):
                rows = batch.slice(start, len(part))
                start += len(part)
                columns = {n: rows.column(n) for n in rows.schema.names if n not in added}
                columns |= {n: pa.array(values, kind) for n, values, kind in zip(added, compute(part), kinds)}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return kept.mapInArrow(run, schema)


def with_token_ids(docs: DataFrame, vocabulary: str, text: str = "text", to: str = "ids",
                   decoded: str | None = None) -> DataFrame:
    """Add the token ids of each whole text, as packed little-endian 32-bit integers.

    ``decoded`` names a further column for the text that the ids decode to, which
    saves a second pass. A null text counts as an empty one and has no ids. All
    other columns stay; columns already named like the new ones are replaced.
    """
    added = {to: T.BinaryType()} | ({decoded: T.StringType()} if decoded else {})

    def compute(texts: list) -> list[list]:
        coder = encoder(vocabulary)
        ids = coder.encode(texts)
        return [[x.astype("<u4").tobytes() for x in ids]] + ([[coder.decode(x) for x in ids]] if decoded else [])

    return _with_columns(docs, text, added, compute)


def with_decoded_text(docs: DataFrame, vocabulary: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the tokens that packed ids stand for, joined by one space; null ids give an empty text."""
    def compute(packed: list) -> list[list]:
        decode = encoder(vocabulary).decode
        return [[decode(np.frombuffer(x or b"", dtype="<u4")) for x in packed]]

    return _with_columns(docs, ids, {to: T.StringType()}, compute)
