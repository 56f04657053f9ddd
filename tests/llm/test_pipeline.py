"""The corpus pipeline from end to end on made-up documents."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string, score string, "
           "n_removed string, base_failed string, reason string, `a.b` string")
OTHERS = ("w", "k", "s", "r", "b", "e", "x")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Random words in one language, with near copies, repeated rows, junk and documents without id or text."""
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(3000)]
    texts = {i: " ".join(rng.choice(words, 120)) for i in range(120)}
    texts[200] = texts[7] + " more"
    texts |= {201: None, 202: "", 203: "12 %", 204: "again " * 100}
    rows = [(i, t, "en", "s", len(t or ""), *OTHERS) for i, t in texts.items()]
    rows += rows[:30] + [(None, texts[3][::-1], None, None, None, *OTHERS)] * 2
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_keeps_the_clean_documents_in_their_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.schema.fieldNames() == docs.schema.fieldNames()
        path = f"{tables}/{name}"
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
        assert {tuple(r[5:]) for r in docs.collect()} == {OTHERS}
    ids = [r["doc_id"] for r in docs.collect()]
    assert sorted(i for i in ids if i is not None) == list(range(120)) and ids.count(None) == 1


def test_pipeline_packs_every_document_once(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert sorted(r["doc_id"] for r in pieces if r["doc_id"] is not None) == list(range(120))
    used = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 2048


def test_an_empty_table_gives_no_pieces(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
