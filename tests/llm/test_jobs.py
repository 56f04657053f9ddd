"""Corpus jobs over whole tables."""

from __future__ import annotations

from quai.llm.jobs import wanted_documents


def test_wanted_documents_are_half_of_all_and_mostly_good(spark, tables_root):
    drawn = {r["doc_id"]: r["text"] for r in wanted_documents(spark, tables_root).collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables_root}/documents.parquet").collect() if r["text"] is not None}
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{tables_root}/labels.parquet").collect()}
    candidates = [i for i in texts if i not in labels or labels[i]["toxic"] != 1]
    assert len(drawn) == len(candidates) // 2 and drawn.items() <= texts.items() and drawn.keys() <= set(candidates)
    held_out = [i for i in candidates if i in labels and i % 10 < 5]
    share = {q: [i in drawn for i in held_out if labels[i]["quality"] == q] for q in (0, 1)}
    assert sum(share[1]) / len(share[1]) >= 2 * sum(share[0]) / len(share[0])
