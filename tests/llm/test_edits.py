"""Fingerprints of edited texts against the texts themselves, on made-up documents."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from quai.llm.edits import edited_fingerprints
from quai.llm.fingerprints import fingerprint_of, shared_part


def test_every_text_meets_its_edited_form_and_its_successor(spark):
    rng = np.random.default_rng(2)
    draw = lambda n: "".join(rng.choice(list("abcdé 𝒳"), n))
    texts = [draw(int(n)) for n in rng.integers(0, 900, 60)] + ["", None, "same", "same", draw(60_000)]
    rows = [(7 * i - 50, t, "extra") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + [(None, "no id", "extra")], "doc_id long, text string, fingerprint string").repartition(4)
    swap = lambda text, following: text[: len(text) // 2] + following[:5]
    got = {r["doc_id"]: r for r in edited_fingerprints(df, swap).collect()}
    assert len(got) == len(rows)
    for i, (doc_id, text, _) in enumerate(rows):
        text, following, row = text or "", rows[(i + 1) % len(rows)][1] or "", got[doc_id]
        edited = swap(text, following)
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha256(edited.encode()).hexdigest())
        prints = [fingerprint_of(t) for t in (text, edited, following)]
        assert [row["fingerprint"], row["edited_fingerprint"]] == prints[:2]
        assert (row["near_edited"], row["near_next"]) == (shared_part(*prints[:2]), shared_part(prints[0], prints[2]))


def test_few_documents(spark):
    df = spark.createDataFrame([(5, "alone")], "doc_id long, text string")
    assert [r["near_next"] for r in edited_fingerprints(df, lambda a, b: a + b).collect()] == [1.0]
    assert edited_fingerprints(df.limit(0), lambda a, b: a).count() == 0


def test_likeness_follows_the_part_that_is_the_same():
    rng = np.random.default_rng(4)
    draw = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    for n in (12, 200, 20_000):
        for part in (0.25, 0.5, 0.9):
            start = draw(int(n * part))
            one, other = start + draw(n - len(start)), start + draw(n - len(start))
            assert abs(shared_part(fingerprint_of(one), fingerprint_of(other)) - part) < 0.3
    assert shared_part(fingerprint_of("hello there friend"), fingerprint_of("hello there fry")) > 0.5
    assert shared_part(fingerprint_of(""), fingerprint_of("x")) == 0
