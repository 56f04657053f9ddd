"""Hard negatives against a full comparison of made-up vectors, odd ones included."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quai.llm import hard_negatives as module
from quai.llm.hard_negatives import hard_negatives

COLUMNS = "id long, label int, embedding array<float>, score string"


def brute_force(rows, is_anchor):
    usable = {i: (l, [math.floor(256 * x) for x in v]) for i, l, v, _ in rows
              if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for anchor, (label, vector) in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, (l, v) in usable.items() if i != anchor)
        for positive, name in [(-s, i) for s, i, l in scored if l == label][:5]:
            fits = [(i, -s) for s, i, l in scored if l != label and 80 * positive <= -100 * s <= 100 * positive][:5]
            want += [(anchor, name, k, i, positive, s) for k, (i, s) in enumerate(fits, 1)]
    return sorted(want)


@pytest.fixture(scope="module")
def rows():
    """Clusters of near vectors with mixed labels, equal vectors, a zero vector, and unusable ones."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 8))
    out = [(i, i % 3, (centres[i % 4] + rng.normal(size=8) / 4).astype(np.float32).tolist(), "x") for i in range(400)]
    out += [(1000 + i, i % 2, out[0][2], "x") for i in range(12)] + [(2000, 0, [0.0] * 8, "x"), (2001, 7, out[1][2], "x")]
    odd = [None, [None] * 8, [math.nan] + [0.5] * 7, [math.inf] * 8, [0.25] * 5, []]
    return out + [(3000 + i, 1, v, "x") for i, v in enumerate(odd)] + [(None, 1, out[0][2], "x"), (3010, None, out[0][2], "x")]


@pytest.mark.parametrize("tile", [50, 4096])
def test_hard_negatives_match_a_full_comparison(spark, monkeypatch, rows, tile):
    monkeypatch.setattr(module, "TILE", tile)
    monkeypatch.setattr(module, "BLOCK", tile // 5)
    monkeypatch.setattr(module, "WINDOW", 8)
    df = spark.createDataFrame(rows + rows[:40], COLUMNS).repartition(4)
    got = sorted(tuple(r) for r in hard_negatives(df, "id % 4 = 0").collect())
    assert got == brute_force(rows, lambda i: i % 4 == 0)
    assert hard_negatives(df, "id % 4 = 0").count() == len(got)


def test_bounds_hold_for_every_pair(rows):
    vectors = np.floor(256 * np.array([r[2] for r in rows[:400]]))
    references = module.chosen_references(vectors)
    angle = module.angles(vectors, references)
    tile = module.Tile(pd.DataFrame({"id": range(400), "label": 0, "vector": [v.tobytes() for v in vectors],
                                     "angles": [a.astype("<f4").tobytes() for a in angle]}), 8)
    low, high = tile.bounds(vectors, angle)
    scores = vectors @ tile.vectors.T
    window = np.arange(400) // module.WINDOW
    assert (low[:, window] <= scores).all() and (scores <= high[:, window]).all()
    assert (high < scores.max()).mean() > 0.3


def test_nothing_to_mine_gives_no_rows(spark, rows):
    df = spark.createDataFrame(rows, COLUMNS)
    assert hard_negatives(df, "id = -1").count() == 0
    assert hard_negatives(df.where(F.lit(False)), "true").count() == 0
