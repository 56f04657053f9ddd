"""Text and geographic queries against brute force on made-up disruptions and stations."""

from __future__ import annotations

import itertools
import math
import re

import numpy as np
import pytest

from quai.plans import disruptions, text

# Made-up notices: templated titles, accents in composed and decomposed form, HTML messages.
TITLES = {
    "d1": "Retards importants sur la ligne, météo.",
    "d2": "Retards importants sur la ligne, travaux.",
    "d3": "Retards importants sur la ligne, météo.",
    "d4": "Arrêt non desservi",
    "d5": "Trafic interrompu entre deux gares",
    "d6": "Trafic interrompu entre deux gares ce soir",
    "d7": "Les ascenseurs sont en panne",
}


def _words(t):
    return set(w.lower() for w in re.findall(r"[^\W_]+", t))


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(h))


def test_effect_classifier_held_out_accuracy(spark, tables_root):
    predictions = text.effect_classifier(spark, tables_root).cache()
    labels = {r.effect for r in predictions.where("effect IS NOT NULL AND NOT held_out").select("effect").distinct().collect()}
    assert {r.predicted_effect for r in predictions.select("predicted_effect").distinct().collect()} <= labels
    assert text.held_out_accuracy(predictions) >= 0.8
