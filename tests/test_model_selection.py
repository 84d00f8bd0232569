"""Cross-validation of the follow-up classifiers and the choice among them."""

from __future__ import annotations

import math

import numpy as np
import pytest
from sprintlens.operators.text import smoothed_idf, with_tfidf
from sprintlens.plans.followup import labelled, prepared

PREDICTIONS = "features string, vocabulary_size int, label int, prediction int"


def _rows(features, size, tp, fp, tn, fn):
    cells = [(1, 1, tp), (0, 1, fp), (0, 0, tn), (1, 0, fn)]
    return [(features, size, y, p) for y, p, n in cells for _ in range(n)]


def test_tfidf_weights_match_their_definition(spark):
    docs = [["a", "b", "a"], ["c"], ["b", "c", "z"], ["z"], []]
    terms = ["a", "b", "c"]
    idf = smoothed_idf(5, [1, 2, 2])
    df = spark.createDataFrame(list(enumerate(docs)), "id long, tokens array<string>")
    for r in with_tfidf(df, "tokens", terms, idf, "w").collect():
        raw = np.array([docs[r["id"]].count(t) * w for t, w in zip(terms, idf)])
        norm = math.sqrt((raw * raw).sum()) or 1.0
        assert r["w"] == pytest.approx(list(raw / norm))
