"""Toxicity scores: exact neighbours, held-out accuracy, and odd rows.  The texts are made up."""

import random

import numpy as np
import pytest

from sprintlens.llm.toxicity import BlockMaxIndex, drop_toxic, fit, held_out, judge


@pytest.mark.parametrize("seed", [1, 2])
def test_block_index_finds_the_exact_neighbours(seed):
    rng = np.random.default_rng(seed)
    dense = rng.random((700, 30)) * (rng.random((700, 30)) < 0.12)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)
    sparse = [(np.flatnonzero(v), v[np.flatnonzero(v)]) for v in dense]
    index = BlockMaxIndex(sparse, 30)
    for i in range(0, 700, 7):
        if not len(sparse[i][0]):
            continue
        scores = dense @ dense[i]
        scores[i] = 0
        best = np.sort(scores)[::-1][:10]
        found = index.nearest(*sparse[i], 10, skip=i)
        assert np.allclose([s for s, _ in found], best[best > 1e-12][:len(found)], atol=1e-9)
        assert all(np.isclose(scores[j], s) for s, j in found)


def corpus(n: int) -> list[tuple]:
    rng = random.Random(9)
    plain = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        words, toxic = rng.choices(plain, k=60), int(i % 6 == 0)
        if toxic:
            words[rng.randrange(60)] = rng.choice(["zonkhead", "zonkheads", "Zonkheaded", "wurgle", "wurgling"])
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = corpus(900)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    judged = judge(docs, fit(docs, labels)).select("doc.doc_id", "judged.score")
    score = {r["doc_id"]: r["score"] for r in judged.collect()}
    kept_back = {r[0] for r in docs.where(held_out(docs["doc_id"])).select("doc_id").collect()}
    right = sum((score[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i in kept_back)
    assert len(kept_back) > 100 and right >= 0.95 * len(kept_back)


def test_labels_that_are_held_out_change_nothing(spark):
    rows = corpus(300)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    kept_back = {r[0] for r in docs.where(held_out(docs["doc_id"])).select("doc_id").collect()}
    scores = []
    for flip in (False, True):
        labels = [(i, 1 - t if flip and i in kept_back else t) for i, _, t in rows]
        model = fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores.append(sorted(judge(docs, model).select("doc.doc_id", "judged.score").collect()))
    assert scores[0] == scores[1]


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, 5), (2, "", 6), (None, "some words", 7), (3, "some words", 8), (3, "some words", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    for labels in ([], [(1, None), (None, 1), (99, 1)], [(3, 0), (2, 1), (2, 1)]):
        labels = spark.createDataFrame(labels, "doc_id long, toxic int")
        assert sorted(r["score"] for r in drop_toxic(docs, labels).collect()) == [5, 6, 7, 8, 8]
        assert drop_toxic(docs.limit(0), labels).count() == 0


def test_scores_depend_on_the_text_alone(spark):
    rows = corpus(500)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1, 1), (1, 0)], "doc_id long, toxic int")
    model = fit(docs, labels)
    renamed = docs.select((docs["doc_id"] * 7 + 1).alias("doc_id"), "text")
    first, second = (sorted(map(tuple, judge(d, model).select("doc.text", "judged.score").collect())) for d in (docs, renamed))
    assert first == second
