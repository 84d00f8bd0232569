"""Bit-sliced weights and the draw against plain sums over features, and odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sprintlens.llm.importance import GainPlanes, bucket_counts, draw, importance_report, resampled

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, Counter]:
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


def plain(docs: list[tuple], items: list[str | None], percent: int, least: int) -> list[tuple]:
    found = [(i, *features(t)) for i, t in docs]
    s, t = sum((c for _, _, c in found), Counter()), sum((features(x)[1] for x in items), Counter())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    rows = []
    for i, n, counts in found:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * k for b, k in counts.items())
        rows.append([i, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= least])
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: at for at, r in enumerate(able[:percent * len(able) // 100], 1)}
    return sorted(((*r[:4], ranks.get(r[0])) for r in rows), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_planes_sum_exactly(seed):
    rng = np.random.default_rng(seed)
    gains = rng.integers(-9000, 9000, 10_000)
    counts = np.zeros((20, 10_048), np.int64)
    counts[:, :10_000] = rng.integers(0, 3, (20, 10_000)) * rng.integers(0, 70_000, (20, 1))
    assert (GainPlanes(gains).weigh(counts) == counts[:, :10_000] @ gains).all()
    assert GainPlanes(gains * 0).weigh(counts).tolist() == [0] * 20


def test_long_texts_are_hashed_in_steps(monkeypatch):
    text = " ".join(random.Random(1).choices(["a", "bc", "é", "d9"], k=50))
    monkeypatch.setattr("sprintlens.llm.importance._STEP", 7)
    assert Counter(dict(enumerate(bucket_counts(text.encode().split()).tolist()))) == features(text)[1]


def test_same_as_plain_sums_on_tables(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    items = [r["text"] for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    found = importance_report(spark, sf0001)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, items, 5, 20)


def test_draws_towards_the_target_and_keeps_odd_rows(spark):
    rng = random.Random(4)
    text = lambda words: " ".join(rng.choices(words, k=30))
    rows = [(i, text(["red", "blue", "green"] if i % 4 else ["oak", "elm", "ash"]), "x") for i in range(200)]
    rows += [(None, None, "x"), (501, "", "x"), (502, "one word", "x"), (3, rows[3][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string")
    target = spark.createDataFrame([("oak ash elm elm",), (None,)], "text string")
    kept = resampled(docs, target, percent=20)
    assert kept.columns == docs.columns and kept.count() == 40
    assert all("oak" in r["text"] or "elm" in r["text"] for r in kept.collect())
    assert sorted(map(tuple, draw(docs, target).select("doc_id", "n_features").where("doc_id > 400 or doc_id is null").collect()), key=str) == [
        (501, 0), (502, 3), (None, 0)]
    assert draw(docs, target.limit(0)).count() == len(rows) and draw(docs.limit(0), target).count() == 0
