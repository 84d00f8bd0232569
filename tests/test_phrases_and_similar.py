"""Phrases and similar titles against plain Python over the same tables."""

import itertools
import math
import random
import re
from collections import Counter

import pytest

from sprintlens.functions.stemmer import stem
from sprintlens.plans import followup, similar


def plain_phrases(docs: list[tuple], stops: set[str]) -> dict:
    found = {}
    for label in (0, 1):
        texts = []
        for own, text in docs:
            if own == label:
                words = [re.sub("^'+|'+$", "", re.sub("'s$", "", w)) for w in re.findall("[a-z']+", text.lower())]
                texts.append([w for w in words if len(w) >= 2])
        seen = {w for t in texts for w in t if w not in stops}
        base = lambda w: w[:-1] if w.endswith("s") and not w.endswith("ss") and w[:-1] in seen else w
        single = Counter(base(w) for t in texts for w in t if w not in stops)
        pairs = Counter((base(x), base(y)) for t in texts for x, y in zip(t, t[1:]) if x not in stops and y not in stops)
        n = single.total()
        log = lambda x: math.log(max(x, 1e-10))
        like = lambda i, m, p: i * log(p) + (m - i) * log(1 - p)
        for (x, y), k in pairs.items():
            a, b = single[x], single[y]
            if n > a and k > a * b / n:
                score = 2 * (like(k, a, k / a) + like(b - k, n - a, (b - k) / (n - a)) - like(k, a, b / n) - like(b - k, n - a, b / n))
                if score > 30:
                    found[label, f"{x} {y}"] = (k, pytest.approx(score, rel=1e-6))
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_phrases(spark, data_dir, tables):
    folder = str(data_dir / tables)
    docs = [(r["label"], r["text"]) for r in followup.load_documents(spark, folder).collect()]
    stops = {r["term"] for r in spark.read.parquet(f"{folder}/stop_terms.parquet").collect()}
    found = {(r["label"], r["phrase"]): (r["count"], r["score"]) for r in followup.cloud_phrases(spark, folder).collect()}
    assert found == plain_phrases(docs, stops) and (found or tables != "sf0.01")


def test_near_sets_equal_all_pairs(spark):
    rng = random.Random(3)
    sets = {tuple(sorted(rng.sample("abcdefghijkl", rng.randint(1, 12)))) for _ in range(250)}
    rows = [(i, list(s)) for i, s in enumerate(sorted(sets))]
    found = {(min(r["a"], r["b"]), max(r["a"], r["b"])): r["similarity"] for r in
             similar.near_sets(spark.createDataFrame(rows, "id long, terms array<string>")).collect()}
    want = {}
    for (i, x), (j, y) in itertools.combinations(rows, 2):
        both, either = len({*x} & {*y}), len({*x} | {*y})
        if 5 * both >= 4 * either:
            want[i, j] = pytest.approx(both / either)
    assert found == want and len(want) > 20


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_similar_titles(spark, data_dir, tables):
    folder, items = str(data_dir / tables), {}
    stops = {r["term"] for r in spark.read.parquet(f"{folder}/stop_terms.parquet").collect()}
    for name, table in (("feature", "app_features"), ("task", "dev_tasks")):
        for r in spark.read.parquet(f"{folder}/{table}.parquet").collect():
            text = re.sub(" {2,}", " ", (r["title"] or "").lower().replace("&", " and ").replace("£", "$ "))
            text = re.sub(r"[^a-z0-9_\s'$]", "", re.sub(r"[^\x00-\x7f]", "", re.sub(r"\.{2,}", " ", text)))
            items[name, r["pk_id"]] = frozenset(stem(w) for w in text.split() if w not in stops)
    want = {(*x, *y): len(a & b) / len(a | b) for (x, a), (y, b) in itertools.combinations(sorted(items.items(), key=lambda i: i[0]), 2)
            if a and b and 5 * len(a & b) >= 4 * len(a | b)}
    rows = similar.similar_backlog_items(spark, folder).collect()
    assert {tuple(r)[:4]: r["similarity"] for r in rows} == pytest.approx(want)
    assert len(rows) == len(want) and (rows or tables != "odd")
