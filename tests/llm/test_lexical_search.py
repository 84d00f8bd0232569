"""Shared query parts and ranked documents against a plain scoring of every pair, and odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np

from sprintlens.llm.lexical_search import QueryGraph, search, search_report, share_parts

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in WORDS.findall(text or ""))


def plain(docs: list[tuple], items: list[tuple], best: int = 10) -> list[tuple]:
    found = [(i, terms(t)) for i, t in docs]
    n_docs, all_terms = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    df, rows = Counter(t for _, c in found for t in c), []
    for item, text in dict.fromkeys(items):
        scored = []
        for i, counts in found:
            m = 100 - 90 + 90 * counts.total() * n_docs // max(1, all_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms(text) if counts[t])
            scored += [(-score, -1 if i is None else i, i)] if score > 0 else []
        rows += [(item, at, i, -score) for at, (score, _, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows, key=str)


def test_shared_parts_add_up_to_the_queries():
    rng = random.Random(5)
    queries = [rng.sample(range(40), rng.randint(1, 25)) for _ in range(30)] + [list(range(10))] * 3
    merged, left = share_parts(queries, 40)

    def leaves(part: int) -> list[int]:
        return [part] if part < 40 else [t for half in merged[part - 40] for t in leaves(half)]

    assert [sorted(t for p in q for t in leaves(p)) for q in left] == [sorted(q) for q in queries]
    assert len(merged) + sum(map(len, left)) < 0.8 * sum(map(len, queries))
    graph, values = QueryGraph(queries, 40), np.array([rng.randint(0, 99) for _ in range(40)])
    parts = np.zeros((graph.n_parts, 1), np.int64)
    parts[:40, 0] = values
    assert graph.scores(parts)[:, 0].tolist() == [int(values[q].sum()) for q in queries]


def test_same_as_plain_scores_in_one_or_many_blocks(spark):
    rng = random.Random(6)
    pool = ["a", "B", "c!", "é", "7", "x-y", "..", "Dd", "dd"]
    text = lambda n: " ".join(rng.choices(pool, k=n))
    docs = [(i, text(rng.randint(0, 12))) for i in range(90)] + [(i, "a tie") for i in range(200, 230)] + [(300, None), (None, "a B"), (301, "")]
    items = [(i, text(rng.randint(0, 6))) for i in range(15)] + [(20, None), (21, "none of these"), (22, "a A"), (22, "a A"), (None, "tie")]
    docs_df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    items_df = spark.createDataFrame(items, "item_id long, text string")
    for block in (1000, 9):
        assert sorted(map(tuple, search(docs_df, items_df, block_terms=block).collect()), key=str) == plain(docs, items)
    assert search(docs_df, items_df.limit(0)).count() == search(docs_df.limit(0), items_df).count() == 0


def test_report_on_tables(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    found = search_report(spark, sf0001)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, items)
