"""Ranked lexical search for many queries at once, which share their common parts.

Queries of one benchmark or product have many terms in common.  Terms that stand
side by side in several queries are merged into a shared set, sets are merged
again, and so on until no two neighbours are shared.  This gives an acyclic graph:
terms at the bottom, shared sets above them, queries on top.  For a batch of
documents every term's scores are worked out once, every shared set adds up two
parts once, and a query adds up the few sets that are left of it.  A task keeps
the best documents of each query, so only those are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlens.llm.common import lower_ascii, scan, ship_package, table_path, written
from sprintlens.llm.decontaminate import WORD, words_of

BEST = 10
#: Terms of queries, counted once a query, that one pass over the documents looks for; this bounds what is broadcast.
BLOCK_TERMS = 100_000
#: Scores held at once for a batch of documents.
_CELLS = 1 << 21
#: Stands for a missing document id inside tasks.
_NO_ID = -(1 << 63)
_DOCUMENTS, _TERMS = -1, -2


def share_parts(queries: list[list[int]], n_terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Merge neighbouring parts that several queries have: the merged pairs, and what is left of each query.

    Part ``n_terms + i`` is the union of the two parts of pair ``i``.
    """
    common = Counter(t for q in queries for t in q)
    queries = [sorted(q, key=lambda t: (-common[t], t)) for q in queries]
    merged: list[tuple[int, int]] = []
    while True:
        counts = Counter(pair for q in queries for pair in zip(q, q[1:]))
        chosen = []
        for query in queries:
            free, own = set(query), []
            for _, pair in sorted((-counts[p], p) for p in zip(query, query[1:]) if counts[p] > 1):
                if free.issuperset(pair):
                    free.difference_update(pair)
                    own.append(pair)
            chosen.append(own)
        used = Counter(pair for own in chosen for pair in own)
        names = {pair: n_terms + len(merged) + i for i, pair in enumerate(sorted(p for p, n in used.items() if n > 1))}
        if not names:
            return merged, queries
        merged += names
        for at, own in enumerate(chosen):
            first = {a: names[a, b] for a, b in own if (a, b) in names}
            second = {b for a, b in own if (a, b) in names}
            queries[at] = [first.get(part, part) for part in queries[at] if part not in second]


class QueryGraph:
    """Scores many queries against a batch of documents, each shared part once."""

    def __init__(self, queries: list[list[int]], n_terms: int):
        merged, left = share_parts(queries, n_terms)
        self.n_terms, self.n_parts = n_terms, n_terms + len(merged)
        level = [0] * self.n_parts
        for i, (a, b) in enumerate(merged, n_terms):
            level[i] = 1 + max(level[a], level[b])
        pairs, depth = np.array(merged, np.int64).reshape(-1, 2), np.array(level[n_terms:], np.int64)
        #: The parts that can be added up together, lowest first.
        self._levels = [(n_terms + at, *pairs[at].T) for d in range(1, max(level, default=0) + 1)
                        if len(at := np.flatnonzero(depth == d))]
        self._parts = np.array([p for q in left for p in q], np.int64)
        self._starts = np.cumsum([0] + [len(q) for q in left[:-1]])

    def scores(self, parts: np.ndarray) -> np.ndarray:
        """Scores by query and document; ``parts`` has a row for each part, of which those of terms are filled."""
        for into, a, b in self._levels:
            parts[into] = parts[a] + parts[b]
        return np.add.reduceat(parts[self._parts], self._starts, axis=0)


def _statistics(docs: DataFrame, terms: Broadcast) -> dict[int, int]:
    """In how many documents each term stands, and the numbers of documents with terms and of all their terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for words in map(words_of, batch["text"]):
                if words:
                    seen[_DOCUMENTS] += 1
                    seen[_TERMS] += len(words)
                    seen.update(terms.value[w] for w in terms.value.keys() & set(words))
        yield pd.DataFrame({"term": list(seen.keys()), "n": list(seen.values())}, dtype="int64")

    counts = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in counts.collect()}


def _search(docs: DataFrame, queries: list[list[bytes]], best: int) -> DataFrame:
    """The ``best`` documents of each task for every query: ``query``, ``doc_id``, ``score``."""
    spark = docs.sparkSession
    number = {t: i for i, t in enumerate(sorted({t for q in queries for t in q}))}
    terms = spark.sparkContext.broadcast(number)
    found = _statistics(docs, terms)
    n_docs, all_terms = found.get(_DOCUMENTS, 0), found.get(_TERMS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(number))])
    content = spark.sparkContext.broadcast((QueryGraph([[number[t] for t in q] for q in queries], len(number)), weights))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph, weights = content.value
        term_of, at_once = terms.value.get, max(1, _CELLS // (graph.n_parts + len(queries)))
        least = np.ones(len(queries), np.int64)
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            for at in range(0, len(batch), at_once):
                ids = batch["doc_id"].to_numpy(np.int64)[at:at + at_once]
                hits, lengths = [np.empty(0, np.int64)], np.zeros(len(ids), np.int64)
                for i, text in enumerate(batch["text"].iloc[at:at + at_once]):
                    words = words_of(text)
                    lengths[i] = len(words)
                    own = np.fromiter(map(term_of, words, repeat(-1)), np.int64, len(words))
                    hits.append(own[own >= 0] * len(ids) + i)
                cells, times = np.unique(np.concatenate(hits), return_counts=True)
                if not len(cells):
                    continue
                term, doc = np.divmod(cells, len(ids))
                long = 10 + 90 * lengths[doc] * n_docs // all_terms
                parts = np.zeros((graph.n_parts, len(ids)), np.int64)
                parts[term, doc] = weights[term] * (10**9 * times // (1000 * times + 8 * long))
                scores = graph.scores(parts)
                query, doc = np.nonzero(scores >= least[:, None])
                held = np.concatenate((held, [query, ids[doc], scores[query, doc]]), axis=1)
                held = held[:, np.lexsort((held[1], -held[2], held[0]))]
                place = np.arange(held.shape[1]) - np.searchsorted(held[0], held[0])
                held, last = held[:, place < best], held[:, place == best - 1]
                least[last[0]] = last[2]
        yield pd.DataFrame(dict(zip(("query", "doc_id", "score"), held)))

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    return rows.mapInPandas(search, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``.  Equal scores are in order of ``doc_id``, a missing one first.
    Documents that share no term with an item are never found, so an item
    without words, and any item over an empty table, has no rows.  Repeated
    documents are ranked one by one; items equal in id and text are one.
    Many items are searched in blocks, a pass over the documents each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    terms = F.array_distinct(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"({WORD})"), 1))
    queries = items.select("item_id", "text").distinct().select("item_id", F.xxhash64("text").alias("version"), terms.alias("terms"))
    queries = written(queries.where(F.size("terms") > 0), "queries")
    blocks = max(1, math.ceil((queries.agg(F.sum(F.size("terms"))).first()[0] or 0) / block_terms))
    block_of = F.pmod(F.xxhash64("item_id", "version"), F.lit(blocks))
    found = []
    for block in range(blocks):
        if not (rows := queries.where(block_of == block).collect()):
            continue
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], T.StructType([
            T.StructField("query", T.LongType()), queries.schema["item_id"]]))
        hits = _search(docs, [[t.encode() for t in r["terms"]] for r in rows], best)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        found.append(hits.withColumn("rank", rank).where(F.col("rank") <= best).join(F.broadcast(names), "query").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
    none = queries.select("item_id", F.lit(0).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in ("doc_id", "score")])
    return reduce(DataFrame.union, found) if found else none.where(F.lit(False))


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    docs = scan(spark, folder, "documents").select("doc_id", "text")
    return search(docs, spark.read.parquet(table_path(folder, "benchmark")))
