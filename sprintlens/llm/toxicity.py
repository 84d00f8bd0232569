"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Terms are words and their first letters, so inflected forms meet.  Of all terms
of the labelled examples, those that stand significantly more often in toxic
ones form the vocabulary; their document frequencies are counted over the whole
corpus.  The examples go into an inverted index with a maximum weight for each
term and block of examples.  A query visits blocks in order of their upper
bound and stops when no block can hold a nearer example, so the neighbours are
exact.  Their votes, weighted by similarity, are calibrated on the examples
themselves, each judged without its own label.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.common import scan, ship_package, table_path, written

#: Labelled rows the model is fitted on; with more, a share of them is drawn by hash.
MAX_EXAMPLES = 20_000
#: Each ``FOLDS``-th labelled row by checksum is held out and never learnt from.
FOLDS = 5
NEIGHBOURS = 15
THRESHOLD = 0.5
_PREFIXES = (4, 5, 6)
_BLOCK = 64
_FIRST_BLOCKS = 4
_CACHE_WORDS = 400_000

_find_words = re.compile(r"[^\W\d_]+").findall


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def terms_of(word: str) -> list[str]:
    """The word itself and its beginnings, marked as such."""
    return [word] + [word[:n] + "*" for n in _PREFIXES if len(word) >= n]


class Vectors:
    """Turns texts into weighted sparse vectors over a fixed vocabulary."""

    def __init__(self, vocabulary: dict[str, int], idf: np.ndarray | None = None):
        self._vocabulary, self._idf = vocabulary, idf
        self._known: dict[str, tuple[int, ...]] = {}
        #: How words begin that can have a term; most words are passed over by that.
        self._beginnings = {t.rstrip("*")[:_PREFIXES[0]] for t in vocabulary}

    def counts(self, text: str | None) -> Counter:
        found: Counter = Counter()
        known, beginnings, n = self._known, self._beginnings, _PREFIXES[0]
        for word in [w for w in _find_words(text.lower()) if w[:n] in beginnings] if text else ():
            ids = known.get(word)
            if ids is None:
                if len(known) >= _CACHE_WORDS:
                    known.clear()
                ids = known[word] = tuple(i for t in terms_of(word) if (i := self._vocabulary.get(t)) is not None)
            if ids:
                found.update(ids)
        return found

    def weigh(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Term ids and their TF-IDF weights, scaled to length 1."""
        counts = self.counts(text)
        terms = np.array(sorted(counts), np.int64)
        weights = (1 + np.log(np.array([counts[i] for i in terms], float))) * self._idf[terms]
        return terms, weights / (np.linalg.norm(weights) or 1)


class BlockMaxIndex:
    """Exact nearest neighbours by cosine among sparse examples, with block upper bounds.

    Examples are laid out by their heaviest terms, so a block holds like ones
    and its bound is close to what they reach.  Examples without any term can
    be nobody's neighbour and are left out.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        layout = [tuple(t[np.argsort(-w, kind="stable")]) for t, w in vectors]
        #: The example at each place of the layout.
        self._example = np.array(sorted((i for i, x in enumerate(layout) if x), key=lambda i: (layout[i], i)), np.int64)
        vectors = [vectors[i] for i in self._example]
        self._blocks = max(1, -(-len(vectors) // _BLOCK))
        terms = np.concatenate([t for t, _ in vectors] or [np.empty(0, np.int64)])
        weights = np.concatenate([w for _, w in vectors] or [np.empty(0)])
        place = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        self._max = np.zeros((n_terms, self._blocks))
        np.maximum.at(self._max, (terms, place // _BLOCK), weights)
        order = np.lexsort((place, terms))
        self._place, self._weight = place[order], weights[order]
        cells = terms[order] * self._blocks + place[order] // _BLOCK
        self._start = np.searchsorted(cells, np.arange(n_terms * self._blocks + 1))

    def _scan(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``blocks`` that share a term with the query, and their cosines."""
        cells = (terms[:, None] * self._blocks + blocks).ravel()
        begin, n = self._start[cells], self._start[cells + 1] - self._start[cells]
        postings = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
        shares = np.repeat(np.repeat(weights, len(blocks)), n) * self._weight[postings]
        scores = np.bincount(self._place[postings], shares, len(self._example))
        found = np.flatnonzero(scores)
        return found, scores[found]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> list[tuple[float, int]]:
        """The ``k`` examples most like the query, most alike first; ``skip`` is left out.

        The most promising blocks are searched first; of the others only those
        whose bound is above the ``k``-th best so far can hold a nearer example.
        Examples that share no term with the query are never neighbours.  Where
        more are equally near than fit, those in the most promising blocks count.
        """
        bounds = weights @ self._max[terms]
        order = np.argsort(-bounds, kind="stable")
        best: list[tuple[float, int]] = []
        for blocks in (order[:_FIRST_BLOCKS], order[_FIRST_BLOCKS:]):
            least = best[-1][0] + 1e-9 if len(best) == k else 0.0
            blocks = blocks[bounds[blocks] > least]
            if len(blocks):
                places, scores = self._scan(terms, weights, blocks)
                top = np.argsort(-scores, kind="stable")[:k + 1]
                found = zip(scores[top].tolist(), self._example[places[top]].tolist())
                best = sorted(best + [x for x in found if x[1] != skip], key=lambda x: -x[0])[:k]
        return best


@dataclass
class ToxicityModel:
    """A fitted model; its size is bounded by the number of examples."""

    vocabulary: dict[str, int]
    idf: np.ndarray
    ids: list[int]
    #: A hash of each example's text, by which a text is kept from judging itself.
    texts: list[int]
    #: 1 for toxic and 0 for clean examples, between them where labels of one text disagree.
    labels: np.ndarray
    index: BlockMaxIndex
    #: Calibration: votes and the share of toxic examples there, and the share without any neighbour.
    votes: np.ndarray
    shares: np.ndarray
    unmatched: float

    def __post_init__(self):
        self.place = {text: i for i, text in enumerate(self.texts)}

    def vote(self, terms: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[float | None, list[int]]:
        near = self.index.nearest(terms, weights, NEIGHBOURS, skip) if len(terms) else []
        if not near:
            return None, []
        similarity = np.array([s for s, _ in near])
        return float(similarity @ self.labels[[i for _, i in near]] / similarity.sum()), [self.ids[i] for _, i in near]

    def calibrated(self, vote: float | None) -> float:
        return self.unmatched if vote is None else float(np.interp(vote, self.votes, self.shares))


def _rising(share: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The closest non-decreasing values, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for s, weight in zip(share, n):
        pools.append([s, weight, 1])
        while len(pools) > 1 and pools[-2][0] > pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            both = a[1] + b[1]
            pools.append([(a[0] * a[1] + b[0] * b[1]) / both, both, a[2] + b[2]])
    return np.concatenate([np.full(int(k), s) for s, _, k in pools])


def calibrate(model: ToxicityModel, votes: list[float | None]) -> None:
    """Learn how often examples with a given vote are toxic; ``votes`` are those of the other examples."""
    lone = np.array([v is None for v in votes], bool)
    model.unmatched = float(model.labels[lone].sum() / (lone.sum() + 2))  # leans to 0 where little is known
    bins = np.linspace(0, 1, 11)
    near = np.array([v for v in votes if v is not None])
    at = np.rint(near * 10).astype(int)
    n = np.bincount(at, minlength=11)
    toxic = np.bincount(at, weights=model.labels[~lone] if len(votes) else None, minlength=11)
    # Each bin starts from one row that agrees with its vote, so empty bins are defined.
    model.votes, model.shares = bins, _rising((toxic + bins) / (n + 1), n + 1)


def _count_terms(texts: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """In how many texts each term stands; only the terms of ``wanted``, if given."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        vectors = Vectors({t: i for i, t in enumerate(wanted.value)}) if wanted else None
        for batch in batches:
            for text in batch["text"]:
                if vectors:
                    seen.update(vectors.counts(text).keys())
                elif text:
                    seen.update({t for w in set(_find_words(text.lower())) for t in terms_of(w)})
        if seen:
            names = [wanted.value[i] for i in seen] if wanted else list(seen)
            yield pd.DataFrame({"term": names, "n": list(seen.values())})

    return texts.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _telling(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """The log-likelihood ratio of a term that is commoner among toxic examples; else 0."""
    share, seen = n_toxic / (n_toxic + n_clean), toxic + clean
    if toxic <= share * seen:
        return 0.0
    return 2 * (toxic * math.log(toxic / (share * seen)) + (clean * math.log(clean / ((1 - share) * seen)) if clean else 0))


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) of documents that are not held out.

    Each different text is one example, with the mean of its labels.  Missing
    labels, and labels of missing documents, are ignored.  Without any
    toxic example every text scores 0 or close to it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.avg("toxic").alias("toxic"))
    share = min(1.0, max_examples / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # At most max_examples rows of two numbers, give or take the evenness of the hash.
    labelled = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).join(F.broadcast(drawn), "doc_id")
    examples = written(labelled.groupBy("version").agg(
        F.first("text").alias("text"), F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("toxic")), "labelled")
    is_toxic = F.col("toxic") >= THRESHOLD
    n_toxic, n_clean = examples.agg(F.count_if(is_toxic), F.count_if(~is_toxic)).first()

    toxic = {r["term"]: r["n"] for r in _count_terms(examples.where(is_toxic)).where("n >= 3").collect()}
    candidates = spark.sparkContext.broadcast(sorted(toxic))
    clean = {r["term"]: r["n"] for r in _count_terms(examples.where(~is_toxic), candidates).collect()}
    enough = 2 * math.log(max(2, len(toxic)))  # what the best of so many terms may reach by chance
    terms = sorted(t for t, n in toxic.items() if n_clean and _telling(n, clean.get(t, 0), n_toxic, n_clean) > enough)

    frequency = {r["term"]: r["n"] for r in _count_terms(docs, spark.sparkContext.broadcast(terms)).collect()} if terms else {}
    n_docs = docs.count()
    idf = np.array([math.log((1 + n_docs) / (1 + frequency.get(t, 0))) + 1 for t in terms])
    vocabulary = {t: i for i, t in enumerate(terms)}
    content = spark.sparkContext.broadcast((vocabulary, idf))

    def vectorise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Vectors(*content.value)
        for batch in batches:
            found = [own.weigh(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "version": batch["version"], "toxic": batch["toxic"],
                                "terms": [t for t, _ in found], "weights": [w for _, w in found]})

    rows = examples.mapInPandas(vectorise, "doc_id long, version long, toxic double, terms array<long>, weights array<double>").collect()
    rows.sort(key=lambda r: r["version"])
    vectors = [(np.array(r["terms"], np.int64), np.array(r["weights"])) for r in rows]
    model = ToxicityModel(vocabulary, idf, [r["doc_id"] for r in rows], [r["version"] for r in rows],
                          np.array([r["toxic"] for r in rows], float), BlockMaxIndex(vectors, len(terms)), np.array([0.0]), np.array([0.0]), 0.0)
    fitted = spark.sparkContext.broadcast(model)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Vectors(*content.value)
        for batch in batches:
            places = [fitted.value.place[i] for i in batch["version"]]
            found = [fitted.value.vote(*own.weigh(t), skip=i)[0] for t, i in zip(batch["text"], places)]
            yield pd.DataFrame({"place": places, "vote": pd.array(found, "Float64")})

    votes = {r["place"]: r["vote"] for r in examples.mapInPandas(vote, "place int, vote double").collect()}
    calibrate(model, [votes[i] for i in range(len(rows))])
    return model


def judge(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``judged``: its ``score`` and ``evidence``.

    The evidence is the ids of the nearest examples.  A text that is itself an
    example is judged by the others, whatever its id, so equal texts score alike.  Null and empty texts have no
    neighbours and get the score of texts without any telling term.
    """
    content = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series, versions: pd.Series) -> pd.DataFrame:
        fitted = content.value
        vectors = fitted.__dict__.setdefault("vectors", Vectors(fitted.vocabulary, fitted.idf))
        rows = []
        for text, version in zip(texts, versions):
            vote, evidence = fitted.vote(*vectors.weigh(text), skip=fitted.place.get(version, -1))
            rows.append((fitted.calibrated(vote), evidence))
        return pd.DataFrame(rows, columns=["score", "evidence"])

    judged = F.pandas_udf(score, "score double, evidence array<long>").asNondeterministic()
    return docs.select(F.struct("*").alias("doc"), judged("text", F.xxhash64("text")).alias("judged"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, the decision at one half, and the examples it rests on."""
    docs = scan(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(table_path(folder, "labels")))
    score = F.col("judged.score")
    return judge(docs, model).select(
        "doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"), F.col("judged.evidence").alias("evidence"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of ``docs`` that are not judged toxic, with their own columns."""
    return judge(docs, fit(docs, labels)).where(F.col("judged.score") < THRESHOLD).select("doc.*")
