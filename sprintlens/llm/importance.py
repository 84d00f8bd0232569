"""Importance resampling: draw the documents that look most like a target corpus.

Runs of one to three words are hashed into buckets, and a bucket's gain says how
much commoner it is in the target than in the documents.  A document's weight is
the sum of the gains of all its features.  Weights are summed bit by bit: the
document's bucket counts are sliced into planes of one bit for each bucket, and
so are the gains, with their negative part apart.  Two planes share as many
buckets as their AND has ones, and each such count stands for a power of two, so
the weights are exact integers whatever the order of summing.  Seeded noise then
turns the highest weights into a random draw in proportion to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.llm.common import scan, ship_package, table_path, written
from sprintlens.llm.decontaminate import words_of

BUCKETS = 10_000
LONGEST_RUN = 3
#: The share of the eligible documents that is drawn, and the words that make one eligible.
DRAWN_PERCENT = 5
MIN_WORDS = 20
SEED = 42
#: A plane is a whole number of 64-bit words.
_WIDTH = -(-BUCKETS // 64) * 64
#: Words whose features are hashed at once, and documents whose planes are compared at once.
_STEP, _DOCUMENTS = 1 << 16, 64


def bucket_counts(words: list[bytes]) -> np.ndarray:
    """How many features of a text fall into each bucket; the checksum of a run continues that of the shorter one."""
    counts = np.zeros(_WIDTH, np.int64)
    for at in range(0, len(words), _STEP):
        spaced = [b" " + w for w in words[at:at + _STEP + LONGEST_RUN - 1]]
        sums = list(map(crc32, words[at:at + _STEP]))
        for more in range(1, LONGEST_RUN + 1):
            counts += np.bincount(np.array(sums, np.int64) % BUCKETS, minlength=_WIDTH)
            sums = list(map(crc32, spaced[more:], sums))
    return counts


def _plane(values: np.ndarray, bit: int) -> np.ndarray:
    """One bit of each row's values, 64 buckets to a word."""
    return np.packbits((values >> bit & 1).astype(np.uint8), axis=1).view(np.uint64)


class GainPlanes:
    """The gains of all buckets, sliced into planes of positive and of negative bits."""

    def __init__(self, gains: np.ndarray):
        gains = np.pad(gains.astype(np.int64), (0, _WIDTH - len(gains)))
        parts = np.stack([np.maximum(gains, 0), np.maximum(-gains, 0)])
        bits = range(int(parts.max()).bit_length())
        self._planes = np.concatenate([_plane(parts, b) for b in bits] or [np.zeros((2, _WIDTH // 64), np.uint64)])
        self._values = np.array([sign << b for b in bits for sign in (1, -1)] or [0, 0], np.int64)

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        """The sum of gains of each row of bucket counts."""
        weights, largest = np.zeros(len(counts), np.int64), counts.max(axis=1, initial=0)
        for bit in range(int(largest.max(initial=0)).bit_length()):
            rows = np.flatnonzero(largest >> bit)
            common = np.bitwise_count(_plane(counts[rows], bit)[:, None, :] & self._planes)
            weights[rows] += common.sum(axis=2, dtype=np.int64) @ self._values << bit
        return weights


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """The features of all texts in each bucket; one number for each bucket reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_WIDTH, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += bucket_counts(words_of(text))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    totals = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (target + 1.0) * all_source / ((source + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def weigh_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``found``: ``n_words``, ``n_features`` and ``weight``."""
    ship_package(docs.sparkSession)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_totals(docs), bucket_totals(target)))

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        planes = GainPlanes(gains.value)
        for texts in batches:
            parts = []
            for at in range(0, len(texts), _DOCUMENTS):
                words = [words_of(t) for t in texts.iloc[at:at + _DOCUMENTS]]
                counts = np.stack([bucket_counts(w) for w in words])
                parts.append(pd.DataFrame({"n_words": list(map(len, words)), "n_features": counts.sum(axis=1),
                                           "weight": planes.weigh(counts)}))
            yield pd.concat(parts) if parts else pd.DataFrame({"n_words": [], "n_features": [], "weight": []})

    weigh.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    weighed = F.pandas_udf(weigh, "n_words long, n_features long, weight long").asNondeterministic()
    return docs.select(F.struct("*").alias("doc"), weighed("text").alias("found"))


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths from a hash of the id; adding it makes the highest scores a weighted draw."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 2.0**32)))


def draw(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
         seed: int = SEED) -> DataFrame:
    """Score every row of ``docs`` and rank the ``percent`` of its eligible ones that are drawn.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` a ``text``.  Returns
    ``doc_id``, ``version`` (a hash of the text), ``n_features``, ``weight``,
    ``score`` and ``rank``, null where a document is not drawn.  Null and empty
    texts weigh 0 and are not eligible; an empty target is as good as any other.
    Repeated rows are scored and ranked one by one, rows without an id before others.
    """
    version = F.xxhash64("doc.text").alias("version")
    rows = weigh_texts(docs.select("doc_id", "text"), target).select(
        "doc.doc_id", version, (F.col("found.n_words") >= min_words).alias("eligible"), "found.n_features", "found.weight",
        (F.col("found.weight") + noise(F.col("doc.doc_id"), seed)).alias("score"))
    rows = written(rows, "importance")
    drawn = percent * rows.where("eligible").count() // 100
    # Row numbers rise through the sorted partitions; each needs only the sizes of those before it.
    in_order = rows.orderBy(F.desc("eligible"), F.desc("score"), "doc_id", "version")
    in_order = written(in_order.withColumn("place", F.monotonically_increasing_id()), "importance-order")
    part = F.shiftright("place", 33)
    sizes = in_order.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return in_order.withColumn("part", part).join(F.broadcast(sizes.select("part", before.alias("before"))), "part").select(
        "doc_id", "version", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
              seed: int = SEED) -> DataFrame:
    """The drawn rows of ``docs`` with their own columns; rows equal in id and text are drawn together."""
    drawn = draw(docs, target, percent, min_words, seed).where("rank is not null").select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("version"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return rows.join(drawn, same, "left_semi").select("doc.*")


def importance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark and, for those drawn towards it, their rank."""
    docs = scan(spark, folder, "documents").select("doc_id", "text")
    return draw(docs, spark.read.parquet(table_path(folder, "benchmark"))).drop("version")
