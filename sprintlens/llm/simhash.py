"""Near-duplicate documents by SimHash, found with ball hashing that meets in the middle.

Two fingerprints that differ in at most ``2 * r`` bits have a common neighbour
within ``r`` bits of both.  So each distinct fingerprint is sent out as every
variant within half the allowed distance, and fingerprints that arrive at the
same variant are linked.  A variant has no more than 65 such neighbours for
``r = 1``, so no group can grow with the data, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.llm.common import scan, ship_package, written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shingles whose bits are counted at once; this bounds memory for very long texts.
_STEP = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint: a bit is 1 if more than half of the shingle hashes have it.

    A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    # Bytes are split at ASCII white space only, and only A-Z change their case.
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    last = min(shingle_words, len(words)) - 1
    digest, n = xxhash.xxh64_intdigest, len(words) - last
    spans = zip(starts[:n].tolist(), (ends[last:] - 1).tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _STEP):
        part = hashes[at:at + _STEP].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a signed long."""

    def hashes(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in batch], np.uint64).view(np.int64))

    hashes.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(hashes, "long").asNondeterministic()(text)


def _masks(radius: int) -> list[int]:
    """Every 64-bit mask with up to ``radius`` ones, as signed longs."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row for each distinct ``fp``.  The fingerprints at one
    variant are chained in order.  Where ``max_bits`` is even, any two of them
    are within it; where it is odd, one side needs one bit more, so each pair of
    the (bounded) group is compared instead.
    """
    radius = (max_bits + 1) // 2
    variants = prints.select("fp", F.explode(F.array(*map(F.lit, _masks(radius)))).alias("mask")).select(
        F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"), "fp")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    if max_bits % 2 == 0:
        before = F.lag("fp").over(Window.partitionBy("variant").orderBy("fp"))
        pairs = variants.select(before.alias("a"), F.col("fp").alias("b"))
    else:
        groups = variants.groupBy("variant").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
        pairs = groups.select(F.explode("fps").alias("a"), "fps").select("a", F.explode("fps").alias("b"))
        pairs = pairs.where("a < b")
    return pairs.where(F.col("a").isNotNull() & close).distinct()


def components(links: DataFrame) -> DataFrame:
    """The connected component of every end of ``links`` (``a``, ``b``): ``fp`` and ``root``.

    Each node takes the smallest label among its neighbours and then that
    label's own label, until nothing changes.  Labels are summed up per node
    before they move, so a node with very many links costs one row per task.
    """
    links = written(links, "links")
    both = links.union(links.select(F.col("b"), F.col("a")))
    labels = written(both.groupBy(F.col("a").alias("fp")).agg(F.least(F.min("b"), F.col("fp")).alias("root")), "labels")
    changed = labels.limit(1).count()
    while changed:
        of_neighbour = labels.select(F.col("fp").alias("b"), F.col("root").alias("near"))
        near = both.join(of_neighbour, "b").groupBy(F.col("a").alias("fp")).agg(F.min("near").alias("near"))
        smaller = labels.join(near, "fp").select("fp", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = labels.select(F.col("fp").alias("root"), F.col("root").alias("next"))
        now = written(smaller.join(jump, "root").select("fp", "old", F.least("root", "next").alias("root")), "labels")
        changed = now.where("old <> root").limit(1).count()
        labels = now.select("fp", "root")
    return labels


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, a hash of the text as ``version``, ``fp``, ``component_id`` and the group's ``root``."""
    ship_package(docs.sparkSession)
    prints = written(docs.select("doc_id", F.xxhash64("text").alias("version"), fingerprint(F.col("text"), shingle_words).alias("fp")),
                     "fingerprints")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(classes.select("fp"), max_bits))
    rooted = classes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.select("fp", "root").join(firsts, "root").select("fp", "component_id", "root")
    return prints.join(groups, "fp").select("doc_id", "version", "fp", "component_id", "root")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fp`` and ``component_id``, the smallest id of its group.

    ``docs`` needs ``doc_id`` and ``text``.  Texts without words share
    fingerprint 0 and are linked like any other.  A group whose rows all lack an
    id has a null ``component_id``.  Repeated rows are kept and fall into one group.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fp", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest document id that near copies connect it to."""
    docs = scan(spark, folder, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents of ``docs`` with the smallest id of their group, with their own columns.

    Only ids and hashes move to find the groups; the texts are joined once.  Rows
    are told apart by id and text, so a text that resembles nothing stays, whatever
    id it shares.  Rows equal in both count as one document.  A group without any
    id keeps one of its rows.
    """
    groups = written(_grouped(docs, shingle_words, max_bits), "groups")
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("version"))
    named = rows.where("doc.doc_id is not null").join(
        later, (F.col("doc.doc_id") == F.col("_id")) & (F.col("version") == F.col("_version")), "left_anti")
    nameless = groups.where("component_id is null").groupBy("root").agg(F.min("version").alias("version"))
    first = rows.where("doc.doc_id is null").join(nameless.select("version"), "version", "left_semi").groupBy("version").agg(
        F.first("doc").alias("doc"))
    return named.select("doc.*").unionByName(first.select("doc.*"))
