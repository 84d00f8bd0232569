"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph hashes to a wide vector, and a document is the sum of its
paragraphs' vectors modulo powers of two.  The order of paragraphs therefore
does not matter, and a paragraph is inserted or deleted by adding or
subtracting its vector.  Sixteen 64-bit lanes come from a cryptographic hash of
the paragraph and settle equality.  The other 128 lanes of 32 bits count the
paragraph's word beginnings with random signs, so the distance between two sums
also tells how much text two documents share.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.common import scan, ship_package

_EXACT, _LIKE = 16, 128  # a lane of 32 bits counts more words than a text column can hold
#: Bytes from the start of a word that count as one feature; they reach into the following words.
_REACH = 16
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


class Fingerprint:
    """The sum of paragraph vectors."""

    __slots__ = ("exact", "like")

    def __init__(self, exact: np.ndarray, like: np.ndarray):
        self.exact, self.like = exact, like

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.like + other.like)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.like - other.like)

    def text(self) -> str:
        return base64.b64encode(self.exact.tobytes() + self.like.tobytes()).decode()

    def likeness(self, other: Fingerprint) -> float:
        """0 for texts with nothing in common to 1 for equal sums."""
        if np.array_equal(self.exact, other.exact):
            return 1.0
        a, b = self.like.view(np.int32).astype(float), other.like.view(np.int32).astype(float)
        whole = a @ a + b @ b
        return min(1.0, max(0.0, 2 * (a @ b) / whole)) if whole else 0.0


def _word_beginnings(text: bytes) -> np.ndarray:
    """A hash of the bytes from each word's start, none beyond its paragraph."""
    data = np.frombuffer(text + bytes(_REACH), np.uint8)
    inside = data[:len(text)]
    space = inside <= 32
    start = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(start):
        return np.empty(0, np.uint64)
    breaks = np.append(np.flatnonzero(inside == 10), len(text))
    room = np.minimum(breaks[np.searchsorted(breaks, start)] - start, _REACH)
    words = np.lib.stride_tricks.sliding_window_view(data, _REACH)[start].view("<u8")
    low = words[:, 0] & _MASKS[np.minimum(room, 8)]
    high = words[:, 1] & _MASKS[np.maximum(room - 8, 0)]
    mixed = (low ^ low >> np.uint64(29)) * _ODD[0] + (high ^ high >> np.uint64(31)) * _ODD[1]
    return (mixed ^ mixed >> np.uint64(32)) * _ODD[2]


def fingerprint(text: str | None) -> Fingerprint:
    """The fingerprint of a text; a missing text counts as an empty one."""
    coded = (text or "").encode("utf-8", "surrogatepass")
    digests = b"".join(hashlib.shake_128(p).digest(8 * _EXACT) for p in coded.split(b"\n"))
    exact = np.frombuffer(digests, "<u8").reshape(-1, _EXACT).sum(axis=0, dtype=np.uint64)
    hashes = _word_beginnings(coded)
    sign = 1.0 - 2.0 * (hashes & np.uint64(1))
    like = np.bincount((hashes >> np.uint64(57)).astype(np.int64), weights=sign, minlength=_LIKE)
    return Fingerprint(exact, like.astype(np.int64).astype(np.uint32))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of ``following`` as there is."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with the next; borrowed rows come last and are only looked at."""
    held = None
    for batch in batches:
        rows = []
        for doc_id, text, borrowed in zip(batch["doc_id"], batch["text"], batch["borrowed"]):
            text = text or ""
            if held and held[3]:
                break
            now = (None if pd.isna(doc_id) else int(doc_id), text, fingerprint(text), borrowed)
            if held:
                changed = edited(held[1], text)
                other = fingerprint(changed)
                rows.append((held[0], len(held[1]), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                             held[2].text(), other.text(), held[2].likeness(other), held[2].likeness(now[2])))
            held = now
        found = pd.DataFrame(rows, columns=[c.split()[0] for c in _COMPARED.split(", ")])
        yield found.astype({"doc_id": "Int64"})


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs``, an edited form of it, and their likeness.

    The edited form ends in the beginning of the next document by ``doc_id``;
    after the last comes the first.  Ids are cut into ranges of about equal
    size, one task each; an id that fills several ranges by itself, as a missing
    one may, is cut further by a hash of the text.  The first document of a range
    is also sent to the range before it, so the texts move once.  Rows without an
    id come first, rows that repeat an id follow one another by that hash, and a
    lone row is its own successor.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version")).withColumn(
        "place", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("double"))
    quantiles = Counter(rows.select("place").approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.1 / ranges))
    full = {place: n for place, n in quantiles.items() if n > 1}
    cuts = sorted(quantiles.keys() | {math.nextafter(place, math.inf) for place in full}) or [0.0]
    parts = [1] + [full.get(place, 1) for place in cuts]
    into = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="place", outputCol="bucket")
    parts_of, before = (F.get(F.array(*map(F.lit, x)), F.col("bucket").cast("int")) for x in (parts, [0, *accumulate(parts)][:-1]))
    share = F.shiftrightunsigned("version", 33) / F.lit(float(1 << 31))
    # Hashes are compared as unsigned numbers, the way they are cut.
    rows = into.transform(rows).withColumn("range", (before + F.floor(share * parts_of)).cast("int")).withColumn(
        "version", F.col("version").bitwiseXOR(F.lit(-(1 << 63))))
    # One row for each range, so this is as small as the list of tasks.
    heads = sorted((r["range"], *r["head"]) for r in rows.groupBy("range").agg(F.min(F.struct("place", "version")).alias("head")).collect())
    lent = [(*head, before) for (_, *head), (before, *_) in zip(heads, heads[-1:] + heads[:-1])]
    lent = F.broadcast(spark.createDataFrame(lent, "place double, version long, lender int"))
    copies = F.array(F.struct("range", F.lit(False).alias("borrowed")),
                     F.struct(F.col("lender").alias("range"), F.lit(True).alias("borrowed")))
    sent = rows.join(lent, ["place", "version"], "left").select("doc_id", "version", "text", F.explode(copies).alias("to"))
    sent = sent.select("doc_id", "version", "text", "to.range", "to.borrowed").where("range is not null")
    in_order = sent.repartitionById(sum(parts), F.col("range")).sortWithinPartitions("borrowed", "doc_id", "version")
    return in_order.select("doc_id", "text", "borrowed").mapInPandas(_compare, _COMPARED)


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document."""
    return compare_with_next(scan(spark, folder, "documents").select("doc_id", "text"))
