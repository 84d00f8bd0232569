"""Find benchmark passages in documents with a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words.  A document that
holds a window holds all of its words, so it is enough to look where the
window's rarest word stands (the prefix of a containment join at threshold 1
is one token).  Rarity is the number of documents with the word, counted over
the whole corpus.  The word's place in the window then fixes where the window
must begin, and it has to fit between the document's ends.  What is left is
compared word by word, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.common import lower_ascii, scan, ship_package, table_path, written

#: Digits, lower-case letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same rule for UTF-8: other bytes become spaces, and A-Z lower case.
_TO_WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
WINDOW_WORDS = 10
#: Windows that one pass over the documents looks for; this bounds what is broadcast.
BLOCK_WINDOWS = 100_000

_FOUND = "n_words long, hit array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; a missing text has none."""
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split() if text else []


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row for each window of each item: ``item_id`` (as text) and ``words``.

    An item shorter than a window is one window; an item without words has none.
    """
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"({WORD})"), 1)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window_words - 1), F.lit(1)))
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("w"))
        .where(F.size("w") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window_words))).alias("words"))
        .distinct()
    )


def _document_frequency(docs: DataFrame, vocabulary: Broadcast) -> dict[bytes, int]:
    """In how many documents each word of the vocabulary stands."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, seen = vocabulary.value, Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(wanted.intersection(words_of(text)))
        if seen:
            yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    counts = docs.select("text").mapInPandas(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def prefix_index(windows: list[tuple[str | None, list[bytes]]], frequency: dict[bytes, int]) -> dict:
    """``{rarest word: {(its place, window length): {window: item ids}}}``."""
    index: dict = {}
    for item, words in windows:
        place = min(range(len(words)), key=lambda i: (frequency.get(words[i], 0), words[i], i))
        spots = index.setdefault(words[place], {}).setdefault((place, len(words)), {})
        spots.setdefault(tuple(words), set()).update([] if item is None else [item])
    return index


def find_windows(words: list[bytes], index: dict) -> tuple[list[int], set[str]]:
    """The word positions that windows of the index cover, and the items they belong to."""
    if index.keys().isdisjoint(words):
        return [], set()
    hit: set[int] = set()
    items: set[str] = set()
    for at, word in enumerate(words):
        for (place, length), spots in index.get(word, {}).items():
            start = at - place
            if 0 <= start <= len(words) - length:
                found = spots.get(tuple(words[start:start + length]))
                if found is not None:
                    hit.update(range(start, start + length))
                    items |= found
    return sorted(hit), items


def _look_up(index: Broadcast):
    def look(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            hit, items = find_windows(words, index.value)
            rows.append((len(words), hit, sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "hit", "items"])

    return F.pandas_udf(look, _FOUND).asNondeterministic()  # keeps the optimizer from running it twice


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with what it shares with the benchmark as ``found``.

    ``found`` holds ``n_words``, the ``hit`` word positions and the ``items``.
    ``docs`` needs a column ``text``; other columns may have any name.
    Benchmarks with more than ``block_windows`` windows are searched in blocks,
    one pass over the documents each.  A null or empty text has no words.  An
    item without an id counts as a hit but is not listed.  Repeated rows get
    equal results, and an empty benchmark leaves every document clean.
    """
    spark = docs.sparkSession
    ship_package(spark)
    windows = written(item_windows(benchmark, window_words), "benchmark-windows")
    blocks = max(1, math.ceil(windows.count() / block_windows))
    windows = windows.withColumn("block", F.pmod(F.xxhash64("words"), F.lit(blocks)))
    marked = docs.select(F.struct("*").alias("doc"))
    for block in range(blocks):
        rows = [(r["item_id"], [w.encode() for w in r["words"]]) for r in windows.where(F.col("block") == block).collect()]
        vocabulary = spark.sparkContext.broadcast(frozenset(w for _, words in rows for w in words))
        index = prefix_index(rows, _document_frequency(docs, vocabulary) if rows else {})
        found = _look_up(spark.sparkContext.broadcast(index))("doc.text")
        if block == 0:
            marked = marked.select("doc", found.alias("found"))
        else:
            marked = written(marked, "contamination").select("doc", "found", found.alias("more")).select("doc", F.struct(
                F.col("found.n_words").alias("n_words"),
                F.array_union("found.hit", "more.hit").alias("hit"),
                F.array_union("found.items", "more.items").alias("items"),
            ).alias("found"))
    return marked


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words inside benchmark windows and a digest of the items they come from."""
    docs = scan(spark, folder, "documents").select("doc_id", "text")
    return mark_contamination(docs, spark.read.parquet(table_path(folder, "benchmark"))).select(
        "doc.doc_id",
        "found.n_words",
        F.size("found.hit").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("found.items")), 256).alias("items_sha256"),
        (F.size("found.hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of ``docs`` that hold no benchmark window, with their own columns."""
    return mark_contamination(docs, benchmark).where(F.size("found.hit") == 0).select("doc.*")
