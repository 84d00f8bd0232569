"""Benchmark passages against a brute-force search of the texts, and odd rows."""

import hashlib
import random
import re

from sprintlens.llm.decontaminate import contamination_report, drop_contaminated, mark_contamination, words_of

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORDS.findall(lower)


def brute(text: str | None, items: list[tuple], size: int) -> tuple[int, list[int], list[str]]:
    words, hit, found = plain_words(text), set(), set()
    for item, content in items:
        of_item = plain_words(content)
        for at in range(max(1, len(of_item) - size + 1) if of_item else 0):
            window = of_item[at:at + size]
            for start in range(len(words) - len(window) + 1):
                if words[start:start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    found.add(str(item))
    return len(words), sorted(hit), sorted(found)


def test_words_follow_the_rule():
    for text in [None, "", "É ÀB-c9_d\x7fe f\x80g", "日本 語A\nB", "İI"]:
        assert [w.decode() for w in words_of(text)] == plain_words(text)


def test_same_as_brute_force_in_one_or_many_blocks(spark):
    rng = random.Random(3)
    pool = ["a", "B", "c!", "é", "7", "x-y", ".."]
    text = lambda n: " ".join(rng.choices(pool, k=n))
    items = [(i, text(rng.randint(0, 9))) for i in range(12)] + [(12, None), (3, "q r s t u")]
    docs = [(i, text(rng.randint(0, 40))) for i in range(120)] + [(500, None), (501, ""), (502, "q R s, t! u"), (502, "q R s, t! u")]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((i, *brute(t, items, 5)) for i, t in docs)
    for block in (1000, 9):
        found = mark_contamination(docs_df, items_df, window_words=5, block_windows=block).collect()
        assert sorted((r["doc"]["doc_id"], r["found"]["n_words"], sorted(r["found"]["hit"]), sorted(r["found"]["items"])) for r in found) == want


def test_drops_only_contaminated_rows_and_keeps_clashing_columns(spark):
    rows = [(1, "one two three", "a"), (2, "three two one", "b"), (None, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    items = spark.createDataFrame([(None, "One, two THREE")], "item_id long, text string")
    assert sorted(drop_contaminated(docs, items).collect(), key=str) == sorted(docs.where("found <> 'a'").collect(), key=str)
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_report_on_tables(spark, sf0001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    for r in contamination_report(spark, sf0001).collect():
        n, hit, found = brute(docs[r["doc_id"]], items, 10)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(r)[1:] == (n, len(hit), len(found), digest, bool(hit))
