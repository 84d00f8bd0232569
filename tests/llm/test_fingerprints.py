"""Fingerprints: their algebra, likeness, and the comparison with the next document."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sprintlens.llm.fingerprints import compare_with_next, edited, fingerprint


def test_paragraphs_add_up_in_any_order():
    rng = random.Random(1)
    paragraphs = [" ".join(rng.choices(["one", "two", "éé", "日本"], k=rng.randint(0, 9))) for _ in range(12)]
    whole = fingerprint("\n".join(paragraphs))
    shuffled = rng.sample(paragraphs, len(paragraphs))
    assert fingerprint("\n".join(shuffled)).text() == whole.text()
    summed = fingerprint(paragraphs[0])
    for p in paragraphs[1:]:
        summed += fingerprint(p)
    assert summed.text() == whole.text()
    assert (whole - fingerprint(paragraphs[3])).text() == fingerprint("\n".join(paragraphs[:3] + paragraphs[4:])).text()
    assert fingerprint("\n".join([*paragraphs, paragraphs[0]])).text() != whole.text()


def test_likeness_follows_the_shared_text():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    text = lambda a, b: "\n".join(" ".join(words[i:i + 20]) for i in range(a, b, 20))
    base = fingerprint(text(0, 1000))
    assert base.likeness(base) == 1.0 and fingerprint(None).likeness(fingerprint("")) == 1.0
    assert 0.35 < base.likeness(fingerprint(text(500, 1500))) < 0.65
    assert base.likeness(fingerprint(text(2000, 3000))) < 0.3


def test_each_row_meets_the_next_one(spark):
    rng = random.Random(4)
    rows = [(i * 3, "".join(rng.choices("ab é\n🙂", k=rng.randint(0, 30))), True) for i in range(200)]
    rows += [(1, None, False), (7, "", False), (None, "no id", False), (9000, "x" * 3000, True)]
    found = compare_with_next(spark.createDataFrame(rows, "doc_id long, text string, borrowed boolean")).collect()
    in_order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    assert len(found) == len(rows)
    got = {r["doc_id"]: r for r in found}
    for (doc_id, text, _), (_, following, _) in zip(in_order, in_order[1:] + in_order[:1]):
        changed = edited(text or "", following or "")
        r = got[doc_id]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text or ""), hashlib.sha256(changed.encode()).hexdigest())
        assert (r["fingerprint"], r["edited_fingerprint"]) == (fingerprint(text).text(), fingerprint(changed).text())


def test_few_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in compare_with_next(docs).collect()) == [1, 1, 2]
    assert compare_with_next(docs.where("doc_id = 2")).first()["near_next"] == 1.0
    assert compare_with_next(docs.limit(0)).count() == 0


def test_very_repetitive_texts_stay_alike():
    for n in (2_000, 40_000, 300_000):
        text = "the same line\n" * n
        assert fingerprint(text).likeness(fingerprint(edited(text, "something else\n" * n))) == pytest.approx(0.8, abs=0.15)


def test_rows_without_an_id_are_dealt_to_several_tasks(spark):
    rows = [(None, f"text {i}") for i in range(2000)] + [(i, "x") for i in range(300)]
    found = compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in found.groupBy("task").count().collect()]
    assert sum(sizes) == 2300 and max(sizes) < 800
