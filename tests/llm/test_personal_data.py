"""Personal data: the strict patterns against Python's, the trees, and odd rows.  All data here is made up."""

import random
import re

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from sprintlens.llm.personal_data import KINDS, find_personal_data, find_spans, fit_trees

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((KINDS.index(kind), m.start(), m.end()))
    return found


def base_of(rows) -> dict:
    return {r["doc_id"]: [tuple(s) for s in r["base"]] for r in rows}


def test_base_spans_equal_the_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["a", "b.c", "@", "x@y.z", "_", "%", "-", ".", " ", "1", "25", "255.1.2.3", "256.1.1.1", "007.0.0.1", "+", "+1 (", ")",
             "4111 1111 1111 1111", "4111111111111112", "555-01", "é", "🙂", "\n", "\x01", "+49 30 1234567", "@b.c_d@e.f"]
    docs = [(i, "".join(rng.choices(parts, k=rng.randint(1, 25)))) for i in range(1500)]
    found = base_of(find_spans(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert found == {i: plain_spans(t) for i, t in docs}


def test_very_long_runs_do_not_fail(spark):
    docs = [(1, "a" * 200_000), (2, "1" * 100_000), (3, "1." * 50_000), (4, "a@b" + ".c" * 50_000), (5, "+1" + " 2" * 50_000)]
    found = base_of(find_spans(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    ends = {i: len(t) for i, t in docs}
    assert found[1] == found[2] == found[5] == [] and found[4] == [(0, 0, ends[4])]
    assert found[3] == [(1, at, at + 7) for at in range(0, ends[3] - 7, 8)]


def test_texts_with_very_many_matches(spark):
    text = " and ".join(f"+1 555 {i:07d}" if i % 2 else f"x{i}@y.org" for i in range(30_000))
    found = base_of(find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect())
    assert found == {1: plain_spans(text)}


def test_trees_add_phones_without_a_plus_sign(spark):
    rng = random.Random(1)
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    docs = [(i, f"call +1 {phone()} now") for i in range(300)]
    docs += [(1000 + i, f"order {rng.randint(10**9, 10**10 - 1)}x shipped") for i in range(300)]
    docs += [(5000, "call 1 (234) 555-1234 now"), (5001, "order 7312345678x shipped"), (5002, "call 4111111111111112 now")]
    found = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[5000]["added"]] == [(3, 5, 21)]
    assert found[5001]["added"] == found[5002]["added"] == [] and len(found[0]["base"]) == 1 and found[0]["added"] == []


def test_as_many_phones_without_a_plus_sign_as_with_one(spark):
    rng = random.Random(4)
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    docs = [(i, f"call +1 {phone()} now") for i in range(300)]
    docs += [(1000 + i, f"call 1 {phone()} now") for i in range(300)]
    docs += [(2000 + i, f"order {rng.randint(10**9, 10**10 - 1)} shipped") for i in range(300)]
    found = find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    added = {r["doc_id"] for r in found if [s["kind"] for s in r["added"]] == [KINDS.index("phone")]}
    assert added == set(range(1000, 1300)) and all(not r["added"] for r in found if r["doc_id"] not in added)


def test_every_labelled_candidate_takes_part_in_fitting(spark):
    # Many phones, and a few addresses in documents whose hashes are the highest.
    phones = spark.range(40_000).selectExpr("id AS version", "3 AS kind", "double(id % 2) AS label", "double(id % 2) AS x")
    addresses = spark.range(100).selectExpr("(1L << 40) - 1 - id", "1", "double(id % 2)", "double(id % 2)")
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(phones.union(addresses))
    trees, thresholds = fit_trees(rows)
    assert set(thresholds) == {KINDS.index("ip"), KINDS.index("phone")}


def test_odd_rows(spark):
    rows = [(None, "x@y.org"), (1, None), (2, ""), (3, "x@y.org"), (3, "x@y.org")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r[0] or 0, r[1]) for r in found.select("doc_id", F.size("base")).collect()) == [(0, 1), (1, 0), (2, 0), (3, 1), (3, 1)]
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
