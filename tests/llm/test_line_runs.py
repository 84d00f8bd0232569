"""Repeated line runs against a brute-force search, and odd rows."""

import random

import pytest

from sprintlens.llm.line_runs import drop_repeated_runs


def brute(docs: list[tuple[int, str]], min_words: int) -> dict[int, list[int]]:
    """Mark every line inside a run that also begins at an earlier place."""
    texts = {i: t.split("\n") for i, t in docs}
    places = sorted((i, p) for i, lines in texts.items() for p in range(len(lines)))
    gone: dict[int, set] = {i: set() for i in texts}
    for a, (i, p) in enumerate(places):
        for j, q in places[:a]:
            n = 0
            while p + n < len(texts[i]) and q + n < len(texts[j]) and texts[i][p + n] == texts[j][q + n]:
                n += 1
            if sum(len(x.split()) for x in texts[i][p:p + n]) >= min_words:
                gone[i].update(range(p, p + n))
    return {i: sorted(x) for i, x in gone.items()}


@pytest.mark.parametrize("seed, min_words", [(1, 1), (2, 6), (3, 12)])
def test_same_lines_as_brute_force(spark, seed, min_words):
    rng = random.Random(seed)
    pool = ["a", "b c", "d\te  f", "", "g h i j k", "l m"]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for i in range(14)]
    docs += [(20, docs[3][1]), (21, docs[3][1] + "\nnew line"), (22, "\n".join(["x y"] * 9)), (23, "only here")]
    found = drop_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"), min_words).collect()
    want = brute(docs, min_words)
    assert {r["doc"]["doc_id"]: sorted(r["removed"]) for r in found} == want
    for r in found:
        lines = r["doc"]["text"].split("\n")
        assert r["text"] == "\n".join(x for i, x in enumerate(lines) if i not in want[r["doc"]["doc_id"]])


def test_odd_rows_and_clashing_columns(spark):
    rows = [(None, "a b\nc d", 1), (1, "a b\nc d", 2), (1, "a b\nc d", 2), (2, None, 3), (3, "", 4), (4, "z\na b\nc d", 5)]
    found = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, pos int"), 4).collect()
    assert sorted(((r["doc"]["doc_id"] or 0, r["doc"]["pos"], r["text"]) for r in found), key=str) == sorted(
        [(0, 1, "a b\nc d"), (1, 2, ""), (1, 2, ""), (2, 3, None), (3, 4, ""), (4, 5, "z")], key=str)
    assert drop_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tabs_separate_words_and_empty_lines_are_none(spark):
    passage = "\n".join("\t".join(f"w{i}x{j}" for j in range(20)) for i in range(10))
    docs = [(1, "own start\n" + passage), (2, passage + "\nown end"), (3, "a" + "\n" * 60 + "b"), (4, "c" + "\n" * 60 + "d")]
    found = drop_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc"]["doc_id"]: r["text"] for r in found} == dict(docs) | {2: "own end"}
