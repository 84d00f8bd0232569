"""Text normalisation, tokenising, rule tokens, TF-IDF and vocabulary."""

import math
import re

import pytest
from pyspark.sql import functions as F

from sprintlens.functions.text import compose_text, normalize_text, rule_tokens, tokenize_whitespace
from sprintlens.operators.text import (
    fit_vocabulary, remove_stopwords, smoothed_idf, stem_tokens, term_statistics, tfidf_array,
    unigrams_and_bigrams, with_counts,
)
from sprintlens.plans.followup import labelled, prepared

CASES = [
    ("R&D costs £5...OK?", ["r", "and", "d", "costs", "$", "5", "ok"]),
    ("Café read/write", ["caf", "readwrite"]),
    ("It’s Bob's e-mail_id", ["its", "bob's", "email_id"]),
    ("3.14, $9", ["314", "$9"]),
    ("fast/n altsolutions: ", ["fastn", "altsolutions"]),
    ("!!!", []),
    ("tab\there\x1cand\x0bvt  two", ["tab", "here", "and", "vt", "two"]),
    ("中文 emoji \U0001F600 ok", ["emoji", "ok"]),
]


def test_normalise_and_tokenise(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "text string")
    got = [r[0] for r in df.select(tokenize_whitespace(normalize_text("text"))).collect()]
    assert got == [want for _, want in CASES]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["a", "the", "b", "a", "the"],)], "t array<string>")
    assert df.select(remove_stopwords(F.col("t"), ["the"])).first()[0] == ["a", "b", "a"]


def test_stemming_job(spark):
    df = spark.createDataFrame([(["running", "features", "bob's"],), ([],), (None,)], "t array<string>")
    got = [r[0] for r in df.select(stem_tokens(df, F.col("t"))).collect()]
    assert got == [["run", "featur", "bob"], [], None]


def test_rule_tokens(spark):
    df = spark.createDataFrame([("$9 can't bob's 'hi' ok$",)], "t string")
    assert df.select(rule_tokens("t")).first()[0] == ["$", "9", "ca", "n't", "bob", "'s", "'", "hi", "'", "ok", "$"]


def test_compose_text(spark):
    df = spark.createDataFrame([("a", None, "")], "x string, y string, z string")
    got = df.select(compose_text([("one", "x"), ("two", "y"), ("three", "z")], "\n")).first()[0]
    assert got == "one: a\ntwo: \nthree: "


def test_tfidf_matches_worked_example(spark):
    docs = spark.createDataFrame([(1, ["apple", "apple", "berry"]), (2, ["berry", "cherry"]), (3, ["berry"])],
                                 "id long, tokens array<string>")
    terms = ["apple", "berry", "cherry"]
    idf = smoothed_idf(3, [1, 3, 1])
    out = with_counts(docs, "tokens", terms, "c").select("id", tfidf_array(F.col("c"), idf).alias("w"))
    got = {r["id"]: r["w"] for r in out.collect()}
    assert got[1][0] == pytest.approx(0.9591, abs=1e-4) and got[1][1] == pytest.approx(0.2832, abs=1e-4)
    assert got[2][1] == pytest.approx(0.5085, abs=1e-4) and got[2][2] == pytest.approx(0.8610, abs=1e-4)
    assert got[3] == pytest.approx([0.0, 1.0, 0.0])
    for w in got.values():
        assert math.isclose(sum(x * x for x in w), 1.0, rel_tol=1e-9)


def test_vocabulary_and_term_statistics(spark):
    docs = spark.createDataFrame([(["b", "a", "b"],), (["c", "b"],), (["a"],), (["a"],)], "tokens array<string>")
    stats = {r["term"]: (r["occurrences"], r["documents"]) for r in term_statistics(docs, "tokens").collect()}
    assert stats == {"a": (3, 3), "b": (3, 2), "c": (1, 1)}
    vocab = [(r["term"], r["term_index"], r["total_count"], r["documents"])
             for r in fit_vocabulary(docs, "tokens", 2).orderBy("term_index").collect()]
    assert vocab == [("a", 0, 3, 3), ("b", 1, 3, 2)]


def test_bigrams(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["x"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(unigrams_and_bigrams(F.col("t"))).collect()]
    assert got == [["a", "b", "c", "a b", "b c"], ["x"], []]


def test_normalizing_keeps_only_ascii_word_characters(spark):
    text = "".join(f"x{chr(c)}" for c in [*range(1, 0x250), 0x2028, 0x3000, 0x5317, 0x1F642] if chr(c) not in "&£")
    got = spark.createDataFrame([(text,)], "t string").select(F.lower("t"), normalize_text("t")).first()
    assert got[1] == re.sub("[^a-zA-Z0-9_\\t-\\r\\x1c-\\x20'$]", "", got[0])


def test_stemming_keeps_nulls_and_empty_lists_in_place(spark):
    rows = [(0, ["running", "dogs"]), (1, None), (2, []), (3, ["dogs", "dogs"])] * 50
    df = spark.createDataFrame(rows, "i int, t array<string>").coalesce(1)
    want = {0: ["run", "dog"], 1: None, 2: [], 3: ["dog", "dog"]}
    assert [r[1] for r in df.select("i", stem_tokens(df, F.col("t"))).collect()] == [want[i] for i, _ in rows]


def test_only_chosen_documents_are_stemmed(spark, sf0001):
    plan = prepared(spark, sf0001, labelled)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("ArrowEval") < plan.index("IN (0,1)")
    assert {r[0] for r in prepared(spark, sf0001, labelled).select("label").distinct().collect()} == {0, 1}
