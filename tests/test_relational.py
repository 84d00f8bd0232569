"""Group totals, ordered concatenation, tag splitting and the full outer join."""

import pytest
from pyspark.sql import functions as F

from sprintlens.operators.relational import (
    drop_all_null, drop_any_null, filter_nonzero, filter_positive, group_share, group_total,
    join_full_outer, ordered_concat, split_columns, split_explode,
)


def test_group_concat_and_total(spark):
    # Digits stored as text: concatenated in row order, summed once cast.
    rows = [("A", "1", 1), ("A", "3", 2), ("A", "6", 3), ("B", "2", 1), ("B", "2", 2),
            ("C", "1", 1), ("C", "1", 2), ("C", "1", 3), ("C", "1", 4), ("D", "8", 1)]
    df = spark.createDataFrame(rows, "item string, num string, pos int")
    concat = {r[0]: r[1] for r in ordered_concat(df, ["item"], "num", "pos", "", "s").collect()}
    assert concat == {"A": "136", "B": "22", "C": "1111", "D": "8"}
    totals = group_total(df.withColumn("n", F.col("num").cast("int")), ["item"], "n", "t")
    assert {r["item"]: r["t"] for r in totals.collect()} == {"A": 10, "B": 4, "C": 4, "D": 8}


def test_group_total_null_key_gets_null(spark):
    df = spark.createDataFrame([("a", 1.0), (None, 2.0), (None, 3.0)], "k string, v double")
    got = sorted((r["k"] or "", r["t"]) for r in group_total(df, ["k"], "v", "t").collect())
    assert got == [("", None), ("", None), ("a", 1.0)]


def test_group_share(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 0.0)], "k string, v double")
    got = sorted((r["k"], r["v"], r["s"]) for r in group_share(df, ["k"], "v", "s").collect())
    assert got == [("a", 1.0, 0.25), ("a", 3.0, 0.75), ("b", 0.0, None)]


def test_tag_split_pieces_and_columns(spark):
    df = spark.createDataFrame(
        [("A", "hello; there"), ("B", "some"), ("C", "hello; there; some"), ("D", "x; "), ("E", "ux;api"), ("F", None)],
        "item string, tags string",
    )
    pieces = split_explode(df, "tags", "; ", "position", "tag").collect()
    got = sorted((r["item"], r["position"], r["tag"]) for r in pieces)
    assert got == [("A", 1, "hello"), ("A", 2, "there"), ("B", 1, "some"), ("C", 1, "hello"),
                   ("C", 2, "there"), ("C", 3, "some"), ("D", 1, "x"), ("D", 2, ""), ("E", 1, "ux;api")]
    cols = {r["item"]: (r["t1"], r["t2"], r["t3"]) for r in split_columns(df, "tags", "; ", 3, "t").collect()}
    assert cols["C"] == ("hello", "there", "some") and cols["B"] == ("some", None, None)
    assert cols["F"] == (None, None, None)


def test_full_outer_join_with_repeated_keys(spark):
    left = spark.createDataFrame([("A", 9), ("A", 12), ("B", 14), ("C", 21), ("D", 12)], "Item string, CT long")
    right = spark.createDataFrame([("F", 11), ("A", 12), ("D", 16), ("E", 21), ("A", 91)], "Item string, CT long")
    out = join_full_outer(left, right, "Item")
    assert out.columns == ["Item", "CT_x", "CT_y"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted([("A", 9, 12), ("A", 9, 91), ("A", 12, 12), ("A", 12, 91), ("B", 14, None),
                          ("C", 21, None), ("D", 12, 16), ("E", None, 21), ("F", None, 11)])


def test_null_keys_match_when_null_safe(spark):
    left = spark.createDataFrame([(None, 1)], "k string, a long")
    right = spark.createDataFrame([(None, 2)], "k string, b long")
    assert join_full_outer(left, right, "k").count() == 1
    assert join_full_outer(left, right, "k", null_safe=False).count() == 2


def test_row_filters(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), "x"), (0.0, "y"), (-1.0, None), (None, None)],
                               "v double, s string")
    assert filter_positive(df, "v").count() == 1
    assert filter_nonzero(df, "v").count() == 4
    assert drop_any_null(df, ["v", "s"]).count() == 1
    assert drop_all_null(df, ["v", "s"]).count() == 4
