"""Scalar expressions: sprint numbers, ISO dates, NaN hours and day counts."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sprintlens.functions.scalars import daily_rate, iso_date, nan_to_null, span_days, sprint_number

SPRINT_CASES = [
    ("12 sprint 1", 1.0),
    ("sprint 12 13.4", 12.0),
    ("R3 sprint 13.3 t", 13.3),
    ("xxxxx", 0.0),
    ("sprint7", 0.0),
    ("sprint 13.", 13.0),
    ("sprint 1.10", 1.1),
    ("Sprint 12 (carry-over)", 12.0),
    ("SPRINT 09", 9.0),
    ("Innovation week 3", 0.0),
    ("Rel2 sprint 13.3 wrap", 13.3),
    ("Sprint x", None),
    ("Sprint  12", None),
    ("Sprint x sprint 4", None),
    ("sprint .", None),
    (None, None),
]


def test_sprint_number(spark):
    df = spark.createDataFrame([(n,) for n, _ in SPRINT_CASES], "name string")
    got = {r["name"]: r["n"] for r in df.select("name", sprint_number("name").alias("n")).collect()}
    for name, want in SPRINT_CASES:
        assert got[name] == want, name


def test_iso_date_accepts_only_exact_valid_dates(spark):
    cases = ["2018-02-28", "2018-02-30", " 2018-01-01", "2018-01-01 ", "31/12/2018", "TBD", "n/a",
             "", "  ", "2018-1-01", "12018-01-01", "2020-02-29", "2019-02-29", None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", iso_date("s").alias("d")).collect()}
    assert got["2018-02-28"] == dt.date(2018, 2, 28)
    assert got["2020-02-29"] == dt.date(2020, 2, 29)
    assert all(got[c] is None for c in cases if c not in ("2018-02-28", "2020-02-29"))


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,), (-2.0,)], "x double")
    got = [r[0] for r in df.select(nan_to_null("x")).collect()]
    assert got == [None, 1.5, None, -2.0]


def test_days_count_whole_24_hour_periods(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 3, 9)),
         (dt.datetime(2020, 1, 1, 0), dt.datetime(2020, 1, 1, 0)),
         (dt.datetime(2020, 1, 1, 12), dt.datetime(2020, 1, 2, 12))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    got = [r[0] for r in df.select(span_days("s", "e", timestamps=True)).collect()]
    assert got == [2, 1, 2]


def test_daily_rate_guards_reversed_and_missing(spark):
    df = spark.createDataFrame(
        [(12.0, dt.date(2018, 1, 1), dt.date(2018, 1, 4)),
         (5.0, dt.date(2018, 1, 2), dt.date(2018, 1, 1)),
         (5.0, None, dt.date(2018, 1, 1))],
        "a double, s date, e date",
    )
    got = [r[0] for r in df.select(daily_rate("a", "s", "e")).collect()]
    assert got[0] == pytest.approx(3.0) and got[1] is None and got[2] is None
    assert not any(isinstance(g, float) and math.isnan(g) for g in got)
