"""Capacity allocation, daily spreading and the KPI report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sprintlens.plans import capacity

T = dt.datetime


def _sheet(spark, rows):
    schema = ("pk_id long, title string, sprint_id long, sprint_num double, num_weeks double, "
              "num_developers double, time_spent_value double, start_date timestamp_ntz, "
              "end_date timestamp_ntz, category_id long, category_name string, business_value double, tags string")
    return spark.createDataFrame(rows, schema)


def _tasks(spark):
    schema = ("pk_id long, title string, sprint_id long, sprint_num double, num_weeks double, "
              "num_developers double, time_spent_value double, start_date timestamp_ntz, "
              "end_date timestamp_ntz, category_id long, category_name string, complexity_value double")
    return spark.createDataFrame([], schema)


def test_two_week_sprint_two_developers(spark):
    # One sprint of two developers: 80 hours shared 1:3 between two items;
    # zero and missing effort drop out.
    rows = [
        (1, "a", 7, 1.0, 2.0, 2.0, 1.0, T(2020, 1, 1), T(2020, 1, 2), 1, "cat", 5.0, None),
        (2, "b", 7, 1.0, 2.0, 2.0, 3.0, T(2020, 1, 1), T(2020, 1, 3), 1, "cat", 1.0, None),
        (3, "c", 7, 1.0, 2.0, 2.0, 0.0, T(2020, 1, 1), T(2020, 1, 1), 1, "cat", 9.0, None),
        (4, "d", 7, 1.0, 2.0, 2.0, None, T(2020, 1, 1), T(2020, 1, 1), 1, "cat", 9.0, None),
    ]
    sheets = capacity.sheets(_sheet(spark, rows), _tasks(spark))
    alloc = capacity.allocate_capacity(capacity.kept_rows(sheets))
    hours = {r["pk_id"]: r["total_time_spent_hrs"] for r in alloc.collect()}
    assert hours == {1: 20.0, 2: 60.0}
    daily = capacity.daily_rows(alloc).collect()
    assert len(daily) == 5
    assert sorted({(r["pk_id"], r["daily_time_spent_hrs"]) for r in daily}) == [(1, 10.0), (2, 20.0)]
    kpi = {r["metric"]: (r["total_hours"], r["kpi"]) for r in capacity.kpi_report(capacity.daily_rows(alloc)).collect()}
    assert kpi["average"] == (pytest.approx(80.0), pytest.approx(2.0))
    assert kpi["density"][1] == pytest.approx(13 / 80)
    closed = {r["metric"]: r["kpi"] for r in capacity.kpi_closed_form(alloc).collect()}
    assert closed["average"] == pytest.approx(2.0) and closed["density"] == pytest.approx(13 / 80)


def test_weighted_mean_and_density(spark):
    # Values and hours per group as daily rows; the average weights values by
    # hours and the density divides the value sum by the hours.
    data = {"A": [(1, 3), (3, 2), (6, 8)], "B": [(2, 2), (2, 1)], "C": [(1, 9), (1, 6), (1, 2), (1, 4)],
            "D": [(8, 2), (9, 4)]}
    rows = [("feature", 0, 0, 0.0, 0.0, 0, g, float(v), 0.0, 0.0, float(h), dt.date(2020, 1, 1))
            for g, pairs in data.items() for v, h in pairs]
    daily = spark.createDataFrame(rows, capacity.DAILY_SCHEMA)
    got = {(r["category_name"], r["metric"]): r["kpi"] for r in capacity.kpi_report(daily).collect()}
    assert got[("A", "average")] == pytest.approx(4.3846, abs=1e-4)
    assert got[("D", "average")] == pytest.approx(8.6667, abs=1e-4)
    assert got[("A", "density")] == pytest.approx(0.7692, abs=1e-4)
    assert got[("C", "density")] == pytest.approx(0.1905, abs=1e-4)


def test_reversed_time_of_day_and_leap_day(spark):
    rows = [
        (1, "a", 1, 1.0, 1.0, 1.0, 1.0, T(2020, 2, 28, 15), T(2020, 3, 1, 9), 1, "x", 1.0, None),
        (2, "b", 1, 1.0, 1.0, 1.0, 1.0, T(2020, 3, 2), T(2020, 3, 1), 1, "x", 1.0, None),
        (3, "c", 1, 1.0, 1.0, 1.0, 2.0, None, T(2020, 3, 1), 1, "x", 1.0, None),
    ]
    alloc = capacity.allocate_capacity(capacity.kept_rows(capacity.sheets(_sheet(spark, rows), _tasks(spark))))
    assert sum(r["total_time_spent_hrs"] for r in alloc.collect()) == pytest.approx(40.0)
    daily = capacity.daily_rows(alloc).collect()
    assert sorted(r["date"] for r in daily) == [dt.date(2020, 2, 28), dt.date(2020, 2, 29)]


def test_capacity_job_writes_and_matches(spark, sf0001, tmp_path):
    paths = capacity.capacity_job(capacity.load_sheets(spark, sf0001), str(tmp_path / "out"))
    written = spark.read.parquet(paths["kpi"])
    direct = capacity.kpi_closed_form(capacity.allocate_capacity(capacity.kept_rows(capacity.load_sheets(spark, sf0001))))
    a = {(r["dataset"], r["metric"], r["category_name"]): r["kpi"] for r in written.collect()}
    b = {(r["dataset"], r["metric"], r["category_name"]): r["kpi"] for r in direct.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k], rel=1e-9)
    capacity.capacity_job(capacity.load_sheets(spark, sf0001), str(tmp_path / "out"))
    assert spark.read.parquet(paths["kpi"]).count() == len(a)
