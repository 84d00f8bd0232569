"""Interval expansion, daily load, grids and interval joins against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sprintlens.operators.intervals import (
    calendar_grid, date_bounds, interval_load, overlapping_pairs, point_in_interval, spread_daily,
)

D = dt.date
# The four intervals of the original expansion demo, with their amounts.
FX1 = [("A", D(2018, 1, 1), D(2018, 1, 4), 12.0), ("B", D(2018, 1, 7), D(2018, 1, 8), 14.0),
       ("C", D(2017, 12, 30), D(2018, 1, 5), 21.0), ("D", D(2018, 1, 3), D(2018, 1, 5), 12.0)]


@pytest.fixture()
def fx1(spark):
    return spark.createDataFrame(FX1, "item string, s date, e date, ct double")


def test_spread_daily_fx1(fx1):
    rows = spread_daily(fx1, "s", "e", "ct", "rate").collect()
    assert len(rows) == 16
    assert sum(r["rate"] for r in rows) == pytest.approx(59.0)
    rates = {r["item"]: r["rate"] for r in rows}
    assert rates == {"A": 3.0, "B": 7.0, "C": 3.0, "D": 4.0}


def test_dense_grid_fx1(fx1, spark):
    rated = fx1.withColumn("rate", F.col("ct") / (F.datediff("e", "s") + 1))
    load = interval_load(rated, ["item"], "s", "e", "rate")
    grid = calendar_grid(fx1.select("item").distinct(), date_bounds(fx1, "s", "e"))
    dense = grid.join(load, ["item", "date"], "left").fillna(0.0, ["hours"]).collect()
    assert len(dense) == 40
    assert sum(1 for r in dense if r["hours"] == 0) == 24
    assert sum(r["hours"] for r in dense) == pytest.approx(59.0)


def _random_intervals(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        s = D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 120))
        e = s + dt.timedelta(days=rnd.randint(-3, 70))
        key = rnd.choice(["k1", "k1", "k1", "k2", None])
        out.append((i, key, s if rnd.random() > 0.05 else None, e, float(rnd.randint(0, 9))))
    out += [out[3], out[3]]  # repeated rows count twice
    return out


def test_interval_load_matches_brute_force(spark):
    data = _random_intervals(200, 1)
    df = spark.createDataFrame(data, "id long, k string, s date, e date, r double")
    got = {(r["k"], r["date"]): (r["hours"], r["n"]) for r in interval_load(df, ["k"], "s", "e", "r", count="n").collect()}
    want = {}
    for _, k, s, e, r in data:
        if s is None or e is None or e < s:
            continue
        d = s
        while d <= e:
            h, n = want.get((k, d), (0.0, 0))
            want[(k, d)] = (h + r, n + 1)
            d += dt.timedelta(days=1)
    assert set(got) == set(want)
    for key, (h, n) in want.items():
        assert got[key][0] == pytest.approx(h) and got[key][1] == n


def test_overlapping_pairs_match_brute_force(spark):
    data = [(i, k, s, e) for i, k, s, e, _ in _random_intervals(120, 2) if s is not None and k is not None]
    data = list({d[0]: d for d in data}.values())
    df = spark.createDataFrame(data, "id long, k string, s date, e date")
    got = {(r["id_a"], r["id_b"]): r["overlap_days"] for r in overlapping_pairs(df, "id", ["k"], "s", "e", 16).collect()}
    want = {}
    for a in data:
        for b in data:
            if a[0] < b[0] and a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3]:
                want[(a[0], b[0])] = (min(a[3], b[3]) - max(a[2], b[2])).days + 1
    assert got == want


def test_point_in_interval_matches_brute_force(spark):
    ivs = [(i, k, s, e, r) for i, k, s, e, r in _random_intervals(150, 3) if k is not None]
    intervals = spark.createDataFrame(ivs, "id long, k string, s date, e date, r double")
    pts = [(j, k, D(2020, 1, 1) + dt.timedelta(days=j * 3)) for j, k in enumerate(["k1", "k2"] * 40)]
    points = spark.createDataFrame(pts, "pid long, k string, d date")
    out = point_in_interval(points, intervals, ["pid"], ["k"], "d", "s", "e",
                            {"n": F.count(F.lit(1)), "h": F.sum("r")}, bucket_days=7).collect()
    got = {r["pid"]: (r["n"] or 0, r["h"] or 0.0) for r in out}
    assert len(got) == len(pts)
    for pid, k, d in pts:
        hits = [r for _, kk, s, e, r in ivs if kk == k and s is not None and e is not None and s <= d <= e]
        assert got[pid][0] == len(hits)
        assert got[pid][1] == pytest.approx(sum(hits))
