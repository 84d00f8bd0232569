"""Approximate queries within their bounds, the split, SMOTE and the classifiers."""

import math

import pytest
from pyspark.sql import functions as F

from sprintlens.operators.intervals import explode_days
from sprintlens.plans import followup, work_items
from sprintlens.sources.tables import load


def test_distinct_items_within_two_percent(spark, sf001):
    approx = {(r[0], r[1]): (r[2], r[3]) for r in work_items.distinct_items_approx(spark, sf001).collect()}
    rows = load(spark, sf001, "work_items")
    exact = rows.groupBy("engagement_id", F.trunc(F.to_date("exported_at"), "month")).agg(
        F.count(F.lit(1)), F.countDistinct("bbid")).collect()
    assert len(exact) == len(approx)
    for e, m, n, d in exact:
        got_n, got_d = approx[(e, m)]
        assert got_n == n
        assert abs(got_d - d) <= (1 if d < 50 else 0.02 * d)


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["ref_category"]: r for r in work_items.person_hours_quantiles_approx(spark, sf001).collect()}
    rows = work_items.load_valid(spark, sf001).where(F.col("ref_category").isNotNull())
    days = explode_days(rows, "snapshot_start", "snapshot_end", "date")
    values = {}
    for r in days.select("ref_category", "exp_person_hours").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = vals[max(0, int(target - 0.01 * n) - 1)]
            hi = vals[min(n - 1, int(math.ceil(target + 0.01 * n)) - 1)]
            assert lo <= got[cat][col] <= hi


def test_distinct_stems_within_bound(spark, sf001):
    got = {r["label"]: r for r in followup.distinct_stems_approx(spark, sf001).collect()}
    docs = followup.labelled(followup.prepared(spark, sf001))
    exact = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.size(F.array_distinct(F.flatten(F.collect_list("tokens")))).alias("d"))
    for r in exact.collect():
        assert got[r["label"]]["documents"] == r["n"]
        assert abs(got[r["label"]]["stems_approx"] - r["d"]) <= max(1, 0.02 * r["d"])


def test_split_shares_a_side_per_item(spark, sf001):
    out = followup.followup_split(spark, sf001, seed=11)
    per_item = out.groupBy("bbid").agg(F.countDistinct("split").alias("n"))
    assert per_item.where(F.col("n") > 1).count() == 0
    items = out.select("bbid", "split").distinct()
    share = items.where(F.col("split") == "test").count() / items.count()
    assert abs(share - 0.2) <= 0.05
