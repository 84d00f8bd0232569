"""Spells, peaks, flow and running sprints against SQL; levels and balanced hours against their definitions."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sprintlens.plans import progress
from sprintlens.plans.capacity import item_capacity_hours
from sprintlens.plans.work_items import load_valid
from tests.oracle import assert_same, duck

CASES = {
    "item_active_spells": (progress.item_active_spells, progress.ITEM_ACTIVE_SPELLS_SQL),
    "solution_peak_load": (progress.solution_peak_load, progress.SOLUTION_PEAK_LOAD_SQL),
    "cumulative_flow_daily": (progress.cumulative_flow_daily, progress.CUMULATIVE_FLOW_DAILY_SQL),
    "export_running_sprint": (progress.export_running_sprint, progress.EXPORT_RUNNING_SPRINT_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, tables):
    job, sql = CASES[name]
    folder = str(data_dir / tables)
    assert_same(job(spark, folder).collect(), duck(folder, sql))


@pytest.mark.parametrize("seed", range(5))
def test_levels_equal_the_best_of_all_cuts(seed):
    rng = random.Random(seed)
    values = np.array([rng.choice([0, 5, 5, 40]) + rng.random() * (seed % 2) for _ in range(11)])
    penalty = 2 * values.var() * math.log(len(values))

    def total(cuts: tuple) -> float:
        parts = np.split(values, cuts)
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts)

    every = [c for n in range(len(values)) for c in itertools.combinations(range(1, len(values)), n)]
    assert total(tuple(progress.change_points(values)[1:])) == pytest.approx(min(map(total, every)))
    assert progress.change_points(np.full(9, 3.3)) == progress.change_points(np.zeros(1)) == [0]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_levels_sum_to_the_hours_of_each_solution(spark, data_dir, tables):
    folder, found = str(data_dir / tables), defaultdict(list)
    for r in progress.hours_change_points(spark, folder).orderBy("first_week").collect():
        found[r["solution_id"]].append(r)
    hours = {r[0]: r[1] for r in load_valid(spark, folder).groupBy("solution_id").agg(F.sum("person_hours")).collect()}
    assert found.keys() == hours.keys()
    for solution, runs in found.items():
        assert sum(r["level"] * r["weeks"] for r in runs) == pytest.approx(hours[solution])
        assert runs[0]["change"] is None and all(r["first_week"].weekday() == 0 for r in runs)
        for a, b in zip(runs, runs[1:]):
            assert (b["first_week"] - a["first_week"]).days == 7 * a["weeks"] and b["change"] == pytest.approx(b["level"] - a["level"])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_balanced_hours_meet_both_sums(spark, data_dir, tables):
    folder = str(data_dir / tables)
    rows = progress.category_sprint_balance(spark, folder).collect()
    capacity = {r[0]: r[1] for r in item_capacity_hours(spark, folder).groupBy("sprint_id").agg(F.sum("item_hours")).collect()}
    booked = {(r[0], r[1]): r[2] for r in load_valid(spark, folder).groupBy("ref_category", "snapshot_id").agg(F.sum("person_hours")).collect()}
    by_sprint, by_category, of_category = defaultdict(float), defaultdict(float), defaultdict(float)
    for category, sprint, hours in rows:
        by_sprint[sprint] += hours
        by_category[category] += hours
        of_category[category] += booked[category, sprint]
    assert rows and all(v == pytest.approx(capacity[s], rel=1e-6) for s, v in by_sprint.items())
    whole, all_booked = sum(by_sprint.values()), sum(of_category.values())
    assert all(v == pytest.approx(whole * of_category[c] / all_booked, rel=1e-6) for c, v in by_category.items())


def test_hours_that_cannot_be_balanced(spark):
    # Category b fills sprint 2 alone but has booked too little for its capacity.
    cells = spark.createDataFrame([("a", 1, 9.0, 1.0), ("b", 2, 1.0, 9.0)], "c string, g int, booked double, capacity double")
    with pytest.raises(ValueError, match="cannot be balanced"):
        progress.balance(cells, "c", "g", "booked", "capacity")
