"""How work moves: unbroken spells, work in progress, shifts in load, and what was running when.

Intervals are never compared pair by pair.  Overlapping ones are merged by a running
latest end, and the number of open ones is a running sum over start and end events,
so the work grows with the rows and not with the days they cover.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.plans.capacity import item_capacity_hours
from sprintlens.plans.work_items import TYPED_VALID_CTES_SQL, latest_snapshots, load_valid, typed, valid
from sprintlens.session import cut_lineage, ship_package
from sprintlens.sources.tables import load


def merge_intervals(rows: DataFrame, keys: list[str], start: str, end: str, follows: Column, **sums: Column) -> DataFrame:
    """Join the closed intervals of each key that touch, in one row each with ``start`` and ``end``.

    ``follows`` tells from the latest end so far, the column ``reached``, and ``start``
    whether an interval goes on with what came before it.  ``sums`` are aggregates of
    the joined rows; equal intervals are added up first, so copies cost nothing.
    """
    distinct = rows.groupBy(*keys, start, end).agg(*[c.alias(name) for name, c in sums.items()] or [F.count("*").alias("__n")])
    in_order = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = distinct.withColumn("reached", reached).withColumn("__new", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1))
    numbered = marked.withColumn("__at", F.sum("__new").over(in_order))
    return numbered.groupBy(*keys, "__at").agg(
        F.min(start).alias(start), F.max(end).alias(end), *[F.sum(name).alias(name) for name in sums]).drop("__at")


def next_weekday(day: Column) -> Column:
    """The first Monday-to-Friday day after ``day``."""
    return F.date_add(day, F.when(F.dayofweek(day) == 6, 3).when(F.dayofweek(day) == 7, 2).otherwise(1))


def item_active_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken periods of work per backlog item; a weekend without work breaks none."""
    rows = valid(typed(latest_snapshots(load(spark, folder, "work_items"))))
    spells = merge_intervals(rows, ["bbid"], "snapshot_start", "snapshot_end",
                             F.col("snapshot_start") <= next_weekday(F.col("reached")),
                             snapshots=F.count("*"), hours=F.sum("person_hours"))
    return spells.select("bbid", F.col("snapshot_start").alias("first_day"), F.col("snapshot_end").alias("last_day"), "snapshots", "hours")


def solution_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """The most items in work on one day per solution, the first such day and how many there were."""
    rows = valid(typed(load(spark, folder, "work_items")))
    busy = merge_intervals(rows, ["solution_id", "bbid"], "snapshot_start", "snapshot_end", F.col("snapshot_start") <= F.col("reached"))
    events = F.explode(F.array(F.struct(F.col("snapshot_start").alias("day"), F.lit(1).alias("change")),
                               F.struct(F.date_add("snapshot_end", 1).alias("day"), F.lit(-1).alias("change")))).alias("e")
    changes = busy.select("solution_id", events).groupBy("solution_id", "e.day").agg(F.sum("e.change").alias("change"))
    # At most one row for each day of a solution is left.
    by_day, all_days = Window.partitionBy("solution_id").orderBy("day"), Window.partitionBy("solution_id")
    levels = changes.select("solution_id", "day", F.sum("change").over(by_day).alias("items"),
                            F.datediff(F.lead("day").over(by_day), "day").alias("days"))
    peaks = levels.withColumn("peak_items", F.max("items").over(all_days)).where(F.col("items") == F.col("peak_items"))
    return peaks.groupBy("solution_id", "peak_items").agg(
        F.min("day").alias("first_peak_day"), F.sum("days").alias("peak_days"))


def cumulative_flow_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Items per solution and status at the end of every day from the first export to the last.

    An item changes the count only on days it was exported, so its exports become
    events, and only the sums per solution, status and day are spread over the days.
    """
    rows = load(spark, folder, "work_items").withColumn("day", F.to_date("exported_at"))
    last = rows.agg(F.max("day")).first()[0]
    newest = F.max_by(F.struct("solution_id", "snapshot_status"), F.struct("exported_at", "snapshot_id")).alias("state")
    states = rows.groupBy("bbid", "day").agg(newest)
    until = F.lead("day").over(Window.partitionBy("bbid").orderBy("day"))
    events = F.explode(F.array(F.struct("day", F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change"))))
    group = ["solution_id", "snapshot_status"]
    changes = states.withColumn("until", until).select("state.*", events.alias("e")).where("e.day is not null").groupBy(
        *group, "e.day").agg(F.sum("e.change").alias("change"))
    by_day = Window.partitionBy(*group).orderBy("day")
    levels = changes.select(*group, "day", F.sum("change").over(by_day).alias("items"),
                            F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last)).alias("until"))
    return levels.where("items > 0").select(F.explode(F.sequence("day", "until")).alias("date"), *group, "items")


def export_running_sprint(spark: SparkSession, folder: str) -> DataFrame:
    """For each export row, the sprint that its solution had started last by that day.

    The sprint is looked up once for each solution and day with exports, however
    many rows they have.
    """
    rows = load(spark, folder, "work_items").select(
        "bbid", "snapshot_id", "exported_at", "solution_id", F.to_date("exported_at").alias("day"))
    sprints = load(spark, folder, "sprints").select("sprint_id", "solution_id", "start_date")
    starts = sprints.groupBy("solution_id", F.col("start_date").alias("day")).agg(F.max("sprint_id").alias("started"))
    asked = rows.select("solution_id", "day").where("solution_id is not null").distinct()
    both = starts.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("solution_id").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(~F.col("asked"), F.struct(F.col("started").alias("id"), F.col("day").alias("start"))), ignorenulls=True)
    running = both.select("solution_id", "day", "asked", latest.over(so_far).alias("running")).where("asked").drop("asked")
    own = sprints.select(F.col("sprint_id").alias("snapshot_id"), F.col("start_date").alias("own_start"))
    return rows.join(running, ["solution_id", "day"], "left").join(own, "snapshot_id", "left").select(
        "bbid", "snapshot_id", "exported_at", F.col("running.id").alias("running_sprint_id"),
        (F.col("running.start") > F.col("own_start")).alias("reported_later"))


def change_points(values: np.ndarray) -> list[int]:
    """Where to cut a series into level runs: the first place of each run.

    The squared deviations from each run's mean, plus twice the series' variance
    times the log of its length for every run, are least; ties go to fewer runs.
    """
    n = len(values)
    # Sums of centred values stay small, so their differences are exact enough.
    centred = values - values.mean()
    variance = float(centred @ centred) / n
    penalty, slack = 2 * variance * np.log(n), 1e-9 * variance * n
    total, squares = np.concatenate(([0.0], centred.cumsum())), np.concatenate(([0.0], (centred**2).cumsum()))
    cost, runs, cut = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        begin = np.arange(end)
        costs = cost[:end] + squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (end - begin) + penalty
        ties = np.flatnonzero(costs <= costs.min() + slack)
        cut[end] = ties[runs[ties].argmin()]
        cost[end], runs[end] = costs[cut[end]], runs[cut[end]] + 1
    places, end = [], n
    while end:
        end = int(cut[end])
        places.append(end)
    return places[::-1]


def _weekly_runs(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("week")
    week = (rows["week"] - rows["week"].iloc[0]).to_numpy()
    hours = np.zeros(week[-1] + 1)
    hours[week] = rows["hours"]
    first = np.array(change_points(hours))
    length = np.diff(np.append(first, len(hours)))
    level = np.add.reduceat(hours, first) / length
    return pd.DataFrame({"solution_id": rows["solution_id"].iloc[0], "week": first + rows["week"].iloc[0], "weeks": length,
                         "level": level, "change": np.append(np.nan, np.diff(level))})


def hours_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of weeks in which a solution's booked hours keep one level, with the change from the run before.

    A solution reaches its task as one row for each week, whatever its exports.
    """
    ship_package(spark)
    start, end = F.col("snapshot_start"), F.col("snapshot_end")
    rates = load_valid(spark, folder).groupBy("solution_id", start, end).agg(F.sum("exp_person_hours").alias("rate"))
    # 1970-01-05 was a Monday.
    number = lambda day: F.floor((F.unix_date(day) - 4) / 7).cast("long")
    weeks = rates.withColumn("week", F.explode(F.sequence(number(start), number(end))))
    monday = F.date_from_unix_date((F.col("week") * 7 + 4).cast("int"))
    days = F.datediff(F.least(end, F.date_add(monday, 6)), F.greatest(start, monday)) + 1
    weekly = weeks.groupBy("solution_id", "week").agg(F.sum(F.col("rate") * days).alias("hours"))
    runs = weekly.groupBy("solution_id").applyInPandas(
        _weekly_runs, "solution_id long, week long, weeks int, level double, change double")
    change = F.when(~F.isnan("change"), F.col("change")).alias("change")
    return runs.select("solution_id", monday.alias("first_week"), "weeks", "level", change)


#: How close every sum comes to what it should be, and after how many rounds balancing gives up.
CLOSE, ROUNDS = 5e-7, 200


def balance(cells: DataFrame, category: str, group: str, booked: str, capacity: str) -> DataFrame:
    """``cells`` with ``hours``: ``booked`` times a factor of its category and one of its group.

    ``cells`` has one row for each category and group, and the group's ``capacity``
    on each of them.  The hours of a group come to its capacity, and those of a
    category to its share of all that is booked.  Each round fits the groups in
    place and sums up the categories, of which there are few, on the driver.
    """
    cells = cut_lineage(cells.groupBy(group, capacity).agg(F.map_from_entries(F.collect_list(F.struct(category, booked))).alias("__booked")))
    entries = cells.select(capacity, F.explode("__booked").alias(category, booked))
    booked_of = {r[0]: r[1] for r in entries.groupBy(category).agg(F.sum(booked)).collect()}
    whole = cells.agg(F.sum(capacity)).first()[0] or 0.0
    target = {c: whole * b / sum(booked_of.values()) for c, b in booked_of.items()}
    factor = dict.fromkeys(target, 1.0)
    for _ in range(ROUNDS):
        factors = F.create_map(*[F.lit(x) for pair in factor.items() for x in pair]) if factor else F.create_map()
        weighed = F.transform_values("__booked", lambda c, b: b * F.element_at(factors, c))
        fitted = cells.select(group, F.col(capacity), weighed.alias("__w")).select(
            group, F.explode(F.transform_values("__w", lambda c, w: w * F.col(capacity) / F.aggregate(
                F.map_values("__w"), F.lit(0.0), lambda a, b: a + b))).alias(category, "hours"))
        found = {r[0]: r[1] for r in fitted.groupBy(category).agg(F.sum("hours")).collect()}
        if all(abs(found[c] - t) <= CLOSE * t for c, t in target.items()):
            return fitted.select(category, group, "hours")
        factor = {c: f * target[c] / found[c] for c, f in factor.items()}
    raise ValueError("the hours cannot be balanced: cells without bookings rule out factors for every category and sprint")


def category_sprint_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity hours of each category in each sprint, in agreement with sprint capacity and booked hours."""
    booked = valid(typed(load(spark, folder, "work_items"))).where("ref_category is not null and snapshot_id is not null").groupBy(
        F.col("snapshot_id").alias("sprint_id"), "ref_category").agg(F.sum("person_hours").alias("booked"))
    capacity = item_capacity_hours(spark, folder).groupBy("sprint_id").agg(F.sum("item_hours").alias("capacity")).where("capacity > 0")
    return balance(booked.join(capacity, "sprint_id"), "ref_category", "sprint_id", "booked", "capacity")


# ---------------------------------------------------------------- the same questions in SQL, day by day

ITEM_ACTIVE_SPELLS_SQL = """
WITH cur AS (
  SELECT DISTINCT ON (bbid, snapshot_id) * FROM work_items ORDER BY bbid, snapshot_id, exported_at DESC
), """ + TYPED_VALID_CTES_SQL.replace("FROM work_items", "FROM cur") + """
, covered AS (SELECT DISTINCT bbid, date FROM daily),
free AS (
  SELECT bbid, date, lag(date) OVER (PARTITION BY bbid ORDER BY date) AS before FROM covered
), starts AS (
  SELECT bbid, date AS first_day FROM free
  WHERE before IS NULL OR EXISTS (
    SELECT 1 FROM range(1, LEAST(date - before, 4)) g(i) WHERE isodow(before + CAST(g.i AS INTEGER)) < 6)
), spells AS (
  SELECT bbid, first_day, lead(first_day) OVER (PARTITION BY bbid ORDER BY first_day) AS next_day FROM starts
)
SELECT s.bbid, s.first_day, max(v.snapshot_end), count(*), sum(v.person_hours)
FROM spells s JOIN valid v ON v.bbid = s.bbid AND v.snapshot_start >= s.first_day
  AND (s.next_day IS NULL OR v.snapshot_start < s.next_day)
GROUP BY s.bbid, s.first_day
"""

SOLUTION_PEAK_LOAD_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
, l AS (SELECT solution_id, date, count(DISTINCT bbid) AS items FROM daily GROUP BY ALL),
p AS (SELECT *, max(items) OVER (PARTITION BY solution_id) AS peak FROM l)
SELECT solution_id, peak, min(date), count(*) FROM p WHERE items = peak GROUP BY ALL
"""

CUMULATIVE_FLOW_DAILY_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(min(CAST(exported_at AS DATE)), max(CAST(exported_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS date
  FROM work_items
), item_days AS (
  SELECT DISTINCT ON (bbid, d) bbid, CAST(exported_at AS DATE) AS d, solution_id, snapshot_status
  FROM work_items ORDER BY bbid, d, exported_at DESC, snapshot_id DESC
), states AS (
  SELECT *, lead(d) OVER (PARTITION BY bbid ORDER BY d) AS until FROM item_days
)
SELECT date, solution_id, snapshot_status, count(*)
FROM days JOIN states ON date >= d AND (until IS NULL OR date < until) GROUP BY ALL
"""

EXPORT_RUNNING_SPRINT_SQL = """
SELECT w.bbid, w.snapshot_id, w.exported_at, r.sprint_id, r.start_date > o.start_date
FROM work_items w
LEFT JOIN sprints o ON o.sprint_id = w.snapshot_id
LEFT JOIN LATERAL (
  SELECT sprint_id, start_date FROM sprints s
  WHERE s.solution_id = w.solution_id AND s.start_date <= CAST(w.exported_at AS DATE)
  ORDER BY start_date DESC, sprint_id DESC LIMIT 1) r ON true
"""
