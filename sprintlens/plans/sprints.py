"""Jobs that reconcile the sprint table with the export and the sheets.

The sprint table is a small dimension next to the export, so export rows
are aggregated per sprint before they meet it wherever the question allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.functions.scalars import sprint_number
from sprintlens.operators.intervals import overlapping_pairs, point_in_interval
from sprintlens.plans import capacity
from sprintlens.plans.work_items import load_valid, typed, valid
from sprintlens.sources.tables import load


def sprint_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The sprint number parsed from every distinct name in the sprint table and export."""
    names = (
        load(spark, folder, "sprints").select(F.col("sprint_name"))
        .unionByName(load(spark, folder, "work_items").select(F.col("snapshot_name").alias("sprint_name")))
        .where(F.col("sprint_name").isNotNull())
        .distinct()
    )
    return names.select("sprint_name", sprint_number("sprint_name").alias("sprint_number"))


def sprint_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Export names that differ from the sprint table's name, with both numbers."""
    pairs = load(spark, folder, "work_items").groupBy("snapshot_id", "snapshot_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    sprints = load(spark, folder, "sprints").select("sprint_id", "sprint_name")
    joined = pairs.join(sprints, pairs["snapshot_id"] == sprints["sprint_id"], "inner")
    return joined.where(~F.col("snapshot_name").eqNullSafe(F.col("sprint_name"))).select(
        "sprint_id",
        F.col("snapshot_name").alias("export_name"),
        "sprint_name",
        sprint_number("snapshot_name").alias("export_number"),
        sprint_number("sprint_name").alias("sprint_number"),
        "rows",
    )


def sprint_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of sprints of one solution whose date ranges overlap."""
    sprints = load(spark, folder, "sprints")
    pairs = overlapping_pairs(sprints, "sprint_id", ["solution_id"], "start_date", "end_date")
    return pairs.select(
        "solution_id",
        F.col("sprint_id_a").alias("sprint_a"),
        F.col("sprint_id_b").alias("sprint_b"),
        "overlap_days",
    )


def sprint_person_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Booked hours, items and done items per sprint, with sprint attributes.

    Valid rows are aggregated per sprint first (distinct counts are planned
    as a map-side de-duplication), and only the per-sprint table meets the
    sprint dimension.
    """
    rows = valid(typed(load(spark, folder, "work_items")))
    per = rows.groupBy("snapshot_id").agg(
        F.sum("person_hours").alias("hours"),
        F.countDistinct("bbid").alias("items"),
        F.countDistinct(F.when(F.col("snapshot_status") == "Done", F.col("bbid"))).alias("done_items"),
    )
    sprints = load(spark, folder, "sprints")
    joined = per.join(sprints, per["snapshot_id"] == sprints["sprint_id"], "inner")
    return joined.select(
        "sprint_id", "solution_id", "sprint_name", "start_date", "hours", "items", "done_items"
    )


def items_outside_sprint(spark: SparkSession, folder: str) -> DataFrame:
    """Valid export rows whose dates reach before or after their sprint's dates."""
    rows = valid(typed(load(spark, folder, "work_items")))
    sprints = load(spark, folder, "sprints").select("sprint_id", "start_date", "end_date")
    joined = rows.join(sprints, rows["snapshot_id"] == sprints["sprint_id"], "inner")
    out = joined.where(
        (F.col("snapshot_start") < F.col("start_date")) | (F.col("snapshot_end") > F.col("end_date"))
    )
    return out.select(
        "bbid", "snapshot_id", "exported_at",
        F.greatest(F.lit(0), F.datediff("start_date", "snapshot_start")).cast("int").alias("days_before"),
        F.greatest(F.lit(0), F.datediff("snapshot_end", "end_date")).cast("int").alias("days_after"),
    )


def sprint_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Sprint ids of either side: matched, missing from the table or never referenced."""
    sprints = load(spark, folder, "sprints").select("sprint_id", "sprint_name")
    h = F.col("person_hours")
    export = load(spark, folder, "work_items").groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("export_rows"),
        F.coalesce(F.sum(F.when(h.isNotNull() & ~F.isnan(h), h)), F.lit(0.0)).alias("export_hours"),
    )
    s = sprints.withColumn("__in_s", F.lit(True))
    e = export.withColumn("__in_e", F.lit(True))
    joined = s.join(e, s["sprint_id"] == e["snapshot_id"], "full_outer")
    return joined.select(
        F.coalesce("sprint_id", "snapshot_id").alias("sprint_id"),
        "sprint_name",
        F.coalesce("export_rows", F.lit(0)).cast("long").alias("export_rows"),
        F.coalesce("export_hours", F.lit(0.0)).alias("export_hours"),
        F.col("__in_s").isNotNull().alias("in_sprints"),
        F.col("__in_e").isNotNull().alias("in_export"),
    )


def sprint_review_day_load(spark: SparkSession, folder: str) -> DataFrame:
    """Active snapshots of the same solution on each sprint's last day, and their hours."""
    sprints = load(spark, folder, "sprints").select(
        "sprint_id", "solution_id", F.col("end_date").alias("review_date")
    )
    rows = load_valid(spark, folder)
    intervals = rows.groupBy("solution_id", "snapshot_start", "snapshot_end").agg(
        F.sum("exp_person_hours").alias("__rate"), F.count(F.lit(1)).alias("__n")
    )
    out = point_in_interval(
        sprints, intervals, ["sprint_id"], ["solution_id"], "review_date",
        "snapshot_start", "snapshot_end",
        {"active_rows": F.sum("__n"), "hours": F.sum("__rate")},
    )
    return out.select(
        "sprint_id", "solution_id", "review_date",
        F.coalesce("active_rows", F.lit(0)).cast("long").alias("active_rows"),
        F.coalesce("hours", F.lit(0.0)).alias("hours"),
    )


def sprint_capacity_vs_booked(spark: SparkSession, folder: str) -> DataFrame:
    """Per sprint: capacity allocated in the sheets against hours booked in the export."""
    alloc = capacity.allocate_capacity(capacity.kept_rows(capacity.load_sheets(spark, folder)))
    allocated = alloc.groupBy("sprint_id").agg(F.sum("total_time_spent_hrs").alias("allocated"))
    booked = valid(typed(load(spark, folder, "work_items"))).groupBy(
        F.col("snapshot_id").alias("sprint_id")
    ).agg(F.sum("person_hours").alias("booked"))
    sprints = load(spark, folder, "sprints").select("sprint_id", "solution_id")
    out = sprints.join(allocated, "sprint_id", "left").join(booked, "sprint_id", "left")
    a = F.coalesce("allocated", F.lit(0.0))
    b = F.coalesce("booked", F.lit(0.0))
    return out.select(
        "sprint_id", "solution_id", a.alias("allocated"), b.alias("booked"),
        F.when(a != 0, b / a).alias("ratio"),
    )


# ---------------------------------------------------------------- SQL statements of the same jobs
from sprintlens.plans.work_items import SPRINT_NUMBER_SQL, TYPED_VALID_CTES_SQL

SPRINT_NUMBERS_SQL = """
WITH names AS (SELECT sprint_name AS n FROM sprints UNION SELECT snapshot_name FROM work_items)
SELECT n, """ + SPRINT_NUMBER_SQL.format(c="n") + """ FROM names WHERE n IS NOT NULL
"""

SPRINT_NAME_MISMATCHES_SQL = """
WITH p AS (SELECT snapshot_id, snapshot_name, count(*) AS rows FROM work_items GROUP BY ALL)
SELECT s.sprint_id, p.snapshot_name, s.sprint_name,
       """ + SPRINT_NUMBER_SQL.format(c="p.snapshot_name") + """,
       """ + SPRINT_NUMBER_SQL.format(c="s.sprint_name") + """, p.rows
FROM p JOIN sprints s ON p.snapshot_id = s.sprint_id
WHERE p.snapshot_name IS DISTINCT FROM s.sprint_name
"""

SPRINT_OVERLAPS_SQL = """
SELECT a.solution_id, a.sprint_id, b.sprint_id,
       (date_diff('day', greatest(a.start_date, b.start_date), least(a.end_date, b.end_date)) + 1)::INT
FROM sprints a JOIN sprints b ON a.solution_id = b.solution_id AND a.sprint_id < b.sprint_id
WHERE a.start_date <= b.end_date AND b.start_date <= a.end_date
"""

SPRINT_PERSON_HOURS_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
SELECT s.sprint_id, s.solution_id, s.sprint_name, s.start_date, sum(v.person_hours),
       count(DISTINCT v.bbid), count(DISTINCT v.bbid) FILTER (WHERE v.snapshot_status = 'Done')
FROM valid v JOIN sprints s ON v.snapshot_id = s.sprint_id
GROUP BY s.sprint_id, s.solution_id, s.sprint_name, s.start_date
"""

ITEMS_OUTSIDE_SPRINT_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
SELECT v.bbid, v.snapshot_id, v.exported_at,
       greatest(0, date_diff('day', v.snapshot_start, s.start_date))::INT,
       greatest(0, date_diff('day', s.end_date, v.snapshot_end))::INT
FROM valid v JOIN sprints s ON v.snapshot_id = s.sprint_id
WHERE v.snapshot_start < s.start_date OR v.snapshot_end > s.end_date
"""

SPRINT_COVERAGE_SQL = """
WITH e AS (
  SELECT snapshot_id, count(*) AS export_rows,
         coalesce(sum(person_hours) FILTER (WHERE person_hours IS NOT NULL AND NOT isnan(person_hours)), 0.0)
           AS export_hours
  FROM work_items GROUP BY snapshot_id
)
SELECT coalesce(s.sprint_id, e.snapshot_id), s.sprint_name, coalesce(e.export_rows, 0),
       coalesce(e.export_hours, 0.0), s.sprint_id IS NOT NULL, e.snapshot_id IS NOT NULL
FROM sprints s FULL OUTER JOIN e ON s.sprint_id = e.snapshot_id
"""

SPRINT_REVIEW_DAY_LOAD_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
SELECT s.sprint_id, s.solution_id, s.end_date, count(v.bbid), coalesce(sum(v.exp_person_hours), 0.0)
FROM sprints s LEFT JOIN valid v ON v.solution_id = s.solution_id
  AND v.snapshot_start <= s.end_date AND s.end_date <= v.snapshot_end
GROUP BY s.sprint_id, s.solution_id, s.end_date
"""
