"""Jobs over the work-item export: typing, validation, daily hours and load.

The export has one row per backlog item per sprint per export run.  Dates
arrive as text, hours may be NaN, exports repeat rows exactly and re-export
changed versions of an item snapshot with a newer ``exported_at``.

*Valid* rows have hours, start and end present, hours above zero and an end
on or after the start.  Valid rows spread their hours evenly over the
calendar days of their snapshot; most of the load queries below collapse
identical intervals before expanding them, so the expansion and the shuffle
grow with the number of distinct intervals, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.functions.scalars import daily_rate, iso_date, nan_to_null, span_days, sprint_number
from sprintlens.operators.intervals import (
    calendar_grid, date_bounds, explode_days, interval_load,
)
from sprintlens.operators.relational import join_null_safe
from sprintlens.session import job_folder, shuffles_freed, spread_for_cpu
from sprintlens.sources.csv import csv_scan, csv_sink
from sprintlens.sources.tables import SPRINTS, WORK_ITEMS, load

RAW_COLUMNS = [f.name for f in WORK_ITEMS.fields]
SNAPSHOT_KEY = ["bbid", "snapshot_id"]
#: The headers that the tracking tool gives the columns in its CSV export.
EXPORT_HEADERS = {
    "ref_category": "bbRefCategory", "ref_name": "bbRefName", "snapshot_id": "snapshotId",
    "snapshot_name": "snapshotName", "snapshot_status": "snapshotStatus", "snapshot_start": "snapshotStartDate",
    "snapshot_end": "snapshotEndDate", "engagement_id": "engagementId", "engagement_name": "engagementName",
    "solution_id": "solutionId", "solution_name": "solutionName", "person_hours": "personHours",
    "exported_at": "exportedAt",
}
LATE_AFTER_DAYS = 30

DAILY_COLUMNS = ["bbid", "snapshot_id"] + [c for c in RAW_COLUMNS if c not in ("bbid", "snapshot_id")] + [
    "snapshot_num", "exp_person_hours", "date", "sprint_name", "sprint_start_date",
    "sprint_end_date", "sprint_num_weeks", "sprint_status",
]


# ---------------------------------------------------------------- typing


def typed(raw: DataFrame) -> DataFrame:
    """Type the export: ISO dates parsed, NaN hours made null, the rest unchanged."""
    return raw.select(
        *[
            iso_date(c).alias(c) if c in ("snapshot_start", "snapshot_end")
            else nan_to_null(c).alias(c) if c == "person_hours"
            else F.col(c)
            for c in RAW_COLUMNS
        ]
    )


def valid(typed_rows: DataFrame) -> DataFrame:
    """Rows that can be spread: hours above zero and a complete, ordered interval."""
    s, e, h = F.col("snapshot_start"), F.col("snapshot_end"), F.col("person_hours")
    return typed_rows.where(h.isNotNull() & (h > 0) & s.isNotNull() & e.isNotNull() & (e >= s))


def with_rate(valid_rows: DataFrame) -> DataFrame:
    """Add ``exp_person_hours``: hours divided by the days of the snapshot."""
    return valid_rows.withColumn(
        "exp_person_hours", daily_rate("person_hours", "snapshot_start", "snapshot_end")
    )


def load_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, typed export rows with their daily rate."""
    return with_rate(valid(typed(load(spark, folder, "work_items"))))


def sprint_attributes(sprints: DataFrame) -> DataFrame:
    """Sprint columns as they are attached to export rows."""
    return sprints.select(
        F.col("sprint_id"),
        F.col("sprint_name"),
        F.col("start_date").alias("sprint_start_date"),
        F.col("end_date").alias("sprint_end_date"),
        F.col("num_weeks").alias("sprint_num_weeks"),
        F.col("status").alias("sprint_status"),
    )


def attach_sprints(rows: DataFrame, sprints: DataFrame) -> DataFrame:
    """Inner join rows to their sprint; rows of unknown sprints drop out.

    The sprint table is a dimension: adaptive execution broadcasts it when
    its measured size is under the broadcast threshold and otherwise plans a
    sort-merge join that can split a hot sprint.
    """
    attrs = sprint_attributes(sprints)
    return rows.join(attrs, rows["snapshot_id"] == attrs["sprint_id"], "inner").drop("sprint_id")


def daily_person_hours(typed_rows: DataFrame, sprints: DataFrame) -> DataFrame:
    """One row per valid export row of a known sprint and calendar day.

    Adds the parsed sprint number, the daily rate and the sprint columns.
    The sprint join runs before the expansion, so it shuffles rows, not days.
    """
    rows = with_rate(valid(typed_rows)).withColumn("snapshot_num", sprint_number("snapshot_name"))
    return explode_days(attach_sprints(rows, sprints), "snapshot_start", "snapshot_end", "date").select(*DAILY_COLUMNS)


# ---------------------------------------------------------------- jobs


def work_item_typed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed export rows, written as a Parquet table to ``out`` and read back."""
    out = job_folder(spark, "work_item_typed", out)
    typed(load(spark, folder, "work_items")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def person_hours_job(work_items: DataFrame, sprints: DataFrame, out: str) -> DataFrame:
    """Write the daily person-hours under ``out`` and return them.

    The days are expanded once, into the Parquet table ``out/table``; the headed
    CSV folder ``out/csv`` is copied from it.  Both are replaced on a rerun.

    Days repeat an item's wide row, so disk is what the job needs most: the
    table is packed with zstd, and the join's shuffle files go before the CSV
    is written.
    """
    spark = work_items.sparkSession
    with shuffles_freed(spark):
        daily_person_hours(typed(work_items), sprints).write.mode("overwrite").parquet(
            f"{out}/table", compression="zstd")
    daily = spark.read.parquet(f"{out}/table")
    csv_sink(daily, f"{out}/csv")
    return daily


def person_hours_daily(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily person-hours per item snapshot, also written as a headed CSV folder."""
    rows = spread_for_cpu(load(spark, folder, "work_items"))
    return person_hours_job(rows, load(spark, folder, "sprints"), job_folder(spark, "person_hours_daily", out))


def person_hours_from_csv(
    spark: SparkSession, work_items_csv: str, sprints_csv: str, out: str | None = None
) -> DataFrame:
    """The daily person-hours job on headed CSV exports, columns found by header.

    Empty text becomes null, as an export writes both alike.  Extra columns
    and another column order change nothing.
    """
    rows = csv_scan(spark, work_items_csv, WORK_ITEMS, headers=EXPORT_HEADERS, empty_is_null=True)
    sprints = csv_scan(spark, sprints_csv, SPRINTS, headers={"sprint_id": "pkid"}, empty_is_null=True)
    return person_hours_job(rows, sprints, job_folder(spark, "person_hours_from_csv", out))


def quarantine(typed_rows: DataFrame, sprints: DataFrame) -> DataFrame:
    """Every export row with ``valid`` and the first reason it is rejected, if any.

    Reasons in order: missing_hours, nonpositive_hours, bad_start, bad_end,
    reversed, unknown_sprint.  Known sprints are found with a left semi-style
    lookup on the distinct sprint ids.
    """
    known = sprints.select(F.col("sprint_id").alias("__known")).where(F.col("__known").isNotNull()).distinct()
    rows = typed_rows.join(known, typed_rows["snapshot_id"] == known["__known"], "left")
    h, s, e = F.col("person_hours"), F.col("snapshot_start"), F.col("snapshot_end")
    reason = (
        F.when(h.isNull(), F.lit("missing_hours"))
        .when(h <= 0, F.lit("nonpositive_hours"))
        .when(s.isNull(), F.lit("bad_start"))
        .when(e.isNull(), F.lit("bad_end"))
        .when(e < s, F.lit("reversed"))
        .when(F.col("__known").isNull(), F.lit("unknown_sprint"))
    )
    return rows.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("__known")


def work_item_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split the export into a clean table and a quarantine table with reasons."""
    checked = quarantine(typed(load(spark, folder, "work_items")), load(spark, folder, "sprints"))
    out = job_folder(spark, "work_item_quarantine", out)
    clean, rejected = f"{out}/clean", f"{out}/quarantine"
    checked.where(F.col("valid")).drop("reason", "valid").write.mode("overwrite").parquet(clean)
    checked.where(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(rejected)
    cols = ["bbid", "snapshot_id", "exported_at"]
    return (
        spark.read.parquet(clean).select(*cols, F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
        .unionByName(spark.read.parquet(rejected).select(*cols, F.lit(False).alias("valid"), "reason"))
    )


def carryover_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items with valid rows in more than one sprint, with their rows, hours and dates."""
    rows = valid(typed(load(spark, folder, "work_items")))
    return (
        rows.groupBy("bbid")
        .agg(
            F.countDistinct("snapshot_id").alias("snapshots"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("person_hours").alias("hours"),
            F.min("snapshot_start").alias("first_start"),
            F.max("snapshot_end").alias("last_end"),
        )
        .where(F.col("snapshots") > 1)
    )


def engagement_date_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per engagement: first start, last end, hours and distinct items of valid rows."""
    rows = valid(typed(load(spark, folder, "work_items")))
    return rows.groupBy("engagement_id").agg(
        F.min("snapshot_start").alias("first_start"),
        F.max("snapshot_end").alias("last_end"),
        F.sum("person_hours").alias("hours"),
        F.countDistinct("bbid").alias("items"),
    )


def engagement_monthly_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours per engagement and calendar month after spreading hours over days.

    Each valid row is split by calendar month rather than by day: it adds its
    daily rate times the days it has in the month, which is what its daily
    rows in that month sum to.
    """
    rows = load_valid(spark, folder)
    s, e = F.col("snapshot_start"), F.col("snapshot_end")
    months = rows.withColumn(
        "month",
        F.explode(F.sequence(F.trunc(s, "month"), F.trunc(e, "month"), F.expr("INTERVAL 1 MONTH"))),
    )
    days_in = F.datediff(F.least(e, F.last_day("month")), F.greatest(s, F.col("month"))) + 1
    return months.groupBy("engagement_id", "month").agg(
        F.sum(F.col("exp_person_hours") * days_in).alias("hours"),
        F.countDistinct("bbid").alias("items"),
    )


def category_hours_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's hours and share of its solution's valid hours."""
    rows = valid(typed(load(spark, folder, "work_items"))).where(F.col("ref_category").isNotNull())
    per = rows.groupBy("solution_id", "ref_category").agg(F.sum("person_hours").alias("hours"))
    # The per-category table is small (solutions x categories), so the share
    # is a second tiny aggregate joined back, null-safe for a null solution.
    totals = per.groupBy("solution_id").agg(F.sum("hours").alias("__total"))
    out = per.join(totals, per["solution_id"].eqNullSafe(totals["solution_id"]), "inner").drop(totals["solution_id"])
    return out.select(
        "solution_id", "ref_category", "hours",
        F.when(F.col("__total") != 0, F.col("hours") / F.col("__total")).alias("share"),
    )


def category_daily_load_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Hours per category and day, zero-filled from the first start to the last end.

    The date range is taken over all valid rows; every category present among
    valid rows gets every day of it.
    """
    rows = load_valid(spark, folder)
    bounds = date_bounds(rows, "snapshot_start", "snapshot_end")
    cats = rows.where(F.col("ref_category").isNotNull()).select("ref_category").distinct()
    grid = calendar_grid(cats, bounds, "date")
    load_ = interval_load(
        rows.where(F.col("ref_category").isNotNull()),
        ["ref_category"], "snapshot_start", "snapshot_end", "exp_person_hours", "date", "hours",
    )
    return grid.join(load_, ["ref_category", "date"], "left").select(
        "ref_category", "date", F.coalesce(F.col("hours"), F.lit(0.0)).alias("hours")
    )


def solution_load(rows: DataFrame) -> DataFrame:
    """Hours and covering rows per solution and day; days with zero hours omitted."""
    out = interval_load(
        rows, ["solution_id"], "snapshot_start", "snapshot_end", "exp_person_hours",
        "date", "hours", count="items",
    )
    return out.where(F.col("hours") != 0)


def solution_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Hours booked per solution and calendar day over overlapping snapshots."""
    return solution_load(load_valid(spark, folder))


def rolling_sum(load_: DataFrame, keys: list[str], date_col: str, value: str, days: int, name: str) -> DataFrame:
    """Trailing ``days``-day sum of ``value`` for every day from a key's first to last day.

    Each loaded day is sent to the ``days`` days whose window it falls in and
    summed there, so the shuffle is keyed by (key, day) and no key's whole
    series lands in one task.  Days without load count zero.
    """
    spread = load_.select(
        *keys,
        F.explode(F.sequence(F.col(date_col), F.date_add(F.col(date_col), days - 1))).alias(date_col),
        F.col(value),
    )
    sums = spread.groupBy(*keys, date_col).agg(F.sum(value).alias(name))
    span = load_.groupBy(*keys).agg(F.min(date_col).alias("__lo"), F.max(date_col).alias("__hi"))
    grid = span.select(*keys, F.explode(F.sequence("__lo", "__hi")).alias(date_col))
    return join_null_safe(grid, sums, [*keys, date_col], "left").select(
        *keys, date_col, F.coalesce(F.col(name), F.lit(0.0)).alias(name)
    )


def solution_hours_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day booked hours per solution and day."""
    return rolling_sum(solution_daily_load(spark, folder), ["solution_id"], "date", "hours", 7, "hours_7d")


def person_hours_reference_join(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job with the join-back on item id alone, so carried-over items multiply.

    Every valid row meets the daily pairs of every valid row of the same item.
    This reproduces the historical output for comparison; the daily job
    above expands each row in place instead.  Rows are joined to the other
    rows' intervals first and the days are expanded after the join, so the
    shuffle carries one row per interval, not one per day.
    """
    rows = with_rate(valid(typed(spread_for_cpu(load(spark, folder, "work_items")))))
    intervals = rows.where(F.col("exp_person_hours") != 0).select(
        F.col("bbid").alias("__bbid"), F.col("exp_person_hours").alias("__rate"),
        F.col("snapshot_start").alias("__s"), F.col("snapshot_end").alias("__e"),
    )
    base = rows.drop("exp_person_hours").withColumn("snapshot_num", sprint_number("snapshot_name"))
    base = attach_sprints(base, load(spark, folder, "sprints"))
    joined = base.join(intervals, base["bbid"] == intervals["__bbid"], "inner")
    days = explode_days(joined, "__s", "__e", "date")
    return days.withColumn("exp_person_hours", F.col("__rate")).select(*DAILY_COLUMNS)


def person_hours_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily hours per category.

    Quantile sketches are merged map-side, so a category holding most rows
    costs one small sketch per partition.
    """
    rows = load_valid(spark, folder).where(F.col("ref_category").isNotNull())
    days = explode_days(rows.select("ref_category", "exp_person_hours", "snapshot_start", "snapshot_end"),
                        "snapshot_start", "snapshot_end", "date")
    q = F.percentile_approx("exp_person_hours", [0.5, 0.9, 0.99], accuracy)
    return days.groupBy("ref_category").agg(F.count(F.lit(1)).alias("rows"), q.alias("__q")).select(
        "ref_category", "rows",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
    )


def distinct_items_approx(spark: SparkSession, folder: str, precision: int = 16) -> DataFrame:
    """Rows and approximate distinct items per engagement and export month.

    A sketch grows with the items it has seen, up to 2 ** ``precision`` bytes;
    16 gives a standard error of 0.4 %.
    """
    rows = load(spark, folder, "work_items")
    return rows.groupBy(
        "engagement_id", F.trunc(F.to_date("exported_at"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("bbid", precision)), F.lit(0)).alias("items_approx"),
    )


def late_rows(typed_rows: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows exported more than ``after_days`` days after their snapshot ended."""
    delay = F.datediff(F.to_date("exported_at"), F.col("snapshot_end"))
    return typed_rows.withColumn("delay_days", delay).where(
        F.col("snapshot_end").isNotNull() & (F.col("delay_days") > after_days)
    )


def late_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Per solution: late rows, their hours and the longest delay in days."""
    late = late_rows(typed(load(spark, folder, "work_items")))
    return late.groupBy("solution_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.coalesce(F.sum("person_hours"), F.lit(0.0)).alias("late_hours"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


# ---------------------------------------------------------------- versions


def latest_snapshots(rows: DataFrame) -> DataFrame:
    """The latest export of each item snapshot, with the number of versions seen.

    Rows equal in item, sprint and export time are identical, so the latest
    row is well defined.  ``max_by`` is combined map-side, so a hot key never
    gathers its rows in one task.
    """
    return rows.groupBy(*SNAPSHOT_KEY).agg(
        F.max_by(F.struct(*[c for c in RAW_COLUMNS if c not in SNAPSHOT_KEY]), "exported_at").alias("__row"),
        F.countDistinct("exported_at").alias("versions"),
    ).select(*SNAPSHOT_KEY, "__row.*", "versions").select(*RAW_COLUMNS, "versions")


def snapshot_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct version of each item snapshot with the change from the previous one."""
    versions = load(spark, folder, "work_items").dropDuplicates([*SNAPSHOT_KEY, "exported_at"])
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy("exported_at")
    prev_status = F.lag("snapshot_status").over(w)
    version = F.row_number().over(w)
    return versions.select(
        *SNAPSHOT_KEY, "exported_at",
        version.cast("int").alias("version"),
        "person_hours",
        F.lag("person_hours").over(w).alias("prev_hours"),
        F.when(version == 1, F.lit(False))
        .otherwise(~F.col("snapshot_status").eqNullSafe(prev_status))
        .alias("status_changed"),
    )


def export_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per export day: rows, exact repeats, superseded versions and rejected rows."""
    raw = load(spark, folder, "work_items")
    checked = quarantine(typed(raw), load(spark, folder, "sprints")).withColumn(
        "day", F.to_date("exported_at")
    )
    per_day = checked.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("valid")).alias("rejected"),
    )
    versions = raw.select(*SNAPSHOT_KEY, "exported_at").distinct()
    latest = versions.groupBy(*SNAPSHOT_KEY).agg(F.max("exported_at").alias("__latest"))
    flagged = versions.join(latest, SNAPSHOT_KEY, "inner").withColumn("day", F.to_date("exported_at"))
    per_version_day = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("__distinct"),
        F.count_if(F.col("exported_at") < F.col("__latest")).alias("superseded"),
    )
    return per_day.join(per_version_day, "day", "inner").select(
        "day", "rows", (F.col("rows") - F.col("__distinct")).alias("repeats"), "superseded", "rejected"
    )


def person_hours_daily_current(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job over the current snapshot table: one latest export per item snapshot."""
    current = latest_snapshots(load(spark, folder, "work_items")).select(*RAW_COLUMNS)
    daily = daily_person_hours(typed(current), load(spark, folder, "sprints"))
    return daily.select("bbid", "snapshot_id", "date", "exp_person_hours", "snapshot_num", "sprint_name")


# ---------------------------------------------------------------- SQL statements of the same jobs
# Each statement below asks DuckDB (or any SQL engine with these functions)
# the same question over the raw tables; the tests compare the jobs with them.

# Typed export rows and valid rows with their daily rate, as common table expressions.
TYPED_VALID_CTES_SQL = """
typed AS (
  SELECT bbid, ref_category, ref_name, snapshot_id, snapshot_name, snapshot_status,
         CASE WHEN regexp_full_match(snapshot_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(snapshot_start, '%Y-%m-%d')::DATE END AS snapshot_start,
         CASE WHEN regexp_full_match(snapshot_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(snapshot_end, '%Y-%m-%d')::DATE END AS snapshot_end,
         engagement_id, engagement_name, solution_id, solution_name,
         CASE WHEN isnan(person_hours) THEN NULL ELSE person_hours END AS person_hours,
         exported_at
  FROM work_items
), valid AS (
  SELECT *, person_hours / (date_diff('day', snapshot_start, snapshot_end) + 1) AS exp_person_hours
  FROM typed
  WHERE person_hours IS NOT NULL AND person_hours > 0 AND snapshot_start IS NOT NULL
    AND snapshot_end IS NOT NULL AND snapshot_end >= snapshot_start
), daily AS (
  SELECT v.*, CAST(d AS DATE) AS date
  FROM valid v, generate_series(v.snapshot_start, v.snapshot_end, INTERVAL 1 DAY) AS g(d)
)
"""

# The sprint number of a name column, as in the scalar expression.
SPRINT_NUMBER_SQL = """CASE WHEN {c} IS NULL THEN NULL
  WHEN strpos(lower({c}), 'sprint ') = 0 THEN 0.0
  ELSE TRY_CAST(NULLIF(regexp_extract(lower({c}), 'sprint ([0-9]*\\.?[0-9]*)', 1), '') AS DOUBLE) END"""

WORK_ITEM_TYPED_SQL = "WITH " + TYPED_VALID_CTES_SQL + " SELECT * FROM typed"

PERSON_HOURS_DAILY_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
SELECT d.bbid, d.snapshot_id, d.ref_category, d.ref_name, d.snapshot_name, d.snapshot_status,
       d.snapshot_start, d.snapshot_end, d.engagement_id, d.engagement_name, d.solution_id,
       d.solution_name, d.person_hours, d.exported_at,
       """ + SPRINT_NUMBER_SQL.format(c="d.snapshot_name") + """ AS snapshot_num,
       d.exp_person_hours, d.date, s.sprint_name, s.start_date, s.end_date, s.num_weeks, s.status
FROM daily d JOIN sprints s ON d.snapshot_id = s.sprint_id
"""

# Rejection reason of every typed export row, as a common table expression.
QUARANTINE_CTE_SQL = """
r AS (
  SELECT t.bbid, t.snapshot_id, t.exported_at,
         CASE WHEN t.person_hours IS NULL THEN 'missing_hours'
              WHEN t.person_hours <= 0 THEN 'nonpositive_hours'
              WHEN t.snapshot_start IS NULL THEN 'bad_start'
              WHEN t.snapshot_end IS NULL THEN 'bad_end'
              WHEN t.snapshot_end < t.snapshot_start THEN 'reversed'
              WHEN t.snapshot_id NOT IN (SELECT sprint_id FROM sprints WHERE sprint_id IS NOT NULL)
                THEN 'unknown_sprint' END AS reason
  FROM typed t
)
"""

WORK_ITEM_QUARANTINE_SQL = "WITH " + TYPED_VALID_CTES_SQL + ", " + QUARANTINE_CTE_SQL + """
SELECT bbid, snapshot_id, exported_at, reason IS NULL AS valid, reason FROM r
"""

CARRYOVER_ITEMS_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
SELECT bbid, count(DISTINCT snapshot_id) AS snapshots, count(*) AS rows, sum(person_hours) AS hours,
       min(snapshot_start) AS first_start, max(snapshot_end) AS last_end
FROM valid GROUP BY bbid HAVING count(DISTINCT snapshot_id) > 1
"""

ENGAGEMENT_DATE_SPAN_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
SELECT engagement_id, min(snapshot_start), max(snapshot_end), sum(person_hours), count(DISTINCT bbid)
FROM valid GROUP BY engagement_id
"""

ENGAGEMENT_MONTHLY_HOURS_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
SELECT engagement_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(exp_person_hours),
       count(DISTINCT bbid)
FROM daily GROUP BY ALL
"""

CATEGORY_HOURS_SHARE_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
, per AS (SELECT solution_id, ref_category, sum(person_hours) AS hours FROM valid
          WHERE ref_category IS NOT NULL GROUP BY ALL)
SELECT solution_id, ref_category, hours,
       hours / sum(hours) OVER (PARTITION BY solution_id) AS share FROM per
"""

CATEGORY_DAILY_LOAD_DENSE_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
, b AS (SELECT min(snapshot_start) AS lo, max(snapshot_end) AS hi FROM valid),
cats AS (SELECT DISTINCT ref_category FROM valid WHERE ref_category IS NOT NULL),
grid AS (SELECT c.ref_category, CAST(g.d AS DATE) AS date
         FROM cats c, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)),
l AS (SELECT ref_category, date, sum(exp_person_hours) AS hours FROM daily GROUP BY ALL)
SELECT g.ref_category, g.date, coalesce(l.hours, 0.0)
FROM grid g LEFT JOIN l ON g.ref_category = l.ref_category AND g.date = l.date
"""

SOLUTION_DAILY_LOAD_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
SELECT solution_id, date, sum(exp_person_hours) AS hours, count(*) AS items
FROM daily GROUP BY ALL HAVING sum(exp_person_hours) <> 0
"""

SOLUTION_HOURS_ROLLING_7D_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
, l AS (SELECT solution_id, date, sum(exp_person_hours) AS hours FROM daily GROUP BY ALL
        HAVING sum(exp_person_hours) <> 0),
span AS (SELECT solution_id, min(date) AS lo, max(date) AS hi FROM l GROUP BY ALL),
grid AS (SELECT s.solution_id, CAST(g.d AS DATE) AS date
         FROM span s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(d))
SELECT g.solution_id, g.date, coalesce(sum(l.hours), 0.0)
FROM grid g LEFT JOIN l ON g.solution_id IS NOT DISTINCT FROM l.solution_id
  AND l.date BETWEEN g.date - INTERVAL 6 DAY AND g.date
GROUP BY g.solution_id, g.date
"""

PERSON_HOURS_REFERENCE_JOIN_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
SELECT v.bbid, v.snapshot_id, v.ref_category, v.ref_name, v.snapshot_name, v.snapshot_status,
       v.snapshot_start, v.snapshot_end, v.engagement_id, v.engagement_name, v.solution_id,
       v.solution_name, v.person_hours, v.exported_at,
       """ + SPRINT_NUMBER_SQL.format(c="v.snapshot_name") + """ AS snapshot_num,
       p.exp_person_hours, p.date, s.sprint_name, s.start_date, s.end_date, s.num_weeks, s.status
FROM valid v JOIN daily p ON v.bbid = p.bbid JOIN sprints s ON v.snapshot_id = s.sprint_id
"""

LATE_EXPORTS_SQL = "WITH " + TYPED_VALID_CTES_SQL + """
SELECT solution_id, count(*), coalesce(sum(person_hours), 0.0),
       max(date_diff('day', snapshot_end, CAST(exported_at AS DATE)))::INT
FROM typed
WHERE snapshot_end IS NOT NULL AND date_diff('day', snapshot_end, CAST(exported_at AS DATE)) > 30
GROUP BY solution_id
"""

SNAPSHOT_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (bbid, snapshot_id, exported_at) * FROM work_items)
SELECT bbid, snapshot_id, exported_at,
       row_number() OVER w::INT AS version, person_hours,
       lag(person_hours) OVER w AS prev_hours,
       CASE WHEN row_number() OVER w = 1 THEN false
            ELSE snapshot_status IS DISTINCT FROM lag(snapshot_status) OVER w END AS status_changed
FROM v WINDOW w AS (PARTITION BY bbid, snapshot_id ORDER BY exported_at)
"""

SNAPSHOT_LATEST_UPSERT_SQL = """
SELECT DISTINCT ON (bbid, snapshot_id) * EXCLUDE (rn),
       count(DISTINCT exported_at) OVER (PARTITION BY bbid, snapshot_id) AS versions
FROM (SELECT *, 0 AS rn FROM work_items)
ORDER BY bbid, snapshot_id, exported_at DESC
"""

EXPORT_QUALITY_DAILY_SQL = "WITH " + TYPED_VALID_CTES_SQL + ", " + QUARANTINE_CTE_SQL + """
, per_day AS (SELECT CAST(exported_at AS DATE) AS day, count(*) AS rows,
                     count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM r GROUP BY ALL),
vers AS (SELECT DISTINCT bbid, snapshot_id, exported_at FROM work_items),
latest AS (SELECT bbid, snapshot_id, max(exported_at) AS m FROM vers GROUP BY ALL),
per_v AS (SELECT CAST(v.exported_at AS DATE) AS day, count(*) AS n,
                 count(*) FILTER (WHERE v.exported_at < l.m) AS superseded
          FROM vers v JOIN latest l USING (bbid, snapshot_id) GROUP BY ALL)
SELECT p.day, p.rows, p.rows - v.n, v.superseded, p.rejected FROM per_day p JOIN per_v v USING (day)
"""

PERSON_HOURS_DAILY_CURRENT_SQL = """
WITH cur AS (
  SELECT DISTINCT ON (bbid, snapshot_id) * FROM work_items ORDER BY bbid, snapshot_id, exported_at DESC
), """ + TYPED_VALID_CTES_SQL.replace("FROM work_items", "FROM cur") + """
SELECT d.bbid, d.snapshot_id, d.date, d.exp_person_hours,
       """ + SPRINT_NUMBER_SQL.format(c="d.snapshot_name") + """, s.sprint_name
FROM daily d JOIN sprints s ON d.snapshot_id = s.sprint_id
"""
