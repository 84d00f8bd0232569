"""Sprint capacity allocation over the feature and task sheets, and its KPIs.

A sprint has a capacity of 40 hours per developer.  Each kept sheet row
gets the share of that capacity that its effort points are of the sprint's
points; the hours are then spread evenly over the calendar days of the
row's work interval, and the KPI report weighs each category's value by the
hours it received.

Plan shape: scan both sheets (pruned to the used columns), filter, one
aggregate of effort per sprint joined back to the rows, a narrow explode of
days, and one aggregate per category.  No window holds a whole sprint in one
task, and the only shuffles are keyed by sprint and by category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlens.operators.intervals import spread_daily
from sprintlens.operators.relational import drop_any_null, group_total
from sprintlens.session import job_folder, spread_for_cpu
from sprintlens.sources.csv import csv_sink
from sprintlens.sources.tables import load
from sprintlens.sources.workbook import workbook_items
from sprintlens.functions.scalars import span_days

HOURS_PER_DEVELOPER = 40.0

SHEET_COLUMNS = [
    "pk_id", "title", "sprint_id", "sprint_num", "num_weeks", "num_developers",
    "time_spent_value", "start_date", "end_date", "category_id", "category_name",
]
REQUIRED = ["sprint_id", "sprint_num", "num_weeks", "num_developers", "time_spent_value"]

DAILY_COLUMNS = [
    "dataset", "pk_id", "sprint_id", "num_developers", "time_spent_value", "category_id",
    "category_name", "item_value", "total_time_spent_value", "total_time_spent_hrs",
    "daily_time_spent_hrs", "date",
]

DAILY_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("pk_id", T.LongType()),
    T.StructField("sprint_id", T.LongType()),
    T.StructField("num_developers", T.DoubleType()),
    T.StructField("time_spent_value", T.DoubleType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("item_value", T.DoubleType()),
    T.StructField("total_time_spent_value", T.DoubleType()),
    T.StructField("total_time_spent_hrs", T.DoubleType()),
    T.StructField("daily_time_spent_hrs", T.DoubleType()),
    T.StructField("date", T.DateType()),
])


def sheets(features: DataFrame, tasks: DataFrame) -> DataFrame:
    """Both sheets as one table with ``dataset`` ('feature' or 'task') and ``item_value``.

    ``item_value`` is the feature's business value or the task's complexity.
    Features keep their ``tags``; tasks have none.
    """
    f = features.select(
        F.lit("feature").alias("dataset"), *SHEET_COLUMNS,
        F.col("business_value").alias("item_value"), "tags",
    )
    t = tasks.select(
        F.lit("task").alias("dataset"), *SHEET_COLUMNS,
        F.col("complexity_value").alias("item_value"), F.lit(None).cast("string").alias("tags"),
    )
    return f.unionByName(t)


def load_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``app_features`` and ``dev_tasks`` from ``folder`` as one table."""
    return sheets(spread_for_cpu(load(spark, folder, "app_features")), spread_for_cpu(load(spark, folder, "dev_tasks")))


def kept_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows with every allocation input present and positive effort.

    Repeated rows all stay, as each one books capacity.
    """
    kept = drop_any_null(sheet_rows, REQUIRED)
    return kept.where(F.col("time_spent_value") > 0)


def allocate_capacity(
    kept: DataFrame, hours_per_developer: float = HOURS_PER_DEVELOPER
) -> DataFrame:
    """Give each kept row its share of the sprint's capacity.

    Adds ``total_time_spent_value`` (the sprint's effort over kept rows of the
    same dataset) and ``total_time_spent_hrs`` = effort / sprint effort x
    ``hours_per_developer`` x the row's developer count.  The developer
    count is read per row, so a sprint whose rows disagree sums to a mix.
    """
    out = group_total(kept, ["dataset", "sprint_id"], "time_spent_value", "total_time_spent_value")
    return out.withColumn(
        "total_time_spent_hrs",
        F.col("time_spent_value") / F.col("total_time_spent_value")
        * F.lit(hours_per_developer) * F.col("num_developers"),
    )


def daily_rows(allocated: DataFrame) -> DataFrame:
    """Spread each row's hours over its days; drop zero daily hours.

    Days are whole 24-hour periods from start to end, plus one, and dates
    are the start's calendar date plus 0, 1, ...; reversed or incomplete
    intervals give no rows.
    """
    return spread_daily(
        allocated, "start_date", "end_date", "total_time_spent_hrs",
        "daily_time_spent_hrs", "date", timestamps=True, drop_zero=True,
    ).select(*DAILY_COLUMNS)


def kpi_report(daily: DataFrame) -> DataFrame:
    """Hours-weighted average and density of value per dataset and category.

    ``average`` = sum(daily hours x value) / total hours, and ``density`` =
    sum(value) / total hours over daily rows, so an item's value counts once
    per day.  Null values add nothing but keep their hours; null category
    names are left out; a zero total gives a null KPI.
    """
    v, h = F.col("item_value"), F.col("daily_time_spent_hrs")
    agg = (
        daily.where(F.col("category_name").isNotNull())
        .groupBy("dataset", "category_name")
        .agg(
            F.sum(h).alias("total_hours"),
            F.coalesce(F.sum(h * v), F.lit(0.0)).alias("__weighted"),
            F.coalesce(F.sum(v), F.lit(0.0)).alias("__value"),
        )
    )
    return _as_metrics(agg)


def _as_metrics(agg: DataFrame) -> DataFrame:
    tot = F.col("total_hours")
    wide = agg.select(
        "dataset", "category_name", "total_hours",
        F.when(tot != 0, F.col("__weighted") / tot).alias("average"),
        F.when(tot != 0, F.col("__value") / tot).alias("density"),
    )
    return wide.unpivot(
        ["dataset", "category_name", "total_hours"], ["average", "density"], "metric", "kpi"
    ).select("dataset", "metric", "category_name", "total_hours", "kpi")


def kpi_closed_form(allocated: DataFrame) -> DataFrame:
    """The KPI report computed from whole items, without expanding days.

    An item with d days and h hours contributes h to the hours, h x value to
    the average's numerator and d x value to the density's, which is what
    its d daily rows add up to.
    """
    s, e = F.col("start_date"), F.col("end_date")
    h, v = F.col("total_time_spent_hrs"), F.col("item_value")
    items = allocated.where(
        s.isNotNull() & e.isNotNull() & (e >= s) & (h != 0) & F.col("category_name").isNotNull()
    ).withColumn("__days", span_days(s, e, timestamps=True))
    agg = items.groupBy("dataset", "category_name").agg(
        F.sum(h).alias("total_hours"),
        F.coalesce(F.sum(h * v), F.lit(0.0)).alias("__weighted"),
        F.coalesce(F.sum(v * F.col("__days")), F.lit(0.0)).alias("__value"),
    )
    return _as_metrics(agg)


def capacity_job(
    sheet_rows: DataFrame, out_dir: str, hours_per_developer: float = HOURS_PER_DEVELOPER
) -> dict[str, str]:
    """Run the capacity job and write its three outputs under ``out_dir``.

    Writes the feature and the task daily rows as headed CSV folders and the
    KPI table as Parquet, each replacing any earlier output, and returns
    their paths.  The KPIs come from the allocated items, whose days add up to
    the same sums, so they need no daily rows.
    """
    allocated = allocate_capacity(kept_rows(sheet_rows), hours_per_developer)
    daily = daily_rows(allocated)
    paths = {
        "feature": f"{out_dir}/daily_feature",
        "task": f"{out_dir}/daily_task",
        "kpi": f"{out_dir}/kpi",
    }
    for dataset in ("feature", "task"):
        csv_sink(daily.where(F.col("dataset") == dataset), paths[dataset])
    kpi_closed_form(allocated).write.mode("overwrite").parquet(paths["kpi"])
    return paths


def capacity_kpi_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """KPI report per dataset, metric and category, after writing all job outputs to ``out``."""
    paths = capacity_job(load_sheets(spark, folder), job_folder(spark, "capacity_kpi_report", out))
    return spark.read.parquet(paths["kpi"])


def capacity_kpi_from_workbooks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The same report for the items of the uploaded feature and task workbooks."""
    out = job_folder(spark, "capacity_kpi_from_workbooks", out)
    # The workbooks are parsed once; the job reads their items several times.
    workbook_items(load(spark, folder, "workbooks")).write.mode("overwrite").parquet(f"{out}/items")
    return spark.read.parquet(capacity_job(spark.read.parquet(f"{out}/items"), out)["kpi"])


def capacity_daily_hours(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily allocated hours of every kept feature and task, also written to CSV.

    The days are expanded once, into a Parquet table that the CSV folders are copied from.
    """
    out = job_folder(spark, "capacity_daily_hours", out)
    daily_rows(allocate_capacity(kept_rows(load_sheets(spark, folder)))).write.mode("overwrite").parquet(f"{out}/table")
    daily = spark.read.parquet(f"{out}/table")
    for dataset in ("feature", "task"):
        csv_sink(daily.where(F.col("dataset") == dataset), f"{out}/{dataset}")
    return daily


def item_capacity_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept sheet row's share of its sprint capacity in hours, not spread."""
    allocated = allocate_capacity(kept_rows(load_sheets(spark, folder)))
    return allocated.select(
        "dataset", "pk_id", "sprint_id", "num_developers", "time_spent_value",
        F.col("total_time_spent_value").alias("sprint_effort"),
        F.col("total_time_spent_hrs").alias("item_hours"),
    )


def kpi_closed_form_report(spark: SparkSession, folder: str) -> DataFrame:
    """The capacity KPIs from whole items; equal to the expanded report."""
    return kpi_closed_form(allocate_capacity(kept_rows(load_sheets(spark, folder))))


# The expanded KPI report stated directly in SQL over the two sheets.
CAPACITY_KPI_REPORT_SQL = """
WITH sheets AS (
  SELECT 'feature' AS dataset, sprint_id, sprint_num, num_weeks, num_developers,
         time_spent_value, start_date, end_date, category_name, business_value AS item_value
  FROM app_features
  UNION ALL
  SELECT 'task', sprint_id, sprint_num, num_weeks, num_developers,
         time_spent_value, start_date, end_date, category_name, complexity_value
  FROM dev_tasks
), kept AS (
  SELECT * FROM sheets
  WHERE sprint_id IS NOT NULL
    AND sprint_num IS NOT NULL AND NOT isnan(sprint_num)
    AND num_weeks IS NOT NULL AND NOT isnan(num_weeks)
    AND num_developers IS NOT NULL AND NOT isnan(num_developers)
    AND time_spent_value IS NOT NULL AND NOT isnan(time_spent_value)
    AND time_spent_value > 0
), alloc AS (
  SELECT *, time_spent_value / sum(time_spent_value) OVER (PARTITION BY dataset, sprint_id)
            * 40 * num_developers AS item_hours
  FROM kept
), items AS (
  SELECT *, (epoch_us(end_date) - epoch_us(start_date)) // 86400000000 + 1 AS days
  FROM alloc
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
), daily AS (
  SELECT dataset, category_name, item_value, item_hours / days AS daily_hours
  FROM items, range(0, days) AS r(k)
), kept_daily AS (
  SELECT * FROM daily WHERE daily_hours <> 0 AND category_name IS NOT NULL
), agg AS (
  SELECT dataset, category_name, sum(daily_hours) AS total_hours,
         coalesce(sum(daily_hours * item_value), 0) AS w,
         coalesce(sum(item_value), 0) AS v
  FROM kept_daily GROUP BY dataset, category_name
)
SELECT dataset, 'average' AS metric, category_name, total_hours,
       CASE WHEN total_hours <> 0 THEN w / total_hours END AS kpi FROM agg
UNION ALL
SELECT dataset, 'density', category_name, total_hours,
       CASE WHEN total_hours <> 0 THEN v / total_hours END FROM agg
"""

# Kept, allocated sheet rows as common table expressions (``alloc``), and
# their daily rows (``daily``), shared by the statements below.
ALLOCATED_CTES_SQL = CAPACITY_KPI_REPORT_SQL.split("), items AS (")[0].replace(
    "SELECT *, time_spent_value / sum",
    "SELECT *, sum(time_spent_value) OVER (PARTITION BY dataset, sprint_id) AS sprint_effort,\n"
    "         time_spent_value / sum",
).replace(
    "time_spent_value, start_date, end_date, category_name, business_value AS item_value",
    "time_spent_value, start_date, end_date, category_id, category_name, business_value AS item_value, pk_id, title, tags",
).replace(
    "time_spent_value, start_date, end_date, category_name, complexity_value",
    "time_spent_value, start_date, end_date, category_id, category_name, complexity_value, pk_id, title, NULL",
) + """
), items AS (
  SELECT *, (epoch_us(end_date) - epoch_us(start_date)) // 86400000000 + 1 AS days
  FROM alloc
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
), daily AS (
  SELECT *, item_hours / days AS daily_hours, CAST(start_date AS DATE) + CAST(k AS INTEGER) AS date
  FROM items, range(0, days) AS r(k)
  WHERE item_hours / days <> 0
)
"""

ITEM_CAPACITY_HOURS_SQL = ALLOCATED_CTES_SQL + """
SELECT dataset, pk_id, sprint_id, num_developers, time_spent_value,
       sum(time_spent_value) OVER (PARTITION BY dataset, sprint_id), item_hours
FROM alloc
"""

CAPACITY_DAILY_HOURS_SQL = ALLOCATED_CTES_SQL + """
SELECT dataset, pk_id, sprint_id, num_developers, time_spent_value, category_id, category_name,
       item_value, sprint_effort, item_hours, daily_hours, date
FROM daily
"""

KPI_CLOSED_FORM_SQL = ALLOCATED_CTES_SQL + """
, agg AS (
  SELECT dataset, category_name, sum(item_hours) AS total_hours,
         coalesce(sum(item_hours * item_value), 0) AS w, coalesce(sum(item_value * days), 0) AS v
  FROM items WHERE item_hours <> 0 AND category_name IS NOT NULL GROUP BY ALL
)
SELECT dataset, 'average', category_name, total_hours, CASE WHEN total_hours <> 0 THEN w / total_hours END FROM agg
UNION ALL
SELECT dataset, 'density', category_name, total_hours, CASE WHEN total_hours <> 0 THEN v / total_hours END FROM agg
"""
