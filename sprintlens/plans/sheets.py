"""More questions over the feature and task sheets: rankings, months, tags, names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.functions.scalars import span_days
from sprintlens.operators.intervals import explode_days
from sprintlens.operators.relational import ordered_concat, split_explode
from sprintlens.plans import capacity
from sprintlens.sources.tables import load

TAG_SEPARATOR = "; "
TAG_COLUMNS = 5

# White space stripped from the ends of names and tags: the ASCII controls
# and separators and the Unicode space characters.
STRIP_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"


def strip_space(c) -> F.Column:
    """``c`` without leading and trailing white space."""
    return F.regexp_replace(c, f"^{STRIP_CLASS}+|{STRIP_CLASS}+$", "")


def _allocated(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.allocate_capacity(capacity.kept_rows(capacity.load_sheets(spark, folder)))


def top_categories_by_density(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per sheet, the ``k`` categories with the highest value density per hour."""
    kpi = capacity.kpi_report(capacity.daily_rows(_allocated(spark, folder)))
    dens = kpi.where((F.col("metric") == "density") & F.col("kpi").isNotNull())
    # One row per category: the ranked table is tiny, so a window is fine.
    w = Window.partitionBy("dataset").orderBy(F.desc("kpi"), F.asc("category_name"))
    return dens.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "dataset", "rank", "category_name", "kpi", "total_hours"
    )


def category_kpi_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Feature average and density KPIs per category and calendar month."""
    daily = capacity.daily_rows(_allocated(spark, folder).where(F.col("dataset") == "feature"))
    h, v = F.col("daily_time_spent_hrs"), F.col("item_value")
    agg = (
        daily.where(F.col("category_name").isNotNull())
        .groupBy("category_name", F.trunc("date", "month").alias("month"))
        .agg(
            F.sum(h).alias("total_hours"),
            F.coalesce(F.sum(h * v), F.lit(0.0)).alias("__w"),
            F.coalesce(F.sum(v), F.lit(0.0)).alias("__v"),
        )
    )
    tot = F.col("total_hours")
    return agg.select(
        "category_name", "month", "total_hours",
        F.when(tot != 0, F.col("__w") / tot).alias("average"),
        F.when(tot != 0, F.col("__v") / tot).alias("density"),
    )


def sprint_daily_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated feature and task hours per sprint and calendar day.

    Items of one sprint with the same interval are summed before their days
    are expanded.
    """
    alloc = _allocated(spark, folder)
    s, e = F.col("start_date"), F.col("end_date")
    rated = alloc.where(s.isNotNull() & e.isNotNull() & (e >= s)).withColumn(
        "__rate", F.col("total_time_spent_hrs") / span_days(s, e, timestamps=True)
    ).where(F.col("__rate") != 0)
    of = lambda dataset: F.sum(F.when(F.col("dataset") == dataset, F.col("__rate")).otherwise(0.0))
    items = rated.groupBy("sprint_id", "start_date", "end_date").agg(of("feature").alias("__f"), of("task").alias("__t"))
    days = explode_days(items, "start_date", "end_date", "date", timestamps=True)
    out = days.groupBy("sprint_id", "date").agg(F.sum("__f").alias("feature_hours"), F.sum("__t").alias("task_hours"))
    return out.select("*", (F.col("feature_hours") + F.col("task_hours")).alias("total_hours"))


def sprint_effort_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet and sprint: kept rows, effort, hours and the typed developer counts."""
    alloc = _allocated(spark, folder)
    return alloc.groupBy("dataset", "sprint_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("time_spent_value").alias("effort"),
        F.sum("total_time_spent_hrs").alias("hours"),
        F.min("num_developers").alias("developers_min"),
        F.max("num_developers").alias("developers_max"),
    )


def category_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category names that differ only by case or surrounding white space."""
    names = capacity.load_sheets(spark, folder).select("category_name").where(
        F.col("category_name").isNotNull()
    )
    # Count rows per raw spelling first, so the grouping by normal form sees
    # one row per spelling.
    spellings = names.groupBy("category_name").agg(F.count(F.lit(1)).alias("__rows"))
    grouped = spellings.groupBy(F.lower(strip_space("category_name")).alias("canonical")).agg(
        F.array_sort(F.collect_list("category_name")).alias("variants"),
        F.sum("__rows").alias("rows"),
    )
    return grouped.where(F.size("variants") >= 2).select("canonical", "variants", F.col("rows").cast("long"))


def sprint_feature_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per sprint, the feature titles in id order joined with `` | ``."""
    feats = load(spark, folder, "app_features").where(F.col("sprint_id").isNotNull())
    counts = feats.groupBy("sprint_id").agg(F.count(F.lit(1)).alias("features"))
    digest = ordered_concat(feats, ["sprint_id"], "title", "pk_id", " | ", "digest")
    return counts.join(digest, "sprint_id").select("sprint_id", "features", "digest")


def tag_pieces(features: DataFrame) -> DataFrame:
    """One row per ``"; "``-separated piece of each feature's tags, 1-based."""
    return split_explode(
        features.where(F.col("tags").isNotNull()), "tags", TAG_SEPARATOR, "position", "tag"
    )


def feature_tags_exploded(spark: SparkSession, folder: str) -> DataFrame:
    """Tag pieces of every feature row, kept exactly as written."""
    return tag_pieces(load(spark, folder, "app_features").select("pk_id", "tags")).select(
        "pk_id", "position", "tag"
    )


def feature_tag_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Feature tags in five positional columns padded with nulls, and the piece count."""
    feats = load(spark, folder, "app_features").select("pk_id", "tags")
    pieces = F.split(F.col("tags"), F.lit(TAG_SEPARATOR))
    return feats.select(
        "pk_id",
        *[F.get(pieces, i).alias(f"tag_{i + 1}") for i in range(TAG_COLUMNS)],
        F.when(F.col("tags").isNull(), F.lit(0)).otherwise(F.size(pieces)).cast("int").alias("piece_count"),
    )


def tag_effort_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated feature hours and hours-weighted business value per tag.

    Pieces are stripped of surrounding white space, empty ones ignored, and a
    tag counts once per row however often the row repeats it.
    """
    feats = _allocated(spark, folder).where(F.col("dataset") == "feature")
    pieces = F.split(F.col("tags"), F.lit(TAG_SEPARATOR))
    tags = F.array_distinct(F.filter(F.transform(pieces, strip_space), lambda t: t != F.lit("")))
    rows = feats.where(F.col("tags").isNotNull()).select(
        F.explode(tags).alias("tag"),
        F.col("total_time_spent_hrs").alias("h"),
        F.col("item_value").alias("v"),
    )
    agg = rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("features"),
        F.sum("h").alias("hours"),
        F.coalesce(F.sum(F.col("h") * F.col("v")), F.lit(0.0)).alias("__w"),
    )
    return agg.select(
        "tag", "features", "hours", F.when(F.col("hours") != 0, F.col("__w") / F.col("hours")).alias("avg_value")
    )


# ---------------------------------------------------------------- SQL statements of the same jobs
from sprintlens.plans.capacity import ALLOCATED_CTES_SQL, CAPACITY_KPI_REPORT_SQL

TOP_CATEGORIES_BY_DENSITY_SQL = """
WITH k AS (""" + CAPACITY_KPI_REPORT_SQL + """)
SELECT dataset, rank::INT, category_name, kpi, total_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY kpi DESC, category_name) AS rank
  FROM k WHERE metric = 'density' AND kpi IS NOT NULL) WHERE rank <= 5
"""

CATEGORY_KPI_BY_MONTH_SQL = ALLOCATED_CTES_SQL + """
, agg AS (
  SELECT category_name, CAST(date_trunc('month', date) AS DATE) AS month, sum(daily_hours) AS t,
         coalesce(sum(daily_hours * item_value), 0) AS w, coalesce(sum(item_value), 0) AS v
  FROM daily WHERE dataset = 'feature' AND category_name IS NOT NULL GROUP BY ALL
)
SELECT category_name, month, t, CASE WHEN t <> 0 THEN w / t END, CASE WHEN t <> 0 THEN v / t END FROM agg
"""

SPRINT_DAILY_CAPACITY_SQL = ALLOCATED_CTES_SQL + """
SELECT sprint_id, date,
       coalesce(sum(daily_hours) FILTER (WHERE dataset = 'feature'), 0.0) AS f,
       coalesce(sum(daily_hours) FILTER (WHERE dataset = 'task'), 0.0) AS t,
       coalesce(sum(daily_hours) FILTER (WHERE dataset = 'feature'), 0.0)
         + coalesce(sum(daily_hours) FILTER (WHERE dataset = 'task'), 0.0)
FROM daily GROUP BY ALL
"""

SPRINT_EFFORT_TOTALS_SQL = ALLOCATED_CTES_SQL + """
SELECT dataset, sprint_id, count(*), sum(time_spent_value), sum(item_hours),
       min(num_developers), max(num_developers)
FROM alloc GROUP BY ALL
"""

CATEGORY_NAME_VARIANTS_SQL = """
WITH n AS (SELECT category_name AS c FROM app_features WHERE category_name IS NOT NULL
           UNION ALL SELECT category_name FROM dev_tasks WHERE category_name IS NOT NULL)
SELECT lower(trim(c, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS canonical,
       list_sort(list_distinct(list(c))), count(*)
FROM n GROUP BY ALL HAVING count(DISTINCT c) >= 2
"""

SPRINT_FEATURE_DIGEST_SQL = """
SELECT sprint_id, count(*), coalesce(string_agg(title, ' | ' ORDER BY pk_id), '')
FROM app_features WHERE sprint_id IS NOT NULL GROUP BY sprint_id
"""

FEATURE_TAGS_EXPLODED_SQL = """
SELECT pk_id, (generate_subscripts(string_split(tags, '; '), 1))::INT, unnest(string_split(tags, '; '))
FROM app_features WHERE tags IS NOT NULL
"""

FEATURE_TAG_COLUMNS_SQL = """
SELECT pk_id, s[1], s[2], s[3], s[4], s[5], CASE WHEN tags IS NULL THEN 0 ELSE len(s) END::INT
FROM (SELECT pk_id, tags, string_split(tags, '; ') AS s FROM app_features)
"""

TAG_EFFORT_HOURS_SQL = ALLOCATED_CTES_SQL + """
, t AS (
  SELECT item_hours, item_value,
         list_distinct(list_filter(list_transform(string_split(tags, '; '),
           lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda x: x <> '')) AS tl
  FROM alloc WHERE dataset = 'feature' AND tags IS NOT NULL
), e AS (SELECT unnest(tl) AS tag, item_hours, item_value FROM t)
SELECT tag, count(*), sum(item_hours),
       CASE WHEN sum(item_hours) <> 0 THEN coalesce(sum(item_hours * item_value), 0) / sum(item_hours) END
FROM e GROUP BY tag
"""
