"""Typed scans of the raw tables the jobs receive.

Every table is read with an explicit schema.  A column that is missing from
the file is an error, never a silent column of nulls; extra columns are
ignored, so Catalyst prunes them from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPRINTS = T.StructType([
    T.StructField("sprint_id", T.LongType()),
    T.StructField("sprint_name", T.StringType()),
    T.StructField("solution_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("num_weeks", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("goal", T.StringType()),
])

WORK_ITEMS = T.StructType([
    T.StructField("bbid", T.LongType()),
    T.StructField("ref_category", T.StringType()),
    T.StructField("ref_name", T.StringType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("snapshot_name", T.StringType()),
    T.StructField("snapshot_status", T.StringType()),
    T.StructField("snapshot_start", T.StringType()),
    T.StructField("snapshot_end", T.StringType()),
    T.StructField("engagement_id", T.LongType()),
    T.StructField("engagement_name", T.StringType()),
    T.StructField("solution_id", T.LongType()),
    T.StructField("solution_name", T.StringType()),
    T.StructField("person_hours", T.DoubleType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

_SHEET_COMMON = [
    T.StructField("pk_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("sprint_id", T.LongType()),
    T.StructField("sprint_num", T.DoubleType()),
    T.StructField("num_weeks", T.DoubleType()),
    T.StructField("num_developers", T.DoubleType()),
    T.StructField("time_spent_value", T.DoubleType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
]

APP_FEATURES = T.StructType(
    _SHEET_COMMON
    + [T.StructField("business_value", T.DoubleType()), T.StructField("tags", T.StringType())]
)

DEV_TASKS = T.StructType(_SHEET_COMMON + [T.StructField("complexity_value", T.DoubleType())])

FOLLOWUP_NOTES = T.StructType([
    T.StructField("bbid", T.LongType()),
    T.StructField("feature_explanation", T.StringType()),
    T.StructField("business_purpose", T.StringType()),
    T.StructField("alt_solutions", T.StringType()),
    T.StructField("followup", T.IntegerType()),
])

WORKBOOKS = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

STOP_TERMS = T.StructType([T.StructField("term", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "sprints": SPRINTS,
    "work_items": WORK_ITEMS,
    "app_features": APP_FEATURES,
    "dev_tasks": DEV_TASKS,
    "workbooks": WORKBOOKS,
    "followup_notes": FOLLOWUP_NOTES,
    "stop_terms": STOP_TERMS,
}


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the schema's columns in order, cast to its types.

    Raises ``ValueError`` naming the columns that ``df`` lacks.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table at ``path`` under an explicit schema."""
    return conform(spark.read.parquet(path), schema, path)


def table_path(folder: str, name: str) -> str:
    """The Parquet file of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    return read_table(spark, table_path(folder, name), SCHEMAS[name])
