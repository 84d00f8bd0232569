"""What the corpus operators share: table scans, written intermediate tables, word rules."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.session import output_path, ship_package, spread_for_cpu
from sprintlens.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
#: A run of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, spread over the cores when it is a small file."""
    ship_package(spark)
    return spread_for_cpu(spark.read.parquet(table_path(folder, name)))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    return F.translate(text, UPPER, LOWER)
