"""Tables that grow by whole batches: one Parquet folder for each, named by its number.

Writing a batch again replaces it, so a restarted stream may repeat the batch it
had not finished.  Readers see only batches whose write was completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def batch_path(table: str, version: int) -> str:
    return f"{table}/version={version}"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the batches whose write completed (marked ``_SUCCESS``), ascending."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.removeprefix("version=").isdigit() and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            out.append(int(name.removeprefix("version=")))
    return sorted(out)


def write_batch(df: DataFrame, table: str, version: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(table, version))


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all completed batches, with their number as ``version``."""
    versions = committed_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no batch was written to {table}")
    return spark.read.option("basePath", table).parquet(*[batch_path(table, v) for v in versions])
