"""Headed CSV folders, read and written with the same quoting rules.

Quotes inside values are doubled, as spreadsheets expect, and values are
neither trimmed nor re-cased.  A null is written as nothing and an empty
string as ``""``, so the two stay apart when read back.  Spark writes a folder of part files, one per
partition, so the write runs on every executor at once.  The files are gzipped (``.csv.gz``), as the
text of wide rows that differ in a few columns is many times the size of its content; Spark, pandas and
DuckDB read such files like plain ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed, gzipped CSV folder at ``path``, replacing what was there."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path, compression="gzip")


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_markers: tuple[str, ...] = (),
    headers: dict[str, str] | None = None,
    empty_is_null: bool = False,
) -> DataFrame:
    """Read a headed CSV folder or file, binding columns by header name.

    Every column is read as text and then cast to ``schema`` with ``try_cast``
    so that a bad value becomes null instead of failing the job.  Values equal
    to one of ``null_markers`` (for example ``NA``) also become null.
    Columns are chosen by name, so their order in the file does not matter;
    a missing column is an error.  ``headers`` gives the header of a column
    where it is not the column's name.  With ``empty_is_null`` empty text
    becomes null too.
    """
    headers = headers or {}
    # An unquoted empty field is null and a quoted one (``""``) the empty
    # string; the reader tells them apart only when its null marker is a
    # value that never occurs in text, the NUL character.
    raw = spark.read.options(**_OPTIONS).options(nullValue="\u0000", enforceSchema="false").csv(path)
    missing = [f.name for f in schema.fields if headers.get(f.name, f.name) not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{headers.get(f.name, f.name)}`")
        if empty_is_null:
            c = F.nullif(c, F.lit(""))
        if null_markers:
            c = F.when(c.isin(*null_markers), F.lit(None)).otherwise(c)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(cols)
