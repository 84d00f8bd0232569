"""Typed table scans and CSV folders written and read back."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from sprintlens.sources.csv import csv_scan, csv_sink
from sprintlens.sources.tables import SCHEMAS, conform, load


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("s", T.StringType()),
        T.StructField("x", T.DoubleType()), T.StructField("d", T.DateType()),
    ])
    rows = [
        (1, 'quote " inside, and comma', 1.5, dt.date(2020, 2, 29)),
        (2, "line\nbreak", -0.0001, None),
        (3, "", None, dt.date(1999, 12, 31)),
        (4, None, 1e300, dt.date(2099, 12, 31)),
        (5, "  padded  ", 3.0, dt.date(2018, 1, 1)),
    ]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    csv_sink(df, path)
    csv_sink(df, path)  # a rerun replaces, never appends
    back = csv_scan(spark, path, schema)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_csv_folder_of_alike_rows_takes_little_room(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id", "'a category and a sprint name that every row repeats' AS name")
    csv_sink(df, str(tmp_path / "out"))
    text = df.selectExpr("sum(length(id) + length(name) + 2)").first()[0]
    assert sum(f.stat().st_size for f in (tmp_path / "out").iterdir()) < text / 5
    assert spark.read.csv(str(tmp_path / "out"), header=True, schema=df.schema).exceptAll(df).count() == 0


def test_csv_scan_selects_by_name_and_maps_markers(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("b,a\nNA,1\n2,x\n")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    got = {tuple(r) for r in csv_scan(spark, str(path), schema, null_markers=("NA",)).collect()}
    assert got == {(1, None), (None, 2)}


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "bbid long")
    with pytest.raises(ValueError):
        conform(df, SCHEMAS["work_items"])


def test_tables_load_with_declared_types(spark, sf0001):
    for name, schema in SCHEMAS.items():
        assert load(spark, sf0001, name).schema == schema
