"""Read a folder of Excel workbooks (.xlsx), one sheet by name, in parallel.

Spark lists the files with the ``binaryFile`` source and each workbook is
parsed on an executor with ``zipfile`` and ``xml.etree`` inside
``mapInPandas``; a workbook cannot be split, so parallelism comes from the
number of files.  The first row of the sheet holds the headers; headers are
matched to the schema's columns by a normalised name (lower case, runs of
other characters as ``_``) or by an explicit mapping.  Shared and inline
strings, skipped cells, booleans, error cells and the 1900 and 1904 date
systems are handled; the schema's date and timestamp columns are read from
day serial numbers.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlens.session import ship_package, spread_for_cpu
from sprintlens.sources.tables import APP_FEATURES, DEV_TASKS, load

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)
SOURCE_COLUMN = "source_file"
ITEM_SHEET = "Sheet1"
#: Headers whose normalised form is not the column's name.
ITEM_HEADERS = {"complexityvalue": "complexity_value"}
_SHARED = [f for f in DEV_TASKS.fields if f.name != "complexity_value"]
ITEMS = T.StructType([
    T.StructField("workbook_id", T.LongType()), T.StructField("dataset", T.StringType()), *_SHARED,
    T.StructField("item_value", T.DoubleType()), T.StructField("tags", T.StringType()),
])


def header_key(name: str) -> str:
    """Normalised header: lower case, runs of non-alphanumerics as one ``_``."""
    return re.sub(r"[^a-z0-9]+", "_", str(name).strip().lower()).strip("_")


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _text(el) -> str:
    """Text of a string item; ``_xHHHH_`` escapes stand for the characters XML cannot hold."""
    raw = "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), raw)


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> tuple[str | None, bool]:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rid = None
    for s in wb.iter(f"{{{NS['m']}}}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{{{NS['r']}}}id")
    if rid is None:
        return None, date1904
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{NS['pr']}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return (target if target.startswith("xl/") else f"xl/{target}"), date1904
    return None, date1904


def read_sheet(content: bytes, sheet: str) -> tuple[list[str], list[list], bool]:
    """Headers, data rows (raw cell values, None for empty) and the date system of one sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        path, date1904 = _sheet_path(zf, sheet)
        if path is None:
            return [], [], date1904
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", NS)]
        root = ET.fromstring(zf.read(path))
    rows = []
    for row in root.iter(f"{{{NS['m']}}}row"):
        cells = {}
        for i, c in enumerate(row.findall("m:c", NS)):
            ref = c.get("r")
            idx = _column_index(ref) if ref else i
            kind = c.get("t", "n")
            v = c.find("m:v", NS)
            if kind == "inlineStr":
                isel = c.find("m:is", NS)
                cells[idx] = _text(isel) if isel is not None else None
            elif v is None or v.text is None:
                cells[idx] = None
            elif kind == "s":
                cells[idx] = shared[int(v.text)]
            elif kind in ("str", "d"):
                cells[idx] = v.text
            elif kind == "b":
                cells[idx] = v.text == "1"
            elif kind == "e":
                cells[idx] = None
            else:
                cells[idx] = float(v.text)
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    if not rows:
        return [], [], date1904
    return [str(h) if h is not None else "" for h in rows[0]], rows[1:], date1904


def _convert(value, dtype: T.DataType, date1904: bool):
    if value is None:
        return None
    epoch = EPOCH_1904 if date1904 else EPOCH_1900
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        if isinstance(value, str):
            try:
                stamp = dt.datetime.fromisoformat(value)
            except ValueError:  # a remark in place of a date
                return None
        else:
            # A serial holds no more than milliseconds reliably; beyond them, whole days would not come out whole.
            stamp = epoch + dt.timedelta(milliseconds=round(float(value) * 86_400_000))
        return stamp.date() if isinstance(dtype, T.DateType) else stamp
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(round(float(value))) if not isinstance(value, str) else int(value)
    if isinstance(dtype, T.DoubleType):
        return float(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def _parser(sheet: str, schema: T.StructType, mapping: dict[str, str]):
    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                headers, rows, date1904 = read_sheet(bytes(content), sheet)
                names = [mapping.get(h, header_key(h)) for h in headers]
                pos = {n: i for i, n in enumerate(names)}
                missing = [f.name for f in schema.fields if f.name not in pos]
                if headers and missing:
                    raise ValueError(f"{path}: sheet {sheet!r} lacks columns {missing}")
                out = {f.name: [] for f in schema.fields}
                for row in rows:
                    if all(v is None for v in row):
                        continue
                    for f in schema.fields:
                        i = pos[f.name]
                        out[f.name].append(_convert(row[i] if i < len(row) else None, f.dataType, date1904))
                frame = pd.DataFrame(out, columns=[f.name for f in schema.fields])
                frame[SOURCE_COLUMN] = path
                yield frame

    return parse


def _items(batches):
    for batch in batches:
        for workbook_id, content in zip(batch["workbook_id"], batch["content"]):
            headers, rows, date1904 = read_sheet(bytes(content), ITEM_SHEET)
            names = [ITEM_HEADERS.get(header_key(h), header_key(h)) for h in headers]
            feature = "business_value" in names
            schema = APP_FEATURES if feature else DEV_TASKS
            missing = [f.name for f in schema.fields if f.name not in names]
            if headers and missing:
                raise ValueError(f"workbook {workbook_id}: sheet {ITEM_SHEET!r} lacks columns {missing}")
            rows = [row for row in rows if any(v is not None for v in row)]
            if not rows:
                continue
            out = {}
            for field in schema.fields:
                at = names.index(field.name)
                out[field.name] = [_convert(row[at] if at < len(row) else None, field.dataType, date1904) for row in rows]
            out["item_value"] = out.pop("business_value" if feature else "complexity_value")
            out |= {"workbook_id": [workbook_id] * len(rows), "dataset": ["feature" if feature else "task"] * len(rows)}
            out.setdefault("tags", [None] * len(rows))
            yield pd.DataFrame({f.name: out[f.name] for f in ITEMS.fields})


def workbook_items(workbooks: DataFrame) -> DataFrame:
    """The items of uploaded feature and task workbooks (``workbook_id``, ``content``), one row for each.

    A workbook with a business value column holds features, any other tasks.
    Dates typed as ISO text count; other text in a date column is missing.
    """
    ship_package(workbooks.sparkSession)
    return spread_for_cpu(workbooks).select("workbook_id", "content").mapInPandas(_items, ITEMS)


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of the workbook table in ``folder``, features and tasks alike."""
    return workbook_items(load(spark, folder, "workbooks"))


def read_workbooks(
    spark: SparkSession,
    folder: str,
    sheet: str,
    schema: T.StructType,
    headers: dict[str, str] | None = None,
    pattern: str = "*.xlsx",
) -> DataFrame:
    """Rows of sheet ``sheet`` from every workbook matching ``pattern`` in ``folder``.

    Returns the schema's columns plus ``source_file``.  ``headers`` maps
    workbook headers to column names where the normalised header differs.
    A workbook without the sheet contributes no rows; a sheet that lacks a
    schema column is an error.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    files = files.repartition(max(1, spark.sparkContext.defaultParallelism), "path")
    out_schema = T.StructType(schema.fields + [T.StructField(SOURCE_COLUMN, T.StringType())])
    parsed = files.select("path", "content").mapInPandas(_parser(sheet, schema, headers or {}), out_schema)
    return parsed.select(*[F.col(f.name) for f in out_schema.fields])
