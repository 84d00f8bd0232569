"""Closed date intervals: spreading amounts over days and measuring daily load.

An interval ``[start, end]`` covers every calendar day from start to end,
weekends included.  Reversed or incomplete intervals cover nothing.

Expansion is a narrow ``explode`` with no shuffle.  Load per key and day is
computed by first collapsing intervals that share key, start and end (rows
of one sprint usually do), so only distinct intervals are expanded and the
shuffle carries partial sums, whatever the skew of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.functions.scalars import span_days


def day_sequence(start: Column, end: Column, timestamps: bool = False) -> Column:
    """Array of the calendar days of ``[start, end]``; empty when reversed or null.

    For timestamps the days are the start's calendar date plus 0, 1, ...,
    for as many whole 24-hour periods as the interval spans, plus one.
    """
    first = F.to_date(start)
    days = span_days(start, end, timestamps)
    return F.when(
        start.isNotNull() & end.isNotNull() & (end >= start),
        F.sequence(first, F.date_add(first, days - 1)),
    ).otherwise(F.array().cast("array<date>"))


def explode_days(
    df: DataFrame, start: str, end: str, date_col: str = "date", timestamps: bool = False
) -> DataFrame:
    """One row per calendar day of each row's interval, with all its columns."""
    return df.withColumn(
        date_col, F.explode(day_sequence(F.col(start), F.col(end), timestamps))
    )


def spread_daily(
    df: DataFrame,
    start: str,
    end: str,
    amount: str,
    rate_col: str,
    date_col: str = "date",
    timestamps: bool = False,
    drop_zero: bool = True,
) -> DataFrame:
    """Divide ``amount`` evenly over the days of each row's interval.

    Adds ``rate_col`` (amount / days) and ``date_col``; rows with reversed or
    missing dates give no rows, and zero rates are dropped when ``drop_zero``.
    """
    s, e = F.col(start), F.col(end)
    out = df.where(s.isNotNull() & e.isNotNull() & (e >= s)).withColumn(
        rate_col, F.col(amount) / span_days(s, e, timestamps)
    )
    if drop_zero:
        out = out.where(~F.col(rate_col).eqNullSafe(F.lit(0.0)))
    return explode_days(out, start, end, date_col, timestamps)


def interval_load(
    df: DataFrame,
    keys: list[str],
    start: str,
    end: str,
    rate: str,
    date_col: str = "date",
    hours: str = "hours",
    count: str | None = None,
    timestamps: bool = False,
) -> DataFrame:
    """Sum of ``rate`` (and optionally the number of rows) per key and covered day.

    Identical intervals of a key are collapsed before expansion, so a key that
    holds a third of all rows still expands only its distinct intervals.
    """
    s, e = F.col(start), F.col(end)
    aggs = [F.sum(rate).alias("__rate")]
    if count:
        aggs.append(F.count(F.lit(1)).alias("__n"))
    distinct = (
        df.where(s.isNotNull() & e.isNotNull() & (e >= s))
        .groupBy(*keys, start, end)
        .agg(*aggs)
    )
    daily = explode_days(distinct, start, end, date_col, timestamps)
    out_aggs = [F.sum("__rate").alias(hours)]
    if count:
        out_aggs.append(F.sum("__n").alias(count))
    return daily.groupBy(*keys, date_col).agg(*out_aggs)


def date_bounds(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row: the earliest ``start`` as ``lo`` and the latest ``end`` as ``hi``."""
    return df.agg(F.min(start).alias("lo"), F.max(end).alias("hi"))


def calendar_grid(keys_df: DataFrame, bounds: DataFrame, date_col: str = "date") -> DataFrame:
    """Every row of ``keys_df`` with every day from ``lo`` to ``hi``.

    ``bounds`` is the single row of :func:`date_bounds`; its two dates are
    read once and each key row explodes its own run of days.
    """
    row = bounds.first()
    lo, hi = (row["lo"], row["hi"]) if row is not None else (None, None)
    if lo is None or hi is None or hi < lo:
        return keys_df.select(*keys_df.columns, F.lit(None).cast("date").alias(date_col)).limit(0)
    return keys_df.select(
        *keys_df.columns, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(date_col)
    )


def point_in_interval(
    points: DataFrame,
    intervals: DataFrame,
    point_id: list[str],
    keys: list[str],
    point_date: str,
    start: str,
    end: str,
    measures: dict[str, Column],
    bucket_days: int = 32,
) -> DataFrame:
    """For each point, aggregate ``measures`` over same-key intervals covering its day.

    Intervals with equal key, start and end are first collapsed with the
    measures' partial form, then each distinct interval is listed once per
    ``bucket_days``-day bucket it touches.  A point lies in exactly one bucket,
    so the equi-join on key and bucket, filtered by ``start <= day <= end``,
    meets each covering interval exactly once, with no pairs formed outside a
    bucket.  ``measures`` maps output names to aggregate columns over the
    collapsed intervals (e.g. ``F.sum("rate_sum")``).  Points keep every
    column; a point with no interval gets null measures.  ``point_id`` names
    columns that identify a point uniquely.
    """
    b = F.lit(bucket_days)
    s, e = F.col(start), F.col(end)
    iv = intervals.where(s.isNotNull() & e.isNotNull() & (e >= s)).withColumn(
        "__bucket",
        F.explode(
            F.sequence(
                F.floor(F.unix_date(s) / b), F.floor(F.unix_date(e) / b)
            )
        ),
    )
    pid = [F.col(c).alias(f"__pid_{c}") for c in point_id]
    pid_names = [f"__pid_{c}" for c in point_id]
    pt_keys = points.select(
        *pid, *keys, point_date, F.floor(F.unix_date(F.col(point_date)) / b).alias("__bucket")
    )
    cond = [pt_keys[k] == iv[k] for k in keys] + [
        pt_keys["__bucket"] == iv["__bucket"],
        iv[start] <= pt_keys[point_date],
        pt_keys[point_date] <= iv[end],
    ]
    matched = (
        pt_keys.alias("p")
        .join(iv.alias("i"), cond, "inner")
        .groupBy(*[F.col(f"p.{c}").alias(c) for c in pid_names])
        .agg(*[m.alias(n) for n, m in measures.items()])
    )
    cond_back = [points[c] == matched[f"__pid_{c}"] for c in point_id]
    return points.join(matched, cond_back, "left").drop(*pid_names)


def overlapping_pairs(
    df: DataFrame,
    id_col: str,
    keys: list[str],
    start: str,
    end: str,
    bucket_days: int = 32,
) -> DataFrame:
    """Unordered pairs of same-key rows whose closed ranges overlap.

    Two ranges overlap when each starts on or before the other's end.  The
    later start of an overlapping pair lies inside the other range, so each
    row's start is probed, as a point, against the bucketed ranges of its
    key; ties on equal starts are broken by id so that each pair is found
    once.  Only rows sharing a key and a bucket are compared.  Returns
    ``keys``, ``id_a < id_b`` and ``overlap_days``.
    """
    b = F.lit(bucket_days)
    rows = df.select(F.col(id_col).alias("__id"), *keys, F.col(start).alias("__s"), F.col(end).alias("__e"))
    ranges = rows.where(F.col("__s") <= F.col("__e")).withColumn(
        "__bucket",
        F.explode(F.sequence(F.floor(F.unix_date("__s") / b), F.floor(F.unix_date("__e") / b))),
    )
    probes = rows.withColumn("__bucket", F.floor(F.unix_date("__s") / b))
    p, r = probes.alias("p"), ranges.alias("r")
    cond = [F.col(f"p.{k}") == F.col(f"r.{k}") for k in keys] + [
        F.col("p.__bucket") == F.col("r.__bucket"),
        F.col("r.__s") <= F.col("p.__s"),
        F.col("p.__s") <= F.col("r.__e"),
        F.col("r.__s") <= F.col("p.__e"),
        (F.col("r.__s") < F.col("p.__s")) | (F.col("r.__id") < F.col("p.__id")),
    ]
    pairs = p.join(r, cond, "inner")
    return pairs.select(
        *[F.col(f"p.{k}").alias(k) for k in keys],
        F.least("p.__id", "r.__id").alias(f"{id_col}_a"),
        F.greatest("p.__id", "r.__id").alias(f"{id_col}_b"),
        (F.datediff(F.least("p.__e", "r.__e"), F.greatest("p.__s", "r.__s")) + 1).cast("int").alias("overlap_days"),
    )
