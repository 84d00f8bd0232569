"""Row filters, group totals, joins and reshaping.

Group totals are computed as an aggregate joined back to the rows rather
than as a window: a window puts a whole group in one task, while the
aggregate is combined map-side first and the join lets adaptive execution
split a hot key or broadcast a small total table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _present(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def drop_any_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any listed column is null (or NaN for floating columns)."""
    return df.where(reduce(lambda a, b: a & b, [_present(df, c) for c in columns]))


def drop_all_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows only when every listed column is null or NaN."""
    return df.where(reduce(lambda a, b: a | b, [_present(df, c) for c in columns]))


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value is above zero; null and NaN fail the test."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~F.isnan(c) & (c > 0))


def filter_nonzero(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is exactly zero; keep negative and null values."""
    return df.where(~F.col(column).eqNullSafe(F.lit(0)))


def group_total(
    df: DataFrame, keys: list[str], column: str, name: str, agg=F.sum
) -> DataFrame:
    """Attach the group's aggregate of ``column`` to every row as ``name``.

    Rows with a null key get a null total.
    """
    totals = (
        df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(agg(column).alias(name))
    )
    return df.join(totals, on=keys, how="left")


def group_share(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """Each row's fraction of its group's sum of ``column``; null for a zero sum."""
    tmp = f"__{name}_total"
    out = group_total(df, keys, column, tmp)
    return out.withColumn(
        name, F.when(F.col(tmp) != 0, F.col(column) / F.col(tmp))
    ).drop(tmp)


def ordered_concat(
    df: DataFrame, keys: list[str], column: str, order_by: str, sep: str, name: str
) -> DataFrame:
    """One row per group: the non-null values of ``column`` in ``order_by`` order, joined.

    Partial lists are combined map-side before the shuffle.  The result is
    the empty string when every value is null.
    """
    pairs = F.collect_list(
        F.when(F.col(column).isNotNull(), F.struct(F.col(order_by).alias("k"), F.col(column).alias("v")))
    )
    return df.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(pairs), lambda s: s["v"]), sep).alias(name)
    )


def join_full_outer(
    left: DataFrame,
    right: DataFrame,
    on: str,
    right_on: str | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_safe: bool = True,
) -> DataFrame:
    """Full outer join with one merged key column named ``on``.

    Columns present on both sides get ``suffixes``.  With ``null_safe`` a
    null key matches a null key, as a spreadsheet merge does.
    """
    right_on = right_on or on
    lcols = [c for c in left.columns if c != on]
    rcols = [c for c in right.columns if c != right_on]
    clash = set(lcols) & set(rcols)
    lk, rk = f"__l_{on}", f"__r_{right_on}"
    l2 = left.select(
        F.col(on).alias(lk),
        *[F.col(c).alias(c + suffixes[0] if c in clash else c) for c in lcols],
    )
    r2 = right.select(
        F.col(right_on).alias(rk),
        *[F.col(c).alias(c + suffixes[1] if c in clash else c) for c in rcols],
    )
    cond = F.col(lk).eqNullSafe(F.col(rk)) if null_safe else F.col(lk) == F.col(rk)
    joined = l2.join(r2, cond, "full_outer")
    return joined.select(
        F.coalesce(F.col(lk), F.col(rk)).alias(on),
        *[c for c in joined.columns if c not in (lk, rk)],
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key; keys appear once.

    For an outer join the key columns are merged from both sides.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    joined = left.join(r, cond, how)
    merged = [
        (F.coalesce(left[k], F.col(f"__r_{k}")) if how in ("full", "full_outer", "outer", "right", "right_outer") else left[k]).alias(k)
        for k in keys
    ]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
    return joined.select(*merged, *rest)


def split_explode(
    df: DataFrame, column: str, sep: str, position: str = "position", value: str = "value"
) -> DataFrame:
    """One row per piece of ``column`` split on the literal ``sep``.

    Positions are 1-based; empty pieces are kept and nothing is trimmed.
    Rows where ``column`` is null give no rows.
    """
    pieces = F.split(F.col(column), F.lit(_quote_regex(sep)))
    return df.select(
        *[c for c in df.columns], F.posexplode(pieces).alias("__pos", value)
    ).withColumn(position, (F.col("__pos") + 1).cast("int")).drop("__pos")


def split_columns(
    df: DataFrame, column: str, sep: str, width: int, prefix: str
) -> DataFrame:
    """Pieces 1..``width`` of ``column`` in columns ``prefix1..``, padded with nulls."""
    pieces = F.split(F.col(column), F.lit(_quote_regex(sep)))
    return df.select(
        "*", *[F.get(pieces, i).alias(f"{prefix}{i + 1}") for i in range(width)]
    )


def _quote_regex(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
