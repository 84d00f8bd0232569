"""Scalar column expressions for dates, hours and sprint names.

All of these are native Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: Column | str) -> Column:
    """Text to a date only when it is exactly a valid ``yyyy-MM-dd`` date.

    Anything else, including blank text, other layouts, surrounding spaces and
    impossible days such as ``2018-02-30``, gives null.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def nan_to_null(x: Column | str) -> Column:
    """NaN means missing: turn it into SQL null, keep every other value."""
    return F.nanvl(_col(x), F.lit(None).cast("double"))


def whole_days(start: Column | str, end: Column | str, timestamps: bool = False) -> Column:
    """Whole days from ``start`` to ``end``.

    Dates use ``datediff``.  With ``timestamps=True`` the count is of whole
    24-hour periods, so 10:00 to 09:00 two days later is one day, not two.
    """
    s, e = _col(start), _col(end)
    if timestamps:
        return F.extract(F.lit("DAY"), e - s).cast("int")  # an interval knows no time zone
    return F.datediff(e, s)


def span_days(start: Column | str, end: Column | str, timestamps: bool = False) -> Column:
    """Days of the closed interval: whole days from start to end, plus one."""
    return whole_days(start, end, timestamps) + F.lit(1)


def daily_rate(
    amount: Column | str, start: Column | str, end: Column | str, timestamps: bool = False
) -> Column:
    """``amount`` spread evenly over the days of ``[start, end]``.

    Null when either end is missing or the interval is reversed, so a bad
    interval never divides by zero.
    """
    s, e = _col(start), _col(end)
    return F.when(e >= s, F.try_divide(_col(amount), span_days(s, e, timestamps)))


def sprint_number(name: Column | str) -> Column:
    """The sprint number written in a sprint name, as a double.

    The name is lower-cased and the first ``sprint`` followed by one space is
    taken.  The number is the longest run of digits, an optional dot and
    digits right after that space.  No such ``sprint`` gives 0.0; an empty
    number or a lone dot gives null, as does a null name.
    ``Rel2 sprint 13.3 wrap`` gives 13.3, ``sprint 13.`` 13.0, ``sprint7`` 0.0.
    """
    lowered = F.lower(_col(name))
    digits = F.regexp_extract(lowered, r"sprint ([0-9]*\.?[0-9]*)", 1)
    return (
        F.when(lowered.isNull(), F.lit(None).cast("double"))
        .when(~lowered.contains("sprint "), F.lit(0.0))
        .otherwise(digits.try_cast("double"))
    )
