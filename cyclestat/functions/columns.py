"""Column helpers that keep work inside Spark's generated code.

None of these is a Python UDF: each returns a Column expression built from
built-in functions, so Catalyst can fold, push down and code-generate it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates: one- or two-digit day and month, four-digit year.
DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
DAY_FIRST_FORMAT = "d/M/yyyy"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: str | Column) -> Column:
    """Day-first text such as ``1/2/2018`` or ``01/02/2018`` to a date.

    Text in another layout, or naming no real day (``31/02/2018``), gives null.
    """
    c = col_(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, DAY_FIRST_FORMAT))


def compose_timestamp(day: str | Column, hour: str | Column) -> Column:
    """A date at midnight plus a whole number of hours, as timestamp_ntz."""
    day, hour = col_(day), col_(hour)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                hour, F.lit(0), F.lit(0))


def nan_to_null(c: str | Column) -> Column:
    """Floating NaN becomes SQL null, so aggregates and comparisons skip it."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def safe_div(a: Column, b: Column) -> Column:
    """Division that yields null instead of failing on a zero divisor."""
    return F.try_divide(a, b)


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate that is null for a constant side.

    Spark's ``corr`` is NaN or fails on a zero variance; this form is null, and
    it only looks at rows where both sides are present (pairwise complete).
    """
    x, y = col_(x), col_(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def between_incl(c: Column, lo: float, hi: float) -> Column:
    return (c >= lo) & (c <= hi)


def false_if_null(c: Column) -> Column:
    """A condition whose null terms count as false."""
    return F.coalesce(c, F.lit(False))


def flag(c: Column) -> Column:
    """A boolean condition as a 0/1 integer, null counting as 0."""
    return false_if_null(c).cast("int")


def cyclic(c: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*c/period``."""
    angle = c.cast("double") * (2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def is_weekend(ts: str | Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(col_(ts)) >= 5


def seeded_hash(seed: int, *keys: str | Column) -> Column:
    """A reproducible 32-bit number from a seed and a row key.

    The first eight hex digits of ``md5("seed:key...")``: stable across runs,
    partitionings and engines, so seeded draws do not depend on the layout.
    """
    parts = [F.lit(str(seed))] + [col_(k).cast("string") for k in keys]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8), 16, 10).cast("long")
