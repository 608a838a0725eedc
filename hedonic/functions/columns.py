"""Small column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    """Accept a name or a Column; names are quoted so odd names resolve literally."""
    if isinstance(c, Column):
        return c
    return F.col(f"`{c}`")


def flag(condition: Column) -> Column:
    """1 when ``condition`` holds, 0 when it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def clamp_unit(c: Column) -> Column:
    """Clamp to [-1, 1] keeping null as null (``least``/``greatest`` would drop it)."""
    return (F.when(c > 1.0, F.lit(1.0))
            .when(c < -1.0, F.lit(-1.0))
            .otherwise(c))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation aggregate that never raises.

    covar / (stddev * stddev) over the rows where both are known, with
    ``try_divide``: a zero-variance side or fewer than two rows gives null,
    where ``corr`` would raise under ANSI mode.  Spark
    merges the moments with the numerically stable pairwise update, and the
    result is clamped because rounding can overshoot +-1.
    """
    x, y = col(x), col(y)
    # Zero variance is decided exactly: a long aggregation can leave a
    # constant column's deviation at rounding noise instead of 0.
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return clamp_unit(F.when(varies, F.try_divide(F.covar_samp(x, y),
                                                  F.stddev_samp(xs) * F.stddev_samp(ys))))


def pct_change(new: Column, old: Column) -> Column:
    """100 * (new - old) / old; null when either is null or ``old`` is 0."""
    return F.try_divide((new - old) * 100.0, F.when(old != 0, old))


def sale_day(date_text: str | Column) -> Column:
    """Sale day as a date from the ``YYYYMMDDT000000`` text (characters 1-8)."""
    return F.try_to_date(F.substring(col(date_text), 1, 8), "yyyyMMdd")


def sale_month(date_text: str | Column) -> Column:
    """Sale month as ``YYYY-MM`` text from the ``YYYYMMDD...`` date text."""
    d = col(date_text)
    return F.concat(F.substring(d, 1, 4), F.lit("-"), F.substring(d, 5, 2))


def sale_year(date_text: str | Column) -> Column:
    """Sale year as an integer from the first four characters of the date text."""
    return F.substring(col(date_text), 1, 4).try_cast("int")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (negative when reversed)."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(3_600_000_000.0)


def normalize_name(c: str | Column) -> Column:
    """Trim, collapse inner white space to one blank and fold to lower case.

    Accents are kept, so names that differ only by an accent stay apart.
    """
    collapsed = F.regexp_replace(col(c), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"(?U)^\s+|\s+$", ""))


def strip_white(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware), keep case."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")
