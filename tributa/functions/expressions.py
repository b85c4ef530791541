"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Conversions that may fail use the ``try_`` forms: with ANSI mode on,
one bad value would otherwise fail the whole job instead of one record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YES, NO = "S", "N"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_digits(anticipo: str | Column) -> Column:
    """First six characters of a period text (``YYYYMM`` possibly followed by more)."""
    return F.substring(col(anticipo), 1, 6)


def is_six_digits(text: str | Column) -> Column:
    """True when the text is exactly six ASCII digits; NULL stays NULL."""
    return col(text).rlike("^[0-9]{6}$")


def valid_period(anticipo: str | Column) -> Column:
    """True when the first six characters are digits with a month 01–12."""
    p = period_digits(anticipo)
    month = F.substring(p, 5, 2)
    return is_six_digits(p) & (month >= F.lit("01")) & (month <= F.lit("12"))


def period_year(anticipo: str | Column) -> Column:
    return period_digits(anticipo).substr(1, 4).try_cast("int")


def period_month(anticipo: str | Column) -> Column:
    return period_digits(anticipo).substr(5, 2).try_cast("int")


def period_start_date(anticipo: str | Column) -> Column:
    """First day of the period ``YYYYMM`` as a date; NULL when not a valid period."""
    p = period_digits(anticipo)
    return F.when(valid_period(anticipo), F.try_to_date(F.concat(p, F.lit("01")), "yyyyMMdd"))


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one across years."""
    return col(year) * 12 + (col(month) - 1)


def month_index_to_period(index: str | Column) -> Column:
    """Inverse of :func:`month_index` as ``YYYYMM`` text."""
    i = col(index)
    year = F.floor(i / 12).cast("int")
    month = (i - year * 12 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"))


def period_key(year: str | Column, instalment: str | Column) -> Column:
    """Year followed by a two-digit instalment as a number, e.g. 2024, 3 → 202403.

    If one part is NULL the other part alone is the result; an instalment outside
    0–99 has no two-digit form and gives NULL.
    """
    y, n = col(year), col(instalment)
    out_of_range = n.isNotNull() & ((n < 0) | (n > 99))
    return (
        F.when(out_of_range, F.lit(None).cast("int"))
        .when(y.isNull(), n)
        .when(n.isNull(), y)
        .otherwise(y * 100 + n)
        .cast("int")
    )


def signed_amount(sign: str | Column, magnitude: str | Column) -> Column:
    """Negates the magnitude when the sign is ``'1'``; any other sign, NULL included, keeps it."""
    m = col(magnitude)
    return F.when(col(sign) == F.lit("1"), -m).otherwise(m)


def bad_signed_amount(sign: str | Column, magnitude: str | Column) -> Column:
    """A negative sign whose magnitude is missing or already negative cannot be decoded."""
    m = col(magnitude)
    return F.coalesce((col(sign) == F.lit("1")) & (m.isNull() | (m < 0)), F.lit(False))


def display_name(name: str | Column, given_name: str | Column) -> Column:
    """``name``, one space and ``given_name``, a NULL part read as empty.

    The space always survives, so a missing given name leaves a trailing space.
    """
    return F.concat(F.coalesce(col(name), F.lit("")), F.lit(" "), F.coalesce(col(given_name), F.lit("")))


def round_half_up(value: str | Column, scale: int) -> Column:
    """Decimal rounding half away from zero (``round``, not banker's ``bround``)."""
    return F.round(col(value), scale)


def to_decimal(value: str | Column, precision: int, scale: int) -> Column:
    """Cast to ``decimal(precision, scale)``; NULL when the value does not fit."""
    return col(value).try_cast(f"decimal({precision},{scale})")


def days_between_dates(later: str | Column, earlier: str | Column) -> Column:
    """Days between the calendar dates of two timestamps."""
    return F.datediff(F.to_date(col(later)), F.to_date(col(earlier)))


def flag(condition: Column) -> Column:
    """``'S'`` when the condition holds, else ``'N'``."""
    return F.when(condition, F.lit(YES)).otherwise(F.lit(NO))


def null_safe_key_equal(left, right, keys: list[str]) -> Column:
    """Join condition equal on every key, NULL matching NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
