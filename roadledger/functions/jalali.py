"""Jalali (Solar Hijri) calendar as native Spark column expressions.

Spark's date functions are Gregorian only. The arithmetic 33-year cycle maps a Jalali date
to a day number with integer arithmetic, so conversion stays inside whole-stage codegen:
no Python UDF, no lookup table, no join.

    start(y) = 365*(y-1) + (8*y + 21) div 33        first day of year y, counted from 1/1/1
    n        = unix_date + 492268
    year     = 1 + (33*n + 3) div 12053
    doy      = n - start(year)                        0-based day of year
    month    = 1 + doy div 31            if doy < 186, else 1 + (doy-6) div 30
    day      = 1 + doy mod 31            if doy < 186, else 1 + (doy-6) mod 30

A text is a valid date when it is zero-padded ``yyyy/MM/dd`` and names a day that exists:
that rejects ``1402/07/31``, ``1402/12/30`` in a common
year, unpadded and dashed texts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH_OFFSET = 492268  # days from Jalali 0001/01/01 to 1970-01-01
_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def _div(a: Column, b: int) -> Column:
    # Exact floor division: the operands stay far below 2**53, where double division
    # of integers never rounds across an integer boundary.
    return F.floor(a / F.lit(b)).cast("long")


def _year_start(y: Column) -> Column:
    return F.lit(365) * (y - 1) + _div(F.lit(8) * y + 21, 33)


def date_to_jalali(day: Column) -> Column:
    """Jalali ``yyyy/MM/dd`` text of a DateType column (NULL stays NULL)."""
    n = F.unix_date(day).cast("long") + EPOCH_OFFSET
    year = _div(F.lit(33) * n + 3, 12053) + 1
    doy = n - _year_start(year)
    first_half = doy < 186
    month = F.when(first_half, _div(doy, 31) + 1).otherwise(_div(doy - 6, 30) + 1)
    dom = F.when(first_half, F.pmod(doy, F.lit(31)) + 1).otherwise(F.pmod(doy - 6, F.lit(30)) + 1)
    return F.when(day.isNotNull(), F.format_string("%04d/%02d/%02d", year, month, dom))


def _month_length(y: Column, m: Column) -> Column:
    # Year y is leap when the next year starts 366 days later, i.e. when
    # (8y + 29) div 33 - (8y + 21) div 33 = 1.
    leap = (_div(F.lit(8) * y + 29, 33) - _div(F.lit(8) * y + 21, 33)) == 1
    return F.when(m <= 6, F.lit(31)).when(m <= 11, F.lit(30)).when(leap, F.lit(30)).otherwise(F.lit(29))


def jalali_to_date(text: Column) -> Column:
    """Gregorian DateType of a Jalali text, NULL when the text is not a valid date.

    Valid means zero-padded ``yyyy/MM/dd`` with month 1..12 and day within the month's
    length in the arithmetic calendar (the last month has 30 days in leap years, else 29),
    which is exactly the set of texts that survive a round trip through the day number.
    The expression is kept small (each part parsed once by ``try_cast``) so it stays inside
    whole-stage codegen wherever it is used.
    """
    y = F.substring(text, 1, 4).try_cast("int")
    m = F.substring(text, 6, 2).try_cast("int")
    d = F.substring(text, 9, 2).try_cast("int")
    ok = text.rlike(_PATTERN) & m.between(1, 12) & (d >= 1) & (d <= _month_length(y, m))
    month_offset = F.when(m <= 7, F.lit(31) * (m - 1)).otherwise(F.lit(30) * (m - 1) + 6)
    number = _year_start(y) + month_offset + d - 1 - EPOCH_OFFSET
    return F.when(ok, F.date_from_unix_date(number.cast("int")))


def is_valid_jalali(text: Column) -> Column:
    """True for a valid zero-padded Jalali date text, False otherwise (NULL gives False)."""
    return F.coalesce(jalali_to_date(text).isNotNull(), F.lit(False))


def jalali_month(text: Column) -> Column:
    """``yyyy/MM`` month key of a Jalali date text."""
    return F.substring(text, 1, 7)


def jalali_calendar(spark: SparkSession, first: str, last: str) -> DataFrame:
    """A calendar dimension of every day from ``first`` to ``last`` (Jalali texts, inclusive).

    Columns: ``day`` (Gregorian date), ``jalali``, ``year``, ``month``, ``day_of_month``, and
    the previous and next days as Jalali texts. The jobs themselves convert dates with the
    column expressions above instead of joining this table, which keeps conversion inside
    the stage that needs it; the dimension is for users who want a calendar to join or
    browse. Its rows are generated by ``spark.range`` across the executors.
    """
    lo = (to_gregorian(first) - datetime.date(1970, 1, 1)).days
    hi = (to_gregorian(last) - datetime.date(1970, 1, 1)).days
    days = spark.range(lo, hi + 1).select(F.date_from_unix_date(F.col("id").cast("int")).alias("day"))
    text = date_to_jalali(F.col("day"))
    return days.select(
        "day",
        text.alias("jalali"),
        F.substring(text, 1, 4).cast("int").alias("year"),
        F.substring(text, 6, 2).cast("int").alias("month"),
        F.substring(text, 9, 2).cast("int").alias("day_of_month"),
        date_to_jalali(F.date_sub("day", 1)).alias("previous_day"),
        date_to_jalali(F.date_add("day", 1)).alias("next_day"),
    )


# --- the same arithmetic on Python values, for folding parameters into literals ---


def _py_year_start(y: int) -> int:
    return 365 * (y - 1) + (8 * y + 21) // 33


def to_gregorian(text: str) -> datetime.date:
    """Gregorian date of a valid Jalali text; raises ValueError otherwise."""
    if not isinstance(text, str) or len(text) != 10 or text[4] != "/" or text[7] != "/":
        raise ValueError(f"not a zero-padded Jalali date: {text!r}")
    y, m, d = int(text[:4]), int(text[5:7]), int(text[8:])
    offset = 31 * (m - 1) if m <= 7 else 30 * (m - 1) + 6
    unix_day = _py_year_start(y) + offset + d - 1 - EPOCH_OFFSET
    day = datetime.date(1970, 1, 1) + datetime.timedelta(days=unix_day)
    if to_jalali(day) != text:
        raise ValueError(f"no such Jalali date: {text!r}")
    return day


def to_jalali(day: datetime.date) -> str:
    """Jalali text of a Gregorian date."""
    n = (day - datetime.date(1970, 1, 1)).days + EPOCH_OFFSET
    y = 1 + (33 * n + 3) // 12053
    doy = n - _py_year_start(y)
    if doy < 186:
        m, d = 1 + doy // 31, 1 + doy % 31
    else:
        m, d = 1 + (doy - 6) // 30, 1 + (doy - 6) % 30
    return f"{y:04d}/{m:02d}/{d:02d}"


def shift(text: str, days: int) -> str:
    """Jalali text ``days`` calendar days after ``text``."""
    return to_jalali(to_gregorian(text) + datetime.timedelta(days=days))


def month_bounds(month: str) -> tuple[str, str]:
    """First and last valid day of a ``yyyy/MM`` month."""
    first = f"{month}/01"
    to_gregorian(first)
    nxt = int(month[5:7]) + 1
    y = int(month[:4]) + (1 if nxt == 13 else 0)
    following = f"{y:04d}/{(1 if nxt == 13 else nxt):02d}/01"
    return first, shift(following, -1)
