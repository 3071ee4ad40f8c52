"""Jalali calendar arithmetic and clock parsing."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadledger.functions import jalali
from roadledger.functions.clock import is_valid_clock, report_hhmm
from roadledger.functions.text import normalise_persian

ANCHORS = [
    ("1399/12/30", "2021-03-20"), ("1400/01/01", "2021-03-21"),
    ("1402/06/31", "2023-09-22"), ("1402/07/01", "2023-09-23"),
    ("1402/07/30", "2023-10-22"), ("1402/08/01", "2023-10-23"),
    ("1402/12/29", "2024-03-19"), ("1403/01/01", "2024-03-20"),
    ("1403/12/30", "2025-03-20"), ("1404/01/01", "2025-03-21"),
]


@pytest.mark.parametrize("text,iso", ANCHORS)
def test_anchor_python(text, iso):
    assert jalali.to_gregorian(text) == datetime.date.fromisoformat(iso)
    assert jalali.to_jalali(datetime.date.fromisoformat(iso)) == text


@given(st.integers(min_value=-18000, max_value=54000))
@settings(max_examples=300, deadline=None)
def test_round_trip_and_order(offset):
    day = datetime.date(1970, 1, 1) + datetime.timedelta(days=offset)
    text = jalali.to_jalali(day)
    assert jalali.to_gregorian(text) == day
    assert jalali.to_jalali(day + datetime.timedelta(days=1)) > text


def test_spark_matches_python_over_two_centuries(spark):
    days = spark.range(-18000, 54000).select(F.date_from_unix_date(F.col("id").cast("int")).alias("d"))
    texts = days.select("d", jalali.date_to_jalali(F.col("d")).alias("t"))
    back = texts.select("d", "t", jalali.jalali_to_date(F.col("t")).alias("b"))
    assert back.where(F.col("b").isNull() | (F.col("b") != F.col("d"))).count() == 0
    sample = {r.t: r.d for r in texts.where(F.col("t").isin([a for a, _ in ANCHORS])).collect()}
    assert {k: v.isoformat() for k, v in sample.items()} == dict(ANCHORS)


@pytest.mark.parametrize("text", [
    "1402/07/31", "1402/12/30", "1402/7/5", "1402-07-05", "1402/00/10", "1402/13/01",
    "1402/01/00", "", "abcd/ef/gh", None, " 1402/01/01",
])
def test_invalid_dates_rejected(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(jalali.jalali_to_date(F.col("t"))).first()[0] is None
    assert df.select(jalali.is_valid_jalali(F.col("t"))).first()[0] is False


CLOCKS = [
    ("7:5", 705), ("8:0", 800), ("8:1", 801), ("07:05", 705), ("8:30:5", 805),
    ("8:30:15", 83015), ("8:", 8), (":", 0), ("10:00 ", 1000), ("800", None), ("", None),
    ("14 ", None), (None, None),
]


@pytest.mark.parametrize("text,expected", CLOCKS)
def test_report_clock_reading(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(report_hhmm(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("text,valid", [
    ("7:5", True), ("23:59", True), ("24:00", False), ("8:60", False), ("8:30:15", False),
    ("800", False), ("", False), (None, True), ("7:05 ", True), ("۷:۰۵", False),
])
def test_valid_clock(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_valid_clock(F.col("t"))).first()[0] is valid


def test_normalise_persian_is_idempotent(spark):
    # Letter variants made up for the test: Arabic yeh/kaf, padding spaces.
    df = spark.createDataFrame([("  كريمي ",), ("علی",), (None,)], "t string")
    once = df.select(normalise_persian(F.col("t")).alias("n"))
    twice = once.select(normalise_persian(F.col("n")).alias("n"))
    assert [r.n for r in once.collect()] == ["کریمی", "علی", None]
    assert once.collect() == twice.collect()


def test_calendar_dimension_covers_a_leap_year_end(spark):
    rows = jalali.jalali_calendar(spark, "1403/12/28", "1404/01/02").orderBy("day").collect()
    texts = [r.jalali for r in rows]
    # 1403 is a leap year in the 33-year cycle, so Esfand has 30 days.
    assert texts == ["1403/12/28", "1403/12/29", "1403/12/30", "1404/01/01", "1404/01/02"]
    assert [r.day for r in rows] == [jalali.to_gregorian(t) for t in texts]
    assert rows[0].previous_day == "1403/12/27" and rows[-1].next_day == "1404/01/03"
    assert (rows[3].year, rows[3].month, rows[3].day_of_month) == (1404, 1, 1)


def _pattern_reading(text):
    """The clock reading written directly as the pattern rewrite, for comparison."""
    trimmed = F.rtrim(text)
    padded = F.regexp_replace(trimmed, r"(?s)^([^:]*):(?:.*:)?([^:])\z", "$1:0$2")
    digits = F.replace(padded, F.lit(":"), F.lit(""))
    value = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))
    return F.when(trimmed.contains(":"), value)


def test_clock_reading_matches_the_pattern_rewrite(spark):
    # Random clock-like texts, including line breaks, letters and non-ASCII digits.
    import random

    rng = random.Random(7)
    alphabet = list("0123456789::::  ab۷") + ["\n", "\r", " ", "\u0085"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    texts += ["8:5\n", "8\n:5", "\n:5", "8:30:\n", ":\n", "1:2:3:4"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    out = df.select(
        "t", report_hhmm(F.col("t")).alias("fast"), _pattern_reading(F.col("t")).alias("slow")
    )
    bad = out.where(~F.col("fast").eqNullSafe(F.col("slow"))).collect()
    assert bad == []
