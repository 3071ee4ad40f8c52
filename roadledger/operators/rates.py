"""Daily rates by validity: dated entries become gapless periods, and days get the rate in force.

Rates change over time, so a travel day is priced by the entry that was in force on it, not by the
latest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.jalali import date_to_jalali, jalali_to_date

RATE_COLUMNS = ["rate1", "rate2", "rate3", "rate4"]


def rate_entries(rates: DataFrame) -> DataFrame:
    """One entry per employee and first day; the latest entered one corrects the others.

    Entries without a valid date are left out. Columns: employee_id, first_day, rate1 to rate4.
    """
    dated = rates.select(
        "employee_id", jalali_to_date(F.col("valid_from")).alias("first_day"), "rate_id",
        F.struct(*RATE_COLUMNS).alias("rates"),
    ).where(F.col("first_day").isNotNull() & F.col("employee_id").isNotNull())
    latest = dated.groupBy("employee_id", "first_day").agg(F.max_by("rates", "rate_id").alias("rates"))
    return latest.select("employee_id", "first_day", "rates.*")


def rate_periods(rates: DataFrame) -> DataFrame:
    """Validity periods as Jalali dates, both ends included; an employee's last one has no end."""
    following = F.lead("first_day").over(Window.partitionBy("employee_id").orderBy("first_day"))
    return rate_entries(rates).withColumn("following", following).select(
        "employee_id", date_to_jalali(F.col("first_day")).alias("valid_from"),
        date_to_jalali(F.date_sub("following", 1)).alias("valid_to"), *RATE_COLUMNS,
    )


def with_rates(rows: DataFrame, rates: DataFrame, day: str = "day") -> DataFrame:
    """Add ``rates`` to every row: a struct of the four rates in force for its employee on ``day``,
    or NULL before the employee's first entry.

    Entries and rows are sorted together by employee and day, and each row takes the last entry
    before it, so neither side is compared with all of the other. Callers first sum what lies on one
    day; an employee then has a few rows a day at most, however many forms the account files.
    """
    entries = rate_entries(rates).select(
        "employee_id", F.col("first_day").alias("_on"), F.struct(*RATE_COLUMNS).alias("rates")
    )
    both = rows.select(
        "employee_id", F.col(day).alias("_on"), F.struct(*rows.columns).alias("_row")
    ).unionByName(entries, allowMissingColumns=True)
    # An entry holds from its first day on, so it comes before the rows of that day.
    order = Window.partitionBy("employee_id").orderBy("_on", F.col("_row").isNotNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        both.withColumn("rates", F.last("rates", ignorenulls=True).over(so_far))
        .where(F.col("_row").isNotNull()).select("_row.*", "rates")
    )


def rates_on(rates: DataFrame, day: Column) -> DataFrame:
    """(employee_id, rates) with the rates in force on one day, for employees who had any."""
    return rate_entries(rates).where(F.col("first_day") <= day).groupBy("employee_id").agg(
        F.max_by(F.struct(*RATE_COLUMNS), "first_day").alias("rates")
    )


def rate_of(code: Column, rates: str = "rates") -> Column:
    """The daily rate of a distance band or region code, 1 to 4; NULL for any other code."""
    price = F.lit(None).cast("long")
    for number, name in enumerate(RATE_COLUMNS, 1):
        price = F.when(code == number, F.col(f"{rates}.{name}")).otherwise(price)
    return price
