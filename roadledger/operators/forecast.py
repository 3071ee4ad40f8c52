"""The coming month's allowance of each organisational unit, with a test on the months before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.operators.payroll import AMOUNT

TESTED_MONTHS = 6
# Forecasts to choose from: the mean of so many months before.
MONTHS_BACK = (1, 2, 3, 4, 6, 9, 12)


def unit_totals(sheet: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pay sheet's amount per unit and month. An employee belongs to the least unit id of its
    personnel records; employees without one are left out."""
    units = profiles.where("unit_id IS NOT NULL").groupBy("employee_id").agg(
        F.min("unit_id").alias("unit_id")
    )
    return sheet.join(units, "employee_id").groupBy("unit_id", "jalali_month").agg(
        F.sum("amount").cast(AMOUNT).alias("amount")
    )


def forecast_months(totals: DataFrame) -> DataFrame:
    """``forecast`` and ``actual`` of every unit for the last :data:`TESTED_MONTHS` months of
    ``totals`` and for the month after them, whose ``actual`` is NULL.

    A unit's forecast is the mean of its last months. How many is chosen anew for each month: the
    number with the least error, summed over all units and all earlier months. So a forecast knows
    nothing of its own month or later ones. ``totals`` is read several times: pass a stored table.
    """
    number = F.substring("jalali_month", 1, 4).cast("int") * 12 + F.substring("jalali_month", 6, 2).cast("int") - 1
    totals = totals.select("unit_id", number.alias("month"), "amount")
    first, last = totals.agg(F.min("month"), F.max("month")).first()
    if last is None:
        return _result(totals.withColumn("forecast", F.lit(0.0)).withColumn("actual", F.col("amount")))
    tested = last - TESTED_MONTHS + 1
    grid = totals.select("unit_id").distinct().withColumn(
        "month", F.explode(F.sequence(F.lit(min(first, tested)), F.lit(last + 1)))
    )
    known = grid.join(totals, ["unit_id", "month"], "left").withColumn(
        "actual", F.when(F.col("month") <= last, F.coalesce("amount", F.lit(0)))
    )
    by_month = Window.partitionBy("unit_id").orderBy("month")
    mean = lambda n: F.avg(F.col("actual").cast("double")).over(by_month.rowsBetween(-n, -1))
    means = {n: F.coalesce(mean(n), F.lit(0.0)) for n in MONTHS_BACK}
    tried = known.select("unit_id", "month", "actual", *[m.alias(f"mean{n}") for n, m in means.items()])

    errors = tried.where(F.col("month") <= last).groupBy("month").agg(
        *[F.sum(F.abs(F.col(f"mean{n}") - F.col("actual"))).alias(f"error{n}") for n in MONTHS_BACK]
    )
    later = F.sequence(F.greatest(F.col("month") + 1, F.lit(tested)), F.lit(last + 1))
    best = errors.withColumn("month", F.explode(later)).groupBy("month").agg(
        F.least(*[
            F.struct(F.sum(f"error{n}").alias("error"), F.lit(n).alias("n")) for n in MONTHS_BACK
        ])["n"].alias("best")
    )
    chosen = F.col(f"mean{MONTHS_BACK[0]}")
    for n in MONTHS_BACK[1:]:
        chosen = F.when(F.col("best") == n, F.col(f"mean{n}")).otherwise(chosen)
    return _result(
        tried.where(F.col("month") >= tested).join(best, "month", "left").withColumn("forecast", chosen)
    )


def _result(rows: DataFrame) -> DataFrame:
    year, month = F.floor(F.col("month") / 12), F.col("month") % 12 + 1
    return rows.select(
        "unit_id", F.format_string("%04d/%02d", year, month).alias("jalali_month"), "forecast",
        F.col("actual").cast(AMOUNT).alias("actual"),
    )
