"""The days that a ledger covers: one period, or every month as a period of its own.

The bonus rules treat the edges of a period differently from its inside. Both classes state those
edges as conditions on a day, so the rules read the same for one period and for all months at once.
With :class:`EachMonth`, rows carry the ``run_month`` of the ledger they belong to. A day near the
edge of a month is padding in the neighbouring month's ledger and so belongs to both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.jalali import date_to_jalali, jalali_month, month_bounds, to_gregorian
from roadledger.policy import Period


@dataclass(frozen=True)
class OnePeriod:
    """Conditions are None where an open end leaves nothing to test. ``keys`` are further columns that
    rows carry from step to step."""

    period: Period
    keys: tuple[str, ...] = ()

    def with_runs(self, rows: DataFrame, days_before: int, days_after: int) -> DataFrame:
        return rows

    def not_last(self, day: Column) -> Column | None:
        return None if self.period.end is None else day != F.lit(to_gregorian(self.period.end))

    def after_first(self, day: Column) -> Column | None:
        return None if self.period.start is None else day > F.lit(to_gregorian(self.period.start))

    def from_first(self, day: Column) -> Column | None:
        return None if self.period.start is None else day >= F.lit(to_gregorian(self.period.start))

    def to_last(self, day: Column) -> Column | None:
        return None if self.period.end is None else day <= F.lit(to_gregorian(self.period.end))

    @property
    def days(self) -> int | None:
        """The number of days covered; None with an open end."""
        if not self.period.bounded:
            return None
        return (to_gregorian(self.period.end) - to_gregorian(self.period.start)).days + 1


def _month_of(day: Column) -> Column:
    return jalali_month(date_to_jalali(day))


@dataclass(frozen=True)
class EachMonth:
    """Every Jalali month from ``first`` to ``last`` (``yyyy/MM``), each on its own."""

    first: str
    last: str
    keys: tuple[str, ...] = ("run_month",)

    def with_runs(self, rows: DataFrame, days_before: int, days_after: int) -> DataFrame:
        """Repeat each row (with its ``day``) for every month that lies within ``days_before`` days
        before it to ``days_after`` days after it, at most twice."""
        near = [_month_of(F.date_add("day", n)) for n in range(-days_before, days_after + 1)]
        wanted = F.filter(F.array_distinct(F.array(*near)), lambda m: m.between(self.first, self.last))
        return rows.withColumn("run_month", F.explode(wanted))

    def not_last(self, day: Column) -> Column:
        run = F.col("run_month")
        return (_month_of(day) != run) | (_month_of(F.date_add(day, 1)) == run)

    def after_first(self, day: Column) -> Column:
        return _month_of(F.date_sub(day, 1)) >= F.col("run_month")

    def from_first(self, day: Column) -> Column:
        return _month_of(day) >= F.col("run_month")

    def to_last(self, day: Column) -> Column:
        return _month_of(day) <= F.col("run_month")

    @property
    def period(self) -> Period:
        """The days of all months together."""
        return Period(month_bounds(self.first)[0], month_bounds(self.last)[1])

    @property
    def days(self) -> int:
        """An upper bound of the days covered, those in two ledgers counted twice."""
        return 2 * OnePeriod(self.period).days


Span = OnePeriod | EachMonth
