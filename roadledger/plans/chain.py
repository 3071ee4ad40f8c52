"""The ledger chain wired from input tables: legs -> days -> day events -> ledger.

Every stage is a lazy DataFrame; nothing is collected. The daily rollup is grouped once more
by (employee, date) with its neighbours and the arrivals (``day_events``); bonus rows and the
ledger are projections of that grouping, so a ledger costs two shuffles of the forms' data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.operators import bonuses, days, legs
from roadledger.operators.spans import EachMonth, OnePeriod
from roadledger.policy import DEFAULT, Period, Policy
from roadledger.sources.tables import Tables


@dataclass
class LedgerChain:
    legs: DataFrame
    days: DataFrame
    events: DataFrame
    departures: DataFrame
    returns: DataFrame
    merged: DataFrame
    ledger: DataFrame
    counted_ledger: DataFrame  # equal rows as one, with their number in ``copies``


def ledger_chain(
    work_forms: DataFrame,
    routes: DataFrame,
    posts: DataFrame,
    arrivals: DataFrame,
    period: Period,
    employee_id: int = -1,
    policy: Policy = DEFAULT,
) -> LedgerChain:
    trip = legs.trip_legs(work_forms, routes, posts, period, employee_id, policy, keep_day=True)
    daily = days.mission_days(trip, policy)
    span = OnePeriod(period)
    own_arrivals = arrivals.where(legs.employee_filter(F.col("employee_id"), employee_id))
    events = bonuses.day_events(daily, own_arrivals, span, policy)
    returns = bonuses.return_bonus(events, policy)
    departures = bonuses.departure_bonus(events, policy)
    merged = bonuses.merged_bonus(events, policy)
    ledger = bonuses.mission_ledger(events, span, policy)
    counted = bonuses.mission_ledger(events, span, policy, repeated=False)
    return LedgerChain(trip, daily, events, departures, returns, merged, ledger, counted)


def chain_from_tables(
    tables: Tables, period: Period, employee_id: int = -1, policy: Policy = DEFAULT
) -> LedgerChain:
    return ledger_chain(
        tables.work_forms, tables.routes, tables.posts, tables.arrivals, period, employee_id,
        policy,
    )


def monthly_ledgers(
    tables: Tables, months: EachMonth, policies: list[Policy]
) -> list[DataFrame]:
    """For each policy, the ledgers of all ``months``, each month its own period, in one table
    with the month in ``run_month``.

    The forms are read and rolled up to days once, since which days an employee travelled does not
    depend on the period. Policies must agree on the distances and on ``with_itinerary``; the leg
    labels are those of the first one.
    """
    legs_of_all = legs.trip_legs(
        tables.work_forms, tables.routes, tables.posts, months.period, policy=policies[0],
        keep_day=True,
    )
    daily = days.mission_days(legs_of_all, policies[0])
    return [
        bonuses.mission_ledger(
            bonuses.day_events(daily, tables.arrivals, months, policy), months, policy
        )
        for policy in policies
    ]
