"""Rates by validity, the pay sheet and back pay, on small invented tables."""

from __future__ import annotations

import datetime
import random
import uuid
from decimal import Decimal

import pytest

from builders import Case, frame
from oracle import duck, rows_of_spark, rows_of_sql
from pyspark.sql import functions as F
from roadledger import sql as statements
from roadledger.functions.jalali import month_bounds, shift, to_gregorian
from roadledger.operators import payroll, recovery
from roadledger.operators.rates import rate_periods, with_rates
from roadledger.operators.spans import EachMonth
from roadledger.plans import jobs
from roadledger.plans.chain import monthly_ledgers
from roadledger.policy import CORRECTED, CORRECTED_COUNTS, DEFAULT, DEFAULT_COUNTS, Period
from roadledger.sources.tables import Tables


def _rates(spark, rows):
    return frame(spark, "rates", [
        dict(zip(("rate_id", "employee_id", "valid_from", "rate1", "rate2", "rate3", "rate4"), r))
        for r in rows
    ])


def test_periods_leave_no_gap_and_do_not_overlap(spark):
    rows = [
        (1, 7, "1402/01/01", 10, 20, 30, 40), (2, 7, "1402/06/31", 11, 21, 31, 41),
        (3, 7, "1402/06/31", 12, 22, None, 42),  # corrects the one before
        (4, 7, "1403/12/30", 12, 22, None, 42),  # repeats the rates, still a period
        (5, 7, None, 1, 1, 1, 1), (6, 7, "1402/7/1", 1, 1, 1, 1), (7, 7, "1402/12/30", 1, 1, 1, 1),
        (8, 8, "1403/01/01", None, None, None, None),
    ]
    found = {tuple(r) for r in rate_periods(_rates(spark, rows)).collect()}
    assert found == {
        (7, "1402/01/01", "1402/06/30", 10, 20, 30, 40),
        (7, "1402/06/31", "1403/12/29", 12, 22, None, 42),
        (7, "1403/12/30", None, 12, 22, None, 42),
        (8, "1403/01/01", None, None, None, None, None),
    }
    assert rate_periods(_rates(spark, [])).count() == 0


def test_each_day_gets_the_entry_in_force(spark):
    rng = random.Random(4)
    start = datetime.date(2023, 3, 21)  # 1402/01/01
    entries = [(i, rng.randrange(4), shift("1402/01/01", rng.randrange(60)), i, i, i, None)
               for i in range(40)]
    days = [(employee, start + datetime.timedelta(n), n) for employee in range(5) for n in range(70)] * 2
    rows = spark.createDataFrame(days, "employee_id long, day date, n int")
    found = with_rates(rows, _rates(spark, entries)).collect()
    assert len(found) == len(days)
    for row in found:
        before = [(e[2], e[0]) for e in entries
                  if e[1] == row.employee_id and to_gregorian(e[2]) <= row.day]
        assert (row.rates.rate1 if row.rates else None) == (max(before)[1] if before else None)


@pytest.mark.parametrize("policies", [[DEFAULT, CORRECTED], [CORRECTED]])
def test_all_months_in_one_pass_equal_single_runs(spark, small_dir, policies):
    """Every month's ledger equals the statement of that month alone, under both rule sets."""
    t = Tables(spark, small_dir)
    names = jobs.months_of(jobs.form_days(t.work_forms))
    chosen = names[4:8] if len(policies) > 1 else names[-3:]
    ledgers = monthly_ledgers(t, EachMonth(chosen[0], chosen[-1]), policies)
    con = duck(small_dir)
    for policy, ledger in zip(policies, ledgers):
        columns = ["run_month", "employee_id", "ledger_date", "kind", "max_distance", "begin_min", "credit", "band"]
        got = rows_of_spark(ledger.select(*columns))
        wanted = {}
        for month in chosen:
            sql = statements.render("mission_ledger", Period(*month_bounds(month)), corrected=policy.corrected)
            wanted |= rows_of_sql(con, f"SELECT '{month}', {', '.join(columns[1:])} FROM ({sql})")
        assert got == wanted and sum(got.values()) > 100


def _tables(case):
    tables = case.tables()
    return type("Given", (), tables)()


def test_back_pay_at_a_month_end(spark):
    """A long trip on the last day of month 9, with the return recorded twice on the next day."""
    case = Case(spark).leg(1, 320, "9:00")
    case.forms[0]["form_date"] = "1402/09/30"
    case.arrive(1).arrive(1)
    case.leg(10, 60, "9:00").leg(20, 200, "7:00")
    paid, due = monthly_ledgers(
        _tables(case), EachMonth("1402/09", "1402/10"), [DEFAULT_COUNTS, CORRECTED_COUNTS]
    )
    rates = _rates(spark, [(1, 7, "1402/01/01", 10, 20, 30, 40)])
    found = {tuple(r) for r in payroll.backpay(paid, due, rates).collect()}
    # Month 9 ends with the trip, so it pays no return. Month 10 pays it twice, once too often. The
    # trip day itself is paid once: month 10 starts after it.
    assert found == {(7, "1402/10/01", Decimal("2.0"), Decimal("1.0"), Decimal("-40.0"))}
    # A day 1 trip belongs to both runs of the old rules: month 9 dates it after its end.
    case = Case(spark).leg(1, 60, "9:00")
    paid, due = monthly_ledgers(
        _tables(case), EachMonth("1402/09", "1402/10"), [DEFAULT_COUNTS, CORRECTED_COUNTS]
    )
    for entries, amount in (([(1, 7, "1402/01/01", 10, 20, 30, 40)], Decimal("-10.0")), ([], None)):
        found = [tuple(r) for r in payroll.backpay(paid, due, _rates(spark, entries)).collect()]
        assert found == [(7, "1402/10/01", Decimal("2.0"), Decimal("1.0"), amount)]


def test_recovered_days_equal_two_full_ledgers(spark, small_dir):
    t = Tables(spark, small_dir)
    period = jobs.history(t)
    missing = t.work_forms.join(t.routes, ["from_post", "to_post"], "left_anti")
    km = F.pmod(F.xxhash64("from_post", "to_post"), F.lit(400))  # invented distances
    found = missing.where("from_post != to_post").select("from_post", "to_post").distinct()
    found = found.select("from_post", "to_post", F.when(km > 20, km).alias("km"))
    got = recovery.recovered_days(t.work_forms, t.routes, t.posts, t.arrivals, found, period)

    more = t.routes.unionByName(
        found.where("km IS NOT NULL").select("from_post", "to_post", F.col("km").cast("int").alias("distance"))
    )
    longer = type("Longer", (Tables,), {"routes": more})(spark, small_dir)
    sides = []
    for tables in (t, longer):
        rows = jobs.ledger_for(tables, period, policy=CORRECTED_COUNTS).groupBy("employee_id", "ledger_date")
        rows = rows.agg(F.sum("credit"), F.max("band")).collect()
        sides.append({(r[0], r[1]): (r[2], r[3]) for r in rows})
    before, after = sides
    none = (Decimal(0), None)
    wanted = {(*key, before.get(key, none)[0], after.get(key, none)[0], before.get(key, none)[1],
               after.get(key, none)[1])
              for key in before.keys() | after.keys() if before.get(key, none) != after.get(key, none)}
    assert {tuple(r) for r in got.collect()} == wanted and len(wanted) > 20
