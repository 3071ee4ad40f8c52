"""Other limits, withdrawn forms, late records and overstated routes, each against full ledgers.

The tables are invented at random: a few employees who travel on most days around a month's end.
"""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from builders import frame
from oracle import assert_same_rows
from roadledger import sql as statements
from roadledger.functions.jalali import month_bounds, shift, to_gregorian
from roadledger.operators import forecast, overstated, what_if
from roadledger.operators.legs import trip_legs
from roadledger.operators.spans import EachMonth
from roadledger.plans import jobs
from roadledger.policy import CORRECTED_COUNTS, EVERY_DAY, Period

YEAR = Period("1402/01/01", "1402/12/29")
TRAVEL, RUNS = ["1402/06", "1402/07"], ["1402/06", "1402/07", "1402/08", "1402/09"]
STAKE = "SELECT employee_id, sum(credit), sum(credit * coalesce(price, 0)) FROM ({}) GROUP BY employee_id"


def _invented():
    rng = random.Random(11)
    recorded = lambda: datetime.datetime(2023, 9, 10) + datetime.timedelta(hours=rng.randrange(24 * 70))
    distances = [20, 50, 90, 139, 140, 180, 299, 300, 420]
    routes = [{"from_post": a, "to_post": b, "distance": rng.choice(distances)}
              for a in range(1, 7) for b in range(1, 7) if rng.random() < 0.8]
    routes += [{"from_post": 1, "to_post": 2, "distance": 400}, {"from_post": 2, "to_post": 1, "distance": None},
               {"from_post": 3, "to_post": 9, "distance": 200}, {"from_post": 4, "to_post": 1, "distance": -7}]
    clocks = ["7:30", "8:00", "8:01", "9:15", None, "800"]

    def form(number):
        return {"form_id": number, "employee_id": rng.choice([7, 7, 8, 9, 99]),
                "form_date": shift("1402/06/24", rng.randrange(14)), "begin_time": rng.choice(clocks),
                "end_time": "17:00", "from_post": rng.randrange(1, 7), "to_post": rng.randrange(1, 7),
                "recorded_at": recorded()}

    forms = [form(n) for n in range(70)] + [form(n) for n in range(0, 70, 9)]  # some ids on two days
    forms += [forms[3], form(70) | {"form_date": "1402/07/31"}, form(71) | {"form_date": None},
              form(72) | {"from_post": 3, "to_post": 9}]
    arrivals = [{"arrival_id": n, "employee_id": rng.choice([7, 8, 9]), "recorded_at": recorded(),
                 "arrived_date": shift("1402/06/24", rng.randrange(16))} for n in range(45)]
    rates = [{"rate_id": n, "employee_id": e, "valid_from": day, "rate1": n, "rate2": 10 * n, "rate4": 70 + n}
             for n, (e, day) in enumerate([(7, "1402/01/01"), (7, "1402/07/02"), (8, "1402/06/30")], 1)]
    return {
        "work_forms": forms, "routes": routes, "arrivals": arrivals, "rates": rates,
        "posts": [{"post_id": n, "name": f"P{n}"} for n in range(1, 7)],
        "employees": [{"employee_id": n, "family_name": "-"} for n in (7, 8, 9)],
    }


@pytest.fixture(scope="module")
def given(spark):
    """The tables for Spark, and a connection whose views of forms and arrivals can be narrowed."""
    frames = {name: frame(spark, name, rows) for name, rows in _invented().items()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, rows in frames.items():
        con.register(f"{name}_arrow", rows.toArrow())
        con.execute(f"CREATE TABLE all_{name} AS SELECT * FROM {name}_arrow")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM all_{name}")
    return type("Given", (), frames)(), con


def _narrow(con, forms="true", arrivals="true", routes="*"):
    con.execute(f"CREATE OR REPLACE VIEW work_forms AS SELECT * FROM all_work_forms WHERE {forms}")
    con.execute(f"CREATE OR REPLACE VIEW arrivals AS SELECT * FROM all_arrivals WHERE {arrivals}")
    con.execute(f"CREATE OR REPLACE VIEW routes AS SELECT {routes} FROM all_routes")


def _stake(con, period):
    """Days and amount per employee of a full ledger."""
    rows = con.sql(STAKE.format(statements.render("priced_ledger", period))).fetchall()
    return defaultdict(lambda: (Decimal(0), Decimal(0)), {e: (days, amount) for e, days, amount in rows})


def test_costs_under_other_limits(spark, given, small_dir):
    tables, con = given
    _narrow(con)
    limits = [(50, 140, 300), (91, 140, 300), (50, 181, 421), (140, 140, 299), (20, 90, 180)]
    arguments = (tables.work_forms, tables.routes, tables.posts, tables.arrivals, tables.rates, YEAR, limits)
    columns = ["near", "long", "far", "jalali_year", "n_employees", "days", "unpriced_days", "amount"]
    found = what_if.limit_costs(*arguments).select(*columns)
    assert assert_same_rows(found, con, statements.limit_costs(YEAR, limits)) == len(limits)
    nothing = what_if.limit_costs(tables.work_forms.limit(0), *arguments[1:])
    assert nothing.count() == 0


def test_days_that_no_limit_tells_apart_are_alike(spark):
    day = "named_struct('max_distance', {}, 'begin_min', 700, 'detail', array({}))"
    events = spark.range(4).selectExpr(
        "date'2023-05-01' AS day", "1L AS n_arrivals",
        f"{day.format('int(array(145, 169, 170, 145)[id])', '800')} AS work", f"{day.format(150, 900)} AS ret",
        f"{day.format(150, 'int(array(500, 630, 500, 1200)[id])')} AS dep",
    )
    alike = what_if.alike_under([(50, 140, 300), (75, 170, 350)], CORRECTED_COUNTS)
    first, second, longer, later = [row[0] for row in events.select(alike).collect()]
    assert first == second and first != longer and first != later


def test_stakes_equal_ledgers_without_the_form(given):
    tables, con = given
    found = {r.form_id: r for r in what_if.form_outcomes(
        tables.work_forms, tables.routes, tables.posts, tables.arrivals, tables.employees, tables.rates, YEAR
    ).collect()}
    forms = {row["form_id"] for row in _invented()["work_forms"]}
    assert found.keys() == forms
    _narrow(con)
    whole, known, changing = _stake(con, YEAR), (7, 8, 9), 0
    for form in sorted(forms):
        _narrow(con, forms=f"form_id <> {form}")
        without = _stake(con, YEAR)
        wanted = tuple(sum(whole[e][i] - without[e][i] for e in known) for i in (0, 1))
        assert (found[form].days_at_stake, found[form].amount_at_stake) == wanted, form
        changing += wanted != (0, 0)
        assert wanted == (0, 0) or found[form].outcome == "counted"
    assert changing > 15


def test_each_form_has_the_furthest_outcome(given):
    tables, _ = given
    rows = _invented()
    best, posts = defaultdict(int), {p["post_id"] for p in rows["posts"]}
    for form in rows["work_forms"]:
        pair = form["from_post"], form["to_post"]
        stored = [r["distance"] for r in rows["routes"] if (r["from_post"], r["to_post"]) == pair]
        tests = [form["form_date"] not in (None, "1402/07/31"), posts.issuperset(pair), stored,
                 any(km is not None and km >= 50 for km in stored), form["begin_time"] != "800",
                 form["employee_id"] != 99]
        stage = next((n for n, passed in enumerate(tests) if not passed), len(tests))
        best[form["form_id"]] = max(best[form["form_id"]], stage)
    found = what_if.form_outcomes(
        tables.work_forms, tables.routes, tables.posts, tables.arrivals, tables.employees, tables.rates, YEAR
    )
    outcomes = {r.form_id: r.outcome for r in found.collect()}
    assert outcomes == {form: what_if.OUTCOMES[stage] for form, stage in best.items()}
    assert set(outcomes.values()) == set(what_if.OUTCOMES)


def test_settlements_equal_ledgers_as_known(given):
    """Each run pays the difference between the month's ledger as known at its end and a run before."""
    tables, con = given
    found = what_if.settlements(
        tables.work_forms, tables.routes, tables.posts, tables.arrivals, tables.rates, EachMonth(*TRAVEL)
    ).collect()
    wanted = {}
    for month in TRAVEL:
        before = defaultdict(lambda: (Decimal(0), Decimal(0)))
        for run in RUNS[RUNS.index(month):]:
            end = to_gregorian(shift(month_bounds(run)[1], 1))
            _narrow(con, *[f"recorded_at < TIMESTAMPTZ '{end} 00:00:00+00'"] * 2)
            now = _stake(con, Period(*month_bounds(month)))
            for employee in now.keys() | before.keys():
                change = tuple(a - b for a, b in zip(now[employee], before[employee]))
                if change != (0, 0):
                    wanted[employee, month, run] = change
            before = now
    assert {(r.employee_id, r.travel_month, r.run_month): (r.days, r.amount) for r in found} == wanted
    assert {run for _, _, run in wanted} == set(RUNS[:-1])  # nothing is recorded in the last one


def test_overstated_routes(spark, given):
    tables, con = given
    trips = trip_legs(tables.work_forms, tables.routes, tables.posts, EVERY_DAY, keep_day=True)
    found = overstated.with_lifted_days(overstated.overstated_pairs(spark, tables.routes), trips).collect()

    stored = defaultdict(list)
    for r in _invented()["routes"]:
        if r["distance"] is not None and r["distance"] >= 0:
            stored[r["from_post"], r["to_post"]].append(r["distance"])
    nodes = {post for pair in stored for post in pair}
    km = {pair: min(all_km) for pair, all_km in stored.items()}
    for via in nodes:
        for a in nodes:
            for b in nodes:
                if (a, via) in km and (via, b) in km:
                    km[a, b] = min(km.get((a, b), 10**9), km[a, via] + km[via, b])
    wanted = {(*pair, max(all_km), km[pair]) for pair, all_km in stored.items()
              if pair[0] != pair[1] and max(all_km) > km[pair]}
    assert {tuple(r)[:4] for r in found} == wanted and (1, 2) in {tuple(r)[:2] for r in found}

    bands = lambda: {(e, d): band for e, d, band in con.sql(
        f"SELECT employee_id, work_date, band FROM ({statements.render('mission_days', EVERY_DAY)})").fetchall()}
    _narrow(con)
    before = bands()
    for r in found:
        test = f"from_post = {r.from_post} AND to_post = {r.to_post}"
        _narrow(con, routes=f"* REPLACE (CASE WHEN {test} THEN {r.km} ELSE distance END AS distance)")
        after = bands()
        assert r.n_days == sum(after.get(day, 0) < band for day, band in before.items()), r
    assert any(r.n_days for r in found)


def test_forecasts_know_nothing_later(spark):
    """Invented amounts of 9 units over 16 months, which vary around a level of their own."""
    rng = random.Random(3)
    months = [f"14{2 + n // 12:02d}/{n % 12 + 1:02d}" for n in range(16)]
    rows = [(unit, month, Decimal(1000 * unit + rng.randrange(900))) for unit in range(9) for month in months
            if rng.random() < 0.9 and (unit != 5 or month < "1402/05")]
    schema = "unit_id long, jalali_month string, amount decimal(30,1)"
    run = lambda rows: {(r.unit_id, r.jalali_month): r for r in
                        forecast.forecast_months(spark.createDataFrame(rows, schema)).collect()}
    found = run(rows)
    tested, amounts = months[-6:], {(u, m): a for u, m, a in rows}
    assert found.keys() == {(unit, month) for unit in range(9) for month in [*tested, "1403/05"]}
    errors = naive = 0
    for (unit, month), r in found.items():
        assert r.forecast >= 0
        if month in tested:
            assert r.actual == amounts.get((unit, month), 0)
            errors += abs(r.forecast - float(r.actual))
            naive += abs(float(amounts.get((unit, months[months.index(month) - 1]), 0)) - float(r.actual))
        else:
            assert r.actual is None
    assert errors < naive
    changed = run([(u, m, a if m < tested[3] else a * 50) for u, m, a in rows])
    assert all(changed[key].forecast == r.forecast for key, r in found.items() if key[1] <= tested[3])
    assert run([]) == {}


def test_forecast_of_the_tables(spark, small_dir):
    rows = jobs.unit_month_forecast(spark, small_dir).collect()
    assert len({r.jalali_month for r in rows}) == 7 and sum(r.actual is None for r in rows) * 7 == len(rows)
