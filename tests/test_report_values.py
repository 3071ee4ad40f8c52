"""Values of the period report, derived by hand for a few invented employees.

Each employee shows one rule, so changing a rule changes the rows of one of them.
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from builders import Case, frame
from roadledger.plans import jobs
from roadledger.policy import CORRECTED, DEFAULT_PROVINCE, REGION_INSIDE, REGION_OUTSIDE, Period
from roadledger.policy import VEHICLE_COMPANY, VEHICLE_PERSONAL

PERIOD = Period("1402/10/15", "1402/10/25")
PLAIN, NO_PROFILE, TWICE, PROVINCES, UNKNOWN, OTHER_COMPANY = 1, 2, 3, 4, 5, 6


def _mission(mission_id, employee, start, **more):
    return {"mission_id": mission_id, "employee_id": employee, "start_date": start, "approve": 0,
            "mtime": Decimal("2.0"), "cost_price": 5, "entry_user": 9, "entry_date": "1402/11/01"} | more


@pytest.fixture(scope="module")
def tables(spark):
    case = Case(spark)
    for employee in (PLAIN, NO_PROFILE, TWICE, UNKNOWN, OTHER_COMPANY):
        case.leg(18, 60, "9:5", employee=employee, cost_code=9, to_post=101)
    case.leg(20, 70, "9:00", employee=PROVINCES, to_post=104)  # into both watched provinces
    case.leg(20, 80, "9:00", employee=PROVINCES, to_post=105)
    case.leg(22, 90, "9:00", employee=PROVINCES, from_post=104, to_post=1)
    case.posts |= {1: "Home", 101: "Field"}
    # The route to one post is stored once, however many forms use it.
    case.routes = list({(r["from_post"], r["to_post"]): r for r in case.routes}.values())
    names = ("employee_id", "personal_code", "tf_id", "first_name", "family_name", "company_id")
    people = [(e, 70 + e, 80 + e, f"N{e}", f"F{e}", 9 if e == OTHER_COMPANY else 8)
              for e in (PLAIN, NO_PROFILE, TWICE, PROVINCES, OTHER_COMPANY)]
    profile = lambda employee, unit, company: {
        "employee_id": employee, "unit_id": unit, "company_id": company,
        "rate1": 100 + unit, "rate2": 200, "rate3": 300, "rate4": 400,
    }
    given = case.tables() | {name: frame(spark, name, rows) for name, rows in {
        "employees": [dict(zip(names, p)) for p in people],
        "user_accounts": [{"user_id": u, "employee_id": e} for u, e in
                          [(50, PLAIN), (52, TWICE), (51, TWICE), (99, None)]],
        "profiles": [profile(PLAIN, 1, 8), profile(TWICE, 1, 8), profile(TWICE, 2, 8),
                     profile(PROVINCES, 1, None), profile(OTHER_COMPANY, 1, 9)],
        "units": [{"unit_id": 1, "title": "One"}, {"unit_id": 2, "title": "Two"}],
        "companies": [{"company_id": 8, "name": "Eight"}, {"company_id": 9, "name": "Nine"}],
        "places": [{"place_id": 3, "name": "State"}, {"place_id": 1003, "name": "City"}],
        "post_provinces": [
            {"post_id": p, "province_id": n, "province_name": f"P{n}"}
            for p, n in [(1, 1), (101, 2), (104, 4), (105, 5)]
        ],
        "missions": [
            _mission(11, PLAIN, "1402/10/15", end_date="1402/11/20", vehicle1=0, vehicle2=1, mis_code=3,
                     pay_year=1402, pay_month=5, city_id=1003, state_id=3),
            _mission(12, PLAIN, "1402/10/14", end_date="1402/10/20"),  # starts before the period
            _mission(13, NO_PROFILE, "1402/10/25", mis_code=0, city_id=77, state_id=3),
            _mission(14, TWICE, "1402/10/16", mis_code=1),
            _mission(15, UNKNOWN, "1402/10/16", mis_code=1),
            _mission(16, OTHER_COMPANY, "1402/10/16", mis_code=2),
        ],
    }.items()}
    return type("Given", (), given)()


def _report(tables, **options):
    return [r.asDict() for r in jobs.mission_report_for(tables, PERIOD, **options).collect()]


def _of(rows, employee, derived):
    return [r for r in rows if r["EmpIdRef"] == employee and (r["Id"] == 0) == derived]


def test_every_column_of_both_branches(tables):
    rows = _report(tables)
    (day,), (mission,) = _of(rows, PLAIN, True), _of(rows, PLAIN, False)
    assert day == {
        "Id": 0, "EmpIdRef": PLAIN, "TfIdRef": 71, "Name": "N1", "Family": "F1", "MTime": Decimal("1.0"),
        "prjCode": "9", "SDate": "1402/10/18", "EDate": "1402/10/18", "UserId": 50, "MTimeDesc": "",
        "Vehicle1Title": "", "Vehicle2Title": "", "Vehicle1": 2, "Vehicle2": 2, "MissionSubj": "",
        "MissionReport": "", "TimeIn": "905", "TimeOut": "1700", "Year": 0, "Mnt": 0, "AppDate": "0",
        "KDate": "0", "KUser": 0, "GpName": "One", "approve": 1, "CompanyId": 8, "CompanyName": "Eight",
        "CostPrice": 0, "LunchPrice": 0, "MisCode": 1, "MisCodeTitle": DEFAULT_PROVINCE, "PerPrice": 101,
        "City": 0, "State": 0, "Distance": 60,
        # The origin label has always carried the destination's name, and the other way round.
        "MisPlace": "از : Field, به : Home, مسافت: 60",
    }
    assert mission == {
        "Id": 11, "EmpIdRef": PLAIN, "TfIdRef": 81, "Name": "N1", "Family": "F1", "MTime": Decimal("2.0"),
        "prjCode": None, "SDate": "1402/10/15", "EDate": "1402/11/20", "UserId": None, "MTimeDesc": None,
        "Vehicle1Title": VEHICLE_PERSONAL, "Vehicle2Title": VEHICLE_COMPANY, "Vehicle1": 0, "Vehicle2": 1,
        "MissionSubj": None, "MissionReport": None, "TimeIn": None, "TimeOut": None, "Year": 1402, "Mnt": 5,
        "AppDate": "1402/5", "KDate": "1402/11/01", "KUser": 9, "GpName": "One", "approve": 0,
        "CompanyId": 8, "CompanyName": "Eight", "CostPrice": 5, "LunchPrice": 0, "MisCode": 3,
        "MisCodeTitle": REGION_OUTSIDE, "PerPrice": 300, "City": 1003, "State": 3,
        "MisPlace": "State-City", "Distance": 0,
    }
    order = [(r["EmpIdRef"], r["SDate"]) for r in rows]
    assert order == sorted(order) and not [r for r in rows if r["EmpIdRef"] == UNKNOWN]


def test_missing_and_repeated_records(tables):
    rows = _report(tables)
    (day,), (mission,) = _of(rows, NO_PROFILE, True), _of(rows, NO_PROFILE, False)
    assert [day[c] for c in ("CompanyId", "CompanyName", "GpName", "PerPrice", "UserId")] == [8] + [None] * 4
    assert [mission[c] for c in ("GpName", "PerPrice", "AppDate", "Mnt", "MisPlace")] == ["", None, None, 0, None]
    assert (mission["Vehicle1Title"], mission["MisCodeTitle"]) == (VEHICLE_COMPANY, REGION_INSIDE)
    # Two accounts, and two profiles met once for the unit and once for the rates.
    repeated = Counter((r["UserId"], r["GpName"], r["PerPrice"]) for r in _of(rows, TWICE, True))
    assert repeated == {(u, g, p): 1 for u in (51, 52) for g in ("One", "Two") for p in (101, 102)}
    assert len(_of(rows, TWICE, False)) == 2
    labels = Counter((r["SDate"], r["MisCodeTitle"]) for r in _of(rows, PROVINCES, True))
    assert labels == {("1402/10/20", "P4"): 1, ("1402/10/20", "P5"): 1, ("1402/10/22", "P1"): 1}


def test_corrected_report_repeats_nothing(tables):
    rows = _report(tables, policy=CORRECTED)
    (day,) = _of(rows, TWICE, True)
    assert (day["UserId"], day["GpName"], day["PerPrice"]) == (51, None, None)
    assert day["MisPlace"] == "از : Home, به : Field, مسافت: 60"
    assert len(_of(rows, TWICE, False)) == 1 and len(_of(rows, PROVINCES, True)) == 2


def test_company_filter(tables):
    """It has only ever applied to hand-entered missions; the corrected report filters both."""
    people = lambda rows, derived: {r["EmpIdRef"] for r in rows if (r["Id"] == 0) == derived}
    rows = _report(tables, company_id=9)
    assert people(rows, False) == {OTHER_COMPANY}
    assert people(rows, True) == {PLAIN, NO_PROFILE, TWICE, PROVINCES, OTHER_COMPANY}
    rows = _report(tables, company_id=9, policy=CORRECTED)
    assert people(rows, False) == people(rows, True) == {OTHER_COMPANY}


def test_days_with_many_labels_are_sorted_once(spark, tables):
    found = jobs.mission_report_for(tables, PERIOD)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(coalesce(titles") < plan.index("Sort [")  # the sort lies below
