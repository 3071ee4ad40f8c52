"""Hand-derived ledger cases: every threshold, period edge and known quirk of the rules.

The period is 1402/10/15 .. 1402/10/25; days below are days of month 1402/10. An expected
row is (day, credit, band).
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from builders import Case
from roadledger.plans.chain import ledger_chain
from roadledger.policy import CORRECTED, DEFAULT, Period

PERIOD = Period("1402/10/15", "1402/10/25")


def ledger_rows(spark, case: Case, policy=DEFAULT, employee_id=-1, employee=None):
    t = case.tables()
    chain = ledger_chain(
        t["work_forms"], t["routes"], t["posts"], t["arrivals"], PERIOD, employee_id, policy
    )
    rows = chain.ledger.collect()
    if employee is not None:
        rows = [r for r in rows if r.employee_id == employee]
    return rows


def simple(rows):
    return Counter((int(r.ledger_date[-2:]), float(r.credit), r.band) for r in rows)


def expect(*rows):
    return Counter(rows)


CASES = {
    "below_minimum": (lambda c: c.leg(18, 49, "7:00").arrive(19), expect()),
    "at_minimum": (lambda c: c.leg(18, 50, "7:00").arrive(19), expect((18, 1.0, 1))),
    "below_bonus_distance": (lambda c: c.leg(18, 139, "7:00").arrive(19), expect((18, 1.0, 1))),
    "bonus_distance_and_cutoff": (
        lambda c: c.leg(18, 140, "8:0").arrive(19),
        expect((17, 0.5, 2), (18, 1.0, 2), (19, 0.5, 2)),
    ),
    "one_digit_minute_is_tens": (
        lambda c: c.leg(18, 299, "8:1").arrive(19), expect((18, 1.0, 2), (19, 0.5, 2))
    ),
    "full_return": (lambda c: c.leg(18, 300, "9:00").arrive(19), expect((18, 1.0, 4), (19, 1.0, 4))),
    "no_next_day_arrival": (lambda c: c.leg(18, 300, "9:00").arrive(18), expect((18, 1.0, 4))),
    "trip_the_day_before": (
        lambda c: c.leg(17, 60, "9:00").leg(18, 200, "7:00"), expect((17, 1.0, 1), (18, 1.0, 2))
    ),
    "short_trip_the_day_before": (
        lambda c: c.leg(17, 40, "9:00").leg(18, 200, "7:00"), expect((17, 0.5, 2), (18, 1.0, 2))
    ),
    "merge_departure_longer": (
        lambda c: c.leg(18, 200, "9:00").leg(20, 350, "7:00").arrive(19),
        expect((18, 1.0, 2), (19, 1.0, 4), (20, 1.0, 4)),
    ),
    "merge_tie_and_cap": (
        lambda c: c.leg(18, 300, "9:00").leg(20, 300, "7:00").arrive(19),
        expect((18, 1.0, 4), (19, 1.0, 4), (20, 1.0, 4)),
    ),
    "return_on_a_work_day": (
        lambda c: c.leg(18, 300, "9:00").leg(19, 60, "9:00").arrive(19),
        expect((18, 1.0, 4), (19, 1.0, 1), (19, 1.0, 4)),
    ),
    "work_before_start": (lambda c: c.leg(14, 300, "9:00").arrive(15), expect((15, 1.0, 4))),
    "work_on_start": (lambda c: c.leg(15, 200, "7:00"), expect((15, 1.0, 2))),
    "arrival_on_end_plus_one": (lambda c: c.leg(25, 300, "9:00").arrive(26), expect((25, 1.0, 4))),
    "work_on_end_plus_one": (
        lambda c: c.leg(26, 300, "7:00").arrive(27),
        expect((25, 0.5, 4), (26, 1.0, 4), (27, 1.0, 4)),
    ),
    "duplicate_arrival": (
        lambda c: c.leg(18, 300, "9:00").arrive(19).arrive(19),
        expect((18, 1.0, 4), (19, 1.0, 4), (19, 1.0, 4)),
    ),
    "route_only_reversed": (lambda c: c.leg(18, 200, "9:00", reverse_only=True), expect()),
    "null_start": (lambda c: c.leg(18, 200, None), expect((18, 1.0, 2))),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_default_rules(spark, name):
    build, expected = CASES[name]
    case = build(Case(spark))
    assert simple(ledger_rows(spark, case)) == expected


def test_mixed_legs_take_independent_maxima(spark):
    case = Case(spark).leg(18, 60, "7:00", cost_code=9).leg(18, 200, "13:00", cost_code=10)
    rows = ledger_rows(spark, case)
    assert simple(rows) == expect((17, 0.5, 2), (18, 1.0, 2))
    work = [r for r in rows if r.kind == "work"][0]
    # Text comparison: '9' is greater than '10'.
    assert work.cost_code_max == "9"
    assert work.begin_min == 700 and work.max_distance == 200


def test_merged_row_takes_longer_departure_attributes(spark):
    case = Case(spark).leg(18, 200, "9:00").leg(20, 350, "7:00").arrive(19)
    merged = [r for r in ledger_rows(spark, case) if r.kind == "merged"]
    assert len(merged) == 1 and merged[0].begin_min == 700 and merged[0].credit == Decimal("1.0")


def test_merged_row_tie_goes_to_return(spark):
    case = Case(spark).leg(18, 300, "9:00").leg(20, 300, "7:00").arrive(19)
    merged = [r for r in ledger_rows(spark, case) if r.kind == "merged"]
    assert len(merged) == 1 and merged[0].begin_min == 900


def _two_employees(spark):
    case = Case(spark).leg(18, 200, "9:00").leg(20, 350, "7:00").arrive(19)
    return case.leg(20, 200, "7:00", employee=8)


def test_other_employees_merge_removes_bonus(spark):
    rows = ledger_rows(spark, _two_employees(spark), employee=8)
    assert simple(rows) == expect((20, 1.0, 2))


def test_single_employee_run_keeps_bonus(spark):
    rows = ledger_rows(spark, _two_employees(spark), employee_id=8)
    assert simple(rows) == expect((19, 0.5, 2), (20, 1.0, 2))


def test_corrected_keeps_bonus_of_other_employee(spark):
    rows = ledger_rows(spark, _two_employees(spark), policy=CORRECTED, employee=8)
    assert simple(rows) == expect((19, 0.5, 2), (20, 1.0, 2))


def test_corrected_drops_days_after_end(spark):
    case = Case(spark).leg(26, 300, "7:00").arrive(27)
    assert simple(ledger_rows(spark, case, policy=CORRECTED)) == expect((25, 0.5, 4))


def test_corrected_counts_one_arrival_per_day(spark):
    case = Case(spark).leg(18, 300, "9:00").arrive(19).arrive(19)
    assert simple(ledger_rows(spark, case, policy=CORRECTED)) == expect((18, 1.0, 4), (19, 1.0, 4))


def test_itinerary_names_are_swapped_unless_corrected(spark):
    case = Case(spark).leg(18, 120, "9:00")
    default = ledger_rows(spark, case)[0].itinerary
    fixed = ledger_rows(spark, case, policy=CORRECTED)[0].itinerary
    assert default.startswith("از : P101") and ", به : HQ" in default
    assert fixed.startswith("از : HQ") and ", به : P101" in fixed
    assert default.endswith("مسافت: 120")


def test_leg_without_colon_is_quarantined(spark):
    from roadledger.operators.legs import leg_quarantine

    case = Case(spark).leg(18, 200, "800").leg(19, 200, "8:00")
    t = case.tables()
    held = leg_quarantine(t["work_forms"], t["routes"], t["posts"], PERIOD).collect()
    assert [(r.form_id, r.reason) for r in held] == [(1, "begin_time")]
    assert simple(ledger_rows(spark, case)) == expect((18, 0.5, 2), (19, 1.0, 2))
