"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a lazy DataFrame.

``tables_dir`` holds one ``<table>.parquet`` per input table. Jobs that take a report period
default to :func:`history`, the whole years the forms cover, and every employee and company;
the ``*_for`` builders accept any period, employee, company and policy.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.clock import has_colon, report_hhmm
from roadledger.functions.jalali import jalali_to_date, month_bounds, shift, to_gregorian, to_jalali
from roadledger.operators import (
    approval, audits, bonuses, days, forecast, graph, legs, overstated, payroll, provinces, rates,
    recovery, report, sketches, summaries, what_if,
)
from roadledger.operators.spans import EachMonth
from roadledger.plans.chain import chain_from_tables, ledger_chain, monthly_ledgers
from roadledger.policy import (
    CORRECTED, CORRECTED_COUNTS, DEFAULT, DEFAULT_COUNTS, EVERY_DAY, Period, Policy,
)
from roadledger.session import job_folder
from roadledger.sources import ingest
from roadledger.sources.tables import Tables

# The period of tables without any valid date: a day before all of them.
NO_DAYS = Period("0001/01/02", "0001/01/02")
LATE_FORM_DAYS = 30
# Columns of the selected report: name in the 37-column layout, name and type here.
SELECTION_COLUMNS = [
    ("Id", "mission_id", "long"), ("EmpIdRef", "employee_id", "long"), ("TfIdRef", "tf_id", "long"),
    ("Name", "first_name", "string"), ("Family", "family_name", "string"),
    ("MTime", "mtime", "decimal(9,1)"), ("prjCode", "prj_code", "string"),
    ("SDate", "start_date", "string"), ("EDate", "end_date", "string"), ("UserId", "user_id", "long"),
    ("approve", "approve", "int"), ("CostPrice", "cost_price", "long"), ("GpName", "gp_name", "string"),
    ("CompanyId", "company_id", "long"), ("CompanyName", "company_name", "string"),
    ("MisCode", "mis_code", "int"), ("MisCodeTitle", "mis_code_title", "string"),
    ("PerPrice", "per_price", "long"), ("MisPlace", "mis_place", "string"),
    ("Distance", "distance", "int"),
]
LATE_ARRIVAL_DAYS = 7


# --- periods ---------------------------------------------------------------------------


def form_days(forms: DataFrame) -> tuple[str, str] | None:
    """The earliest and latest valid form date as Jalali texts; None without one."""
    day = jalali_to_date(F.col("form_date"))
    first, last = forms.agg(F.min(day), F.max(day)).first()
    return (to_jalali(first), to_jalali(last)) if first else None


def months_of(days: tuple[str, str] | None) -> list[str]:
    """Every month from that of the first to that of the last day."""
    if days is None:
        return []
    numbers = [12 * int(day[:4]) + int(day[5:7]) - 1 for day in days]
    return [f"{n // 12:04d}/{n % 12 + 1:02d}" for n in range(numbers[0], numbers[1] + 1)]


def history(tables: Tables) -> Period:
    """The whole Jalali years from the earliest to the latest valid form date."""
    days = form_days(tables.work_forms)
    if days is None:
        return NO_DAYS
    return Period(f"{days[0][:4]}/01/01", month_bounds(f"{days[1][:4]}/12")[1])


# --- legs and days -------------------------------------------------------------------


def trip_legs_for(
    tables: Tables, period: Period, employee_id: int = -1, policy: Policy = DEFAULT
) -> DataFrame:
    return legs.trip_legs(
        tables.work_forms, tables.routes, tables.posts, period, employee_id, policy
    )


def _with_history(spark: SparkSession, tables_dir: str) -> tuple[Tables, Period]:
    t = Tables(spark, tables_dir)
    return t, history(t)


def trip_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying legs of the whole history, every employee."""
    return trip_legs_for(*_with_history(spark, tables_dir))


def trip_leg_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying legs that no report holds because a clock text has no colon, written to a
    quarantine table so that they can be corrected. With the trip legs they are all qualifying
    legs."""
    t = Tables(spark, tables_dir)
    table = job_folder(spark, "trip_leg_rejects", uuid.uuid4().hex)
    legs.leg_quarantine(t.work_forms, t.routes, t.posts, EVERY_DAY).write.parquet(table)
    return spark.read.parquet(table)


def clock_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every work form's start, end and overtime clocks read as HHMM integers."""
    forms = Tables(spark, tables_dir).work_forms
    clocks = ["begin_time", "end_time", "overtime"]
    bad = F.lit(False)
    for c in clocks:
        bad = bad | (F.col(c).isNotNull() & ~F.coalesce(has_colon(F.col(c)), F.lit(False)))
    return forms.select(
        "form_id",
        report_hhmm(F.col("begin_time")).alias("begin_hhmm"),
        report_hhmm(F.col("end_time")).alias("end_hhmm"),
        report_hhmm(F.col("overtime")).alias("overtime_hhmm"),
        bad.alias("bad_clock"),
    )


def mission_days_for(
    tables: Tables, period: Period, employee_id: int = -1, policy: Policy = DEFAULT
) -> DataFrame:
    return chain_from_tables(tables, period, employee_id, policy).days.select(*days.DAY_COLUMNS)


def mission_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One credited row per employee and travel day over the whole history."""
    return mission_days_for(*_with_history(spark, tables_dir))


# --- bonuses and ledger --------------------------------------------------------------


def return_bonus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return-day credits of the whole history, duplicate arrivals repeated."""
    chain = chain_from_tables(*_with_history(spark, tables_dir))
    return chain.returns.select(*bonuses.BONUS_COLUMNS)


def departure_bonus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-day departure credits of the whole history."""
    chain = chain_from_tables(*_with_history(spark, tables_dir))
    return chain.departures.select(*bonuses.BONUS_COLUMNS)


def merged_bonus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and return credits on one employee-day combined into a capped row."""
    chain = chain_from_tables(*_with_history(spark, tables_dir))
    return chain.merged.select(*bonuses.MERGED_COLUMNS)


def ledger_for(
    tables: Tables, period: Period, employee_id: int = -1, policy: Policy = DEFAULT
) -> DataFrame:
    """The credited-day ledger with its internal ``day`` DateType column."""
    return chain_from_tables(tables, period, employee_id, policy).ledger


def mission_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited employee-days of the whole history as the report has always computed them."""
    return ledger_for(*_with_history(spark, tables_dir)).select(*bonuses.LEDGER_COLUMNS)


def mission_ledger_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited employee-days of the whole history with the report's defects fixed."""
    ledger = ledger_for(*_with_history(spark, tables_dir), policy=CORRECTED)
    return ledger.select(*bonuses.LEDGER_COLUMNS)




# --- provinces and report ------------------------------------------------------------


def province_days_for(tables: Tables, period: Period, policy: Policy = DEFAULT) -> DataFrame:
    return provinces.province_days(tables.work_forms, tables.post_provinces, period, policy)


def province_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-days of the whole history touching the watched provinces."""
    return province_days_for(*_with_history(spark, tables_dir))


def day_province_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The province label(s) each credited employee-day of the history carries."""
    t, period = _with_history(spark, tables_dir)
    ledger = ledger_for(t, period, policy=DEFAULT_COUNTS)
    return provinces.day_province_labels(ledger, province_days_for(t, period))


def province_day_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province days of the history with the posts of their highest-numbered form."""
    t, period = _with_history(spark, tables_dir)
    return provinces.province_day_posts(province_days_for(t, period), t.work_forms, period)


def post_province_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with no, several or unnamed province rows."""
    t = Tables(spark, tables_dir)
    return provinces.post_province_check(t.posts, t.post_provinces)


def derived_report_for(
    tables: Tables,
    period: Period,
    employee_id: int = -1,
    company_id: int = -1,
    policy: Policy = DEFAULT,
    repeated: bool = True,
) -> DataFrame:
    """Credited days as report rows. With ``repeated`` off, equal rows that several arrivals of a day
    make are one row, with their number in ``copies``."""
    chain = chain_from_tables(tables, period, employee_id, policy)
    ledger = chain.ledger if repeated else chain.counted_ledger
    return report.derived_rows(
        ledger, tables.employees, tables.user_accounts, tables.profiles, tables.units,
        tables.companies, province_days_for(tables, period, policy), company_id, policy,
    )


def manual_missions_for(
    tables: Tables,
    period: Period,
    employee_id: int = -1,
    company_id: int = -1,
    policy: Policy = DEFAULT,
) -> DataFrame:
    return report.manual_missions(
        tables.missions, tables.employees, tables.profiles, tables.units, tables.companies,
        tables.places, period, employee_id, company_id, policy,
    )


def mission_report_for(
    tables: Tables,
    period: Period,
    employee_id: int = -1,
    company_id: int = -1,
    policy: Policy = DEFAULT,
) -> DataFrame:
    """The period report: derived and manual rows in the 37-column layout, sorted."""
    derived = derived_report_for(tables, period, employee_id, company_id, policy, repeated=False)
    manual = report.manual_rows(
        manual_missions_for(tables, period, employee_id, company_id, policy)
    )
    return report.sorted_report(derived, manual)


def derived_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited days of the history as report rows."""
    return derived_report_for(*_with_history(spark, tables_dir))


def manual_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-entered missions of the history with labels, unit, company and rate."""
    manual = manual_missions_for(*_with_history(spark, tables_dir))
    return manual.select(*report.MANUAL_COLUMNS)


def mission_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report over the whole history, every employee and company."""
    return mission_report_for(*_with_history(spark, tables_dir))


def mission_report_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report over the whole history with the report's defects fixed."""
    return mission_report_for(*_with_history(spark, tables_dir), policy=CORRECTED)


def mission_report_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as its users ask for it: the latest month, and one company's hand-entered
    missions. :func:`mission_report_for` takes any other month, employee and company."""
    t = Tables(spark, tables_dir)
    months = months_of(form_days(t.work_forms))
    period = Period(*month_bounds(months[-1])) if months else NO_DAYS
    found = mission_report_for(t, period, company_id=DEFAULT.default_company)
    return found.select(*[F.col(c).cast(kind).alias(name) for c, name, kind in SELECTION_COLUMNS])


# --- ingestion -----------------------------------------------------------------------


def work_form_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate work forms, drop reloaded copies, write the clean table (partitioned by
    Jalali month) and its quarantine under the checkpoint folder; return the clean table."""
    clean, _ = ingest.write_work_forms(
        spark, tables_dir, job_folder(spark, "work_form_ingest", uuid.uuid4().hex)
    )
    return clean


def work_form_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine written beside the clean work-form table: each rejected distinct row
    with the first rule it breaks."""
    _, rejects = ingest.write_work_forms(
        spark, tables_dir, job_folder(spark, "work_form_ingest", uuid.uuid4().hex)
    )
    return rejects


def arrival_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate arrivals and write them with their Gregorian day; repeats are kept."""
    return ingest.write_arrivals(spark, tables_dir, job_folder(spark, "arrival_ingest"))


def mission_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate hand-entered missions and write the distinct valid rows."""
    return ingest.write_missions(spark, tables_dir, job_folder(spark, "mission_ingest"))


# --- audits --------------------------------------------------------------------------


def name_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee, post and unit names with Persian letter variants and edge spaces folded."""
    t = Tables(spark, tables_dir)
    return audits.name_normalize(t.employees, t.posts, t.units)


def post_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose names collide ignoring case and trailing spaces."""
    return audits.post_name_matches(Tables(spark, tables_dir).posts)


def employee_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the report repeats each employee's rows through duplicate records."""
    t = Tables(spark, tables_dir)
    return audits.employee_fanout_audit(t.employees, t.profiles, t.user_accounts)


def duplicate_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-days with more than one arrival record."""
    return audits.duplicate_arrivals(Tables(spark, tables_dir).arrivals)


def unrouted_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work forms the report drops for lack of a route in their direction."""
    t = Tables(spark, tables_dir)
    return audits.unrouted_forms(t.work_forms, t.routes)


def employee_company_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose employee and profile records name different companies."""
    t = Tables(spark, tables_dir)
    return audits.employee_company_mismatch(t.employees, t.profiles)


def employee_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One enriched row per employee, as the report attaches account, profile and company."""
    t = Tables(spark, tables_dir)
    return audits.employee_directory(t.employees, t.user_accounts, t.profiles, t.units, t.companies)


def reloaded_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-form ids stored more than once."""
    return audits.reloaded_forms(Tables(spark, tables_dir).work_forms)


def unknown_employee_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of forms, arrivals and missions whose employee is unknown."""
    t = Tables(spark, tables_dir)
    return audits.unknown_employee_rows(t.work_forms, t.arrivals, t.missions, t.employees)


def route_asymmetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post pairs stored one way only or with different distances each way."""
    return audits.route_asymmetry(Tables(spark, tables_dir).routes)


def route_table_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed route pairs stored twice or with a missing distance."""
    return audits.route_table_check(Tables(spark, tables_dir).routes)


def clock_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid work forms whose end clock is earlier than their start clock."""
    return audits.clock_anomalies(ingest.clean_work_forms(Tables(spark, tables_dir).work_forms))


def late_form_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work forms recorded more than 30 days after their day, per employee and month."""
    clean = ingest.clean_work_forms(Tables(spark, tables_dir).work_forms)
    return audits.late_records(clean, "work_day", "form_date", LATE_FORM_DAYS)


def arrival_late_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals recorded more than 7 days after the return day, per employee and month."""
    clean = ingest.clean_arrivals(Tables(spark, tables_dir).arrivals)
    return audits.late_records(clean, "arrival_day", "arrived_date", LATE_ARRIVAL_DAYS)


# --- ledger reconciliations and summaries ----------------------------------------------


def _corrected_ledger(spark: SparkSession, tables_dir: str) -> tuple[Tables, DataFrame]:
    t, period = _with_history(spark, tables_dir)
    return t, ledger_for(t, period, policy=CORRECTED_COUNTS)


def cross_employee_bonus_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bonuses the report drops because someone else merged bonuses that date."""
    t, period = _with_history(spark, tables_dir)
    chain = chain_from_tables(t, period, policy=DEFAULT_COUNTS)
    return summaries.cross_employee_bonus_loss(chain.departures, chain.returns, chain.merged, period)


def period_edge_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited rows the report dates after the period end."""
    t, period = _with_history(spark, tables_dir)
    return summaries.period_edge_overlap(ledger_for(t, period, policy=DEFAULT_COUNTS), period)


def double_credit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-days credited more than one full day."""
    _, ledger = _corrected_ledger(spark, tables_dir)
    return summaries.double_credit_days(ledger)


def missing_rate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited days that cannot be priced."""
    t, ledger = _corrected_ledger(spark, tables_dir)
    return summaries.missing_rate_days(ledger, t.profiles)


def unreturned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long trip days with neither travel nor an arrival the next day."""
    t, ledger = _corrected_ledger(spark, tables_dir)
    return summaries.unreturned_trips(ledger, ingest.clean_arrivals(t.arrivals))


def arrival_without_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals that earn nothing: no long trip the day before."""
    t = Tables(spark, tables_dir)
    daily = chain_from_tables(t, EVERY_DAY, policy=DEFAULT_COUNTS).days
    return summaries.arrival_without_trip(ingest.clean_arrivals(t.arrivals), daily)


def project_month_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited days per project code and month."""
    _, ledger = _corrected_ledger(spark, tables_dir)
    return summaries.project_month_days(ledger)


def employee_month_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited work and bonus days per employee and month."""
    _, ledger = _corrected_ledger(spark, tables_dir)
    return summaries.employee_month_days(ledger)


def employee_month_allowance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowance amount per employee and month."""
    t, ledger = _corrected_ledger(spark, tables_dir)
    return summaries.employee_month_allowance(ledger, t.profiles)


def company_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travellers, days and allowance per company and month."""
    t, ledger = _corrected_ledger(spark, tables_dir)
    allowance = summaries.employee_month_allowance(ledger, t.profiles)
    return summaries.company_month_summary(allowance, t.profiles, t.companies)


def band_month_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited days per month, distance band and credit kind."""
    _, ledger = _corrected_ledger(spark, tables_dir)
    return summaries.band_month_distribution(ledger)


def province_month_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited days per destination-province label and month."""
    t, period = _with_history(spark, tables_dir)
    ledger = ledger_for(t, period, policy=CORRECTED_COUNTS)
    labels = provinces.one_label_per_day(province_days_for(t, period))
    return summaries.province_month_days(ledger, labels)


def manual_derived_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-days claimed by both a hand-entered mission and credited work forms."""
    t, ledger = _corrected_ledger(spark, tables_dir)
    return summaries.manual_derived_overlap(ledger, ingest.clean_missions_full(t.missions))


def mission_trip_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive credited days per employee."""
    _, ledger = _corrected_ledger(spark, tables_dir)
    return summaries.mission_trip_spans(ledger)


def closed_period_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-days of the history whose credit changes once records entered after its last day
    (UTC) are included."""
    t, period = _with_history(spark, tables_dir)
    closing = F.lit(f"{to_gregorian(shift(period.end, 1))} 00:00:00+00:00").cast("timestamp")
    before = chain_from_tables_filtered(t, closing, period)
    after = ledger_for(t, period, policy=CORRECTED_COUNTS)
    return summaries.closed_period_restatement(before, after)


def chain_from_tables_filtered(t: Tables, closing: F.Column, period: Period) -> DataFrame:
    """The corrected ledger from forms and arrivals recorded before ``closing``."""
    recorded = F.col("recorded_at") < closing
    chain = ledger_chain(
        t.work_forms.where(recorded), t.routes, t.posts, t.arrivals.where(recorded), period,
        policy=CORRECTED_COUNTS,
    )
    return chain.ledger


def manual_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved hand-entered mission time and cost per employee and pay month."""
    clean = ingest.clean_missions_full(Tables(spark, tables_dir).missions)
    return summaries.manual_month_totals(clean)


def mission_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one employee's missions with overlapping dates."""
    clean = ingest.clean_missions_full(Tables(spark, tables_dir).missions)
    return summaries.mission_overlaps(clean)


def route_usage_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most travelled qualifying routes over all dates."""
    return summaries.route_usage_top(trip_legs_for(Tables(spark, tables_dir), EVERY_DAY))


def post_month_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying legs into and out of each post per month."""
    t = Tables(spark, tables_dir)
    return summaries.post_month_traffic(trip_legs_for(t, EVERY_DAY), t.posts)


def employee_travel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel days, legs and distances per employee over all dates."""
    return summaries.employee_travel_profile(trip_legs_for(Tables(spark, tables_dir), EVERY_DAY))


def employee_travel_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest run of credited days that each employee began in each Jalali year."""
    _, ledger = _corrected_ledger(spark, tables_dir)
    return summaries.longest_spans(summaries.mission_trip_spans(ledger))


def post_pair_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs per route and day, and the route's share of that day's legs beside its usual share."""
    return summaries.route_day_load(trip_legs_for(Tables(spark, tables_dir), EVERY_DAY))


# --- rates and pay ---------------------------------------------------------------------


def rate_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each employee's daily rates were in force."""
    return rates.rate_periods(Tables(spark, tables_dir).rates)


def pay_items_for(tables: Tables, period: Period) -> DataFrame:
    """Everything that the pay sheet of ``period`` pays for, with its price."""
    claimed = ingest.clean_missions(tables.missions).where(
        F.col("start_date").between(period.start, period.end)
    )
    ledger = ledger_for(tables, period, policy=CORRECTED_COUNTS)
    return payroll.pay_items(ledger, claimed, tables.employees, tables.rates)


def correction_backpay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the historical crediting rules, run month by month, over- or underpaid."""
    t = Tables(spark, tables_dir)
    months = months_of(form_days(t.work_forms)) or [NO_DAYS.start[:7]]
    paid, due = monthly_ledgers(
        t, EachMonth(months[0], months[-1]), [DEFAULT_COUNTS, CORRECTED_COUNTS]
    )
    return payroll.backpay(paid, due, t.rates)


def rate_change_impact(
    spark: SparkSession, tables_dir: str, closing_date: str | None = None
) -> DataFrame:
    """Credited days whose rate differs from the one in force when the history was closed (on its
    last day, unless ``closing_date`` names another)."""
    t, period = _with_history(spark, tables_dir)
    ledger = ledger_for(t, period, policy=CORRECTED_COUNTS)
    return payroll.rate_changes(ledger, t.rates, F.lit(to_gregorian(closing_date or period.end)))


def unit_month_allowance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travellers, days and allowance per organisational unit and month."""
    t, ledger = _corrected_ledger(spark, tables_dir)
    allowance = summaries.employee_month_allowance(ledger, t.profiles)
    return summaries.unit_month_summary(allowance, t.profiles, t.units)


def unrouted_day_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-days that would earn another credit or band if forms without a stored route counted
    at the shortest known road distance."""
    t, period = _with_history(spark, tables_dir)
    found = graph.route_shortest_distance(spark, t.routes, t.work_forms)
    return recovery.recovered_days(t.work_forms, t.routes, t.posts, t.arrivals, found, period)


# Distances (km) to try: from which a leg counts, earns bonuses, and earns a full return day.
TRIED_LIMITS = list(itertools.product((50, 75, 100), (140, 170, 200), (300, 350, 400)))


def distance_policy_costs(
    spark: SparkSession, tables_dir: str, limits: list[tuple[int, int, int]] = TRIED_LIMITS
) -> DataFrame:
    """What the allowance would have cost each year under other distance limits."""
    t, period = _with_history(spark, tables_dir)
    return what_if.limit_costs(
        t.work_forms, t.routes, t.posts, t.arrivals, t.rates, period, limits
    ).select(
        "near", "long", "far", "jalali_year", "n_employees", "days", "unpriced_days", "amount"
    )


def form_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each form counted, why not, and what its employee would lose without it."""
    t, period = _with_history(spark, tables_dir)
    return what_if.form_outcomes(
        t.work_forms, t.routes, t.posts, t.arrivals, t.employees, t.rates, period
    )


def unit_month_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's allowance for the coming month, and forecasts of the last six months beside what
    they came to."""
    t, period = _with_history(spark, tables_dir)
    sheet = payroll.pay_sheet(pay_items_for(t, period))
    totals = job_folder(spark, "unit_month_forecast", uuid.uuid4().hex)
    forecast.unit_totals(sheet, t.profiles).write.parquet(totals)
    return forecast.forecast_months(spark.read.parquet(totals))


# --- route graph, sketches, model ----------------------------------------------------


def route_shortest_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest road distance for post pairs travelled without a stored route."""
    t = Tables(spark, tables_dir)
    return graph.route_shortest_distance(spark, t.routes, t.work_forms)


def overstated_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored distances longer than a way through other posts, with the days paid too high for it."""
    t = Tables(spark, tables_dir)
    trips = legs.trip_legs(t.work_forms, t.routes, t.posts, EVERY_DAY, keep_day=True)
    return overstated.with_lifted_days(overstated.overstated_pairs(spark, t.routes), trips)


def post_route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected networks of posts over stored routes."""
    t = Tables(spark, tables_dir)
    return graph.post_route_components(spark, t.routes, t.posts)


def approx_distinct_travellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct travellers per destination post and month."""
    return sketches.approx_distinct_travellers(trip_legs_for(Tables(spark, tables_dir), EVERY_DAY))


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile leg distance per band and month."""
    return sketches.approx_distance_quantiles(trip_legs_for(Tables(spark, tables_dir), EVERY_DAY))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes carrying at least one percent of all qualifying legs.

    The small summaries of all partitions are stored first, so the forms are read once."""
    legs = trip_legs_for(Tables(spark, tables_dir), EVERY_DAY)
    folder = job_folder(spark, "approx_top_routes", uuid.uuid4().hex)
    sketches.route_summaries(legs).write.parquet(folder)
    return sketches.top_routes(spark.read.parquet(folder))


def mission_approval_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval probability of held-out hand-entered missions."""
    scored = approval.mission_approval_model(Tables(spark, tables_dir).missions)
    return scored.select("mission_id", "p_approve")
