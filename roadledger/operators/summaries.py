"""Summaries and reconciliations over legs, the credited-day ledger and missions.

Monthly keys are the first seven characters of a Jalali date text (``1402/10``). Sums of
credits are ``decimal(20,1)``, wide enough for any realistic history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.jalali import date_to_jalali, jalali_month, jalali_to_date, to_gregorian
from roadledger.operators.report import rate_for_code
from roadledger.policy import DEFAULT, Period, Policy

SUM = "decimal(20,1)"
AMOUNT = "decimal(30,1)"


def _month(col: str) -> F.Column:
    return jalali_month(F.col(col)).alias("jalali_month")


# --- ledger reconciliations ------------------------------------------------------------


def cross_employee_bonus_loss(
    departures: DataFrame, returns: DataFrame, merged: DataFrame, period: Period
) -> DataFrame:
    """Single bonuses the report drops only because another employee merged bonuses on the
    same date (the removal matches the date alone)."""
    singles = departures.select(
        "employee_id", "bonus_day", "bonus_date", F.lit("departure").alias("kind"), "credit"
    ).unionByName(
        returns.select(
            "employee_id", "bonus_day", "bonus_date", F.lit("return").alias("kind"), "credit"
        )
    )
    merged_days = merged.select("bonus_day").distinct()
    own = merged.select("employee_id", "bonus_day").distinct()
    lost = singles.join(merged_days, "bonus_day", "left_semi").join(
        own, ["employee_id", "bonus_day"], "left_anti"
    )
    if period.start is not None:
        lost = lost.where(F.col("bonus_day") >= F.lit(to_gregorian(period.start)))
    return lost.select("employee_id", "bonus_date", "kind", "credit")


def period_edge_overlap(ledger: DataFrame, period: Period) -> DataFrame:
    """Ledger rows dated after the period end (end + 1 work and its bonuses)."""
    return ledger.where(F.col("day") > F.lit(to_gregorian(period.end))).select(
        "employee_id", "ledger_date", "kind", "max_distance", "credit", "band"
    )


def double_credit_days(ledger: DataFrame) -> DataFrame:
    """Employee-days credited more than one full day, with the kinds involved."""
    return (
        ledger.groupBy("employee_id", "ledger_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("credit").cast(SUM).alias("credit"),
            F.array_join(F.array_sort(F.collect_set("kind")), ",").alias("kinds"),
        )
        .where(F.col("credit") > 1)
    )


def profile_rates(profiles: DataFrame) -> DataFrame:
    """Per employee: number of profiles and, for a sole profile, its four rates."""
    one = F.count(F.lit(1)) == 1
    return profiles.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("n_profiles"),
        *[F.when(one, F.max(f"rate{k}")).alias(f"rate{k}") for k in (1, 2, 3, 4)],
    )


def missing_rate_days(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ledger rows that cannot be priced, with the first reason."""
    rows = ledger.join(profile_rates(profiles), "employee_id", "left")
    rate = rate_for_code(F.col("band"))
    reason = (
        F.when(F.col("n_profiles").isNull(), F.lit("no_profile"))
        .when(F.col("n_profiles") > 1, F.lit("many_profiles"))
        .when(rate.isNull(), F.lit("null_rate"))
    )
    return (
        rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("employee_id", "ledger_date", "kind", "band", "credit", "reason")
    )


def unreturned_trips(ledger: DataFrame, arrivals: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Long work days ending a run of travel with no arrival recorded the next day."""
    work = ledger.where(F.col("kind") == "work")
    long_days = work.where(F.col("max_distance") >= policy.bonus_distance).withColumn(
        "next_day", F.date_add("day", 1)
    )
    next_work = work.select("employee_id", F.col("day").alias("next_day"))
    arrived = arrivals.select("employee_id", F.col("arrival_day").alias("next_day"))
    return (
        long_days.join(next_work, ["employee_id", "next_day"], "left_anti")
        .join(arrived, ["employee_id", "next_day"], "left_anti")
        .select("employee_id", "ledger_date", "max_distance")
    )


def arrival_without_trip(
    arrivals: DataFrame, days: DataFrame, policy: Policy = DEFAULT
) -> DataFrame:
    """Arrivals whose day before has no trip day of at least the bonus distance."""
    long_days = days.where(F.col("max_distance") >= policy.bonus_distance).select(
        "employee_id", F.date_add("day", 1).alias("arrival_day")
    )
    return arrivals.join(long_days, ["employee_id", "arrival_day"], "left_anti").select(
        "arrival_id", "employee_id", "arrived_date"
    )


# --- monthly summaries -----------------------------------------------------------------


def project_month_days(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("cost_code_max", _month("ledger_date")).agg(
        F.sum("credit").cast(SUM).alias("days"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("employee_id").alias("n_employees"),
    )


def employee_month_days(ledger: DataFrame) -> DataFrame:
    is_work = F.col("kind") == "work"
    return ledger.groupBy("employee_id", _month("ledger_date")).agg(
        F.sum("credit").cast(SUM).alias("days"),
        F.count(F.when(is_work, F.lit(1))).alias("work_days"),
        F.coalesce(F.sum(F.when(~is_work, F.col("credit"))), F.lit(0)).cast(SUM).alias("bonus_days"),
    )


def employee_month_allowance(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Credited days times the daily rate of each day's band, per employee and month.

    The amount is NULL unless the employee has exactly one profile and every needed rate
    is present.
    """
    rows = ledger.join(profile_rates(profiles), "employee_id", "left")
    rate = rate_for_code(F.col("band"))
    profile_ok = F.coalesce(F.col("n_profiles") == 1, F.lit(False))
    agg = rows.groupBy("employee_id", _month("ledger_date")).agg(
        F.sum("credit").cast(SUM).alias("days"),
        F.sum(F.col("credit") * rate).alias("raw_amount"),
        F.count(F.when(rate.isNull(), F.lit(1))).alias("missing_rates"),
        F.max(profile_ok).alias("profile_ok"),
    )
    amount = F.when(F.col("profile_ok") & (F.col("missing_rates") == 0), F.col("raw_amount"))
    return agg.select(
        "employee_id", "jalali_month", "days", amount.cast(AMOUNT).alias("amount"), "profile_ok"
    )


def company_month_summary(
    allowance: DataFrame, profiles: DataFrame, companies: DataFrame, policy: Policy = DEFAULT
) -> DataFrame:
    company = profiles.groupBy("employee_id").agg(F.min("company_id").alias("company_id"))
    rows = allowance.join(company, "employee_id", "left").withColumn(
        "company_id", F.coalesce(F.col("company_id"), F.lit(policy.default_company).cast("long"))
    )
    agg = rows.groupBy("company_id", "jalali_month").agg(
        F.countDistinct("employee_id").alias("n_employees"),
        F.sum("days").cast(SUM).alias("days"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
    )
    names = companies.select("company_id", F.col("name").alias("company_name"))
    return agg.join(names, "company_id", "left").select(
        "company_id", "company_name", "jalali_month", "n_employees", "days", "amount"
    )


def unit_month_summary(allowance: DataFrame, profiles: DataFrame, units: DataFrame) -> DataFrame:
    """Allowances per unit and month. An employee counts in the least unit of its profiles; those
    without any form a group of their own."""
    unit = profiles.groupBy("employee_id").agg(F.min("unit_id").alias("unit_id"))
    agg = allowance.join(unit, "employee_id", "left").groupBy("unit_id", "jalali_month").agg(
        F.countDistinct("employee_id").alias("n_employees"),
        F.sum("days").cast(SUM).alias("days"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
    )
    titles = units.select("unit_id", F.col("title").alias("unit_title"))
    return agg.join(titles, "unit_id", "left").select(
        "unit_id", "unit_title", "jalali_month", "n_employees", "days", "amount"
    )


def band_month_distribution(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(_month("ledger_date"), "band", "kind").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("credit").cast(SUM).alias("credit"),
        F.countDistinct("employee_id").alias("n_employees"),
    )


def province_month_days(
    ledger: DataFrame, day_labels: DataFrame, policy: Policy = DEFAULT
) -> DataFrame:
    """Credited days per destination-province label and month, one label per day."""
    rows = ledger.join(day_labels, ["employee_id", "ledger_date"], "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(policy.default_province))
    )
    return rows.groupBy(_month("ledger_date"), "label").agg(
        F.sum("credit").cast(SUM).alias("days"),
        F.countDistinct("employee_id").alias("n_employees"),
    )


# --- missions against the ledger -------------------------------------------------------


def mission_days_exploded(missions: DataFrame) -> DataFrame:
    """One row per (mission, calendar day it covers), for equi-joins on the day.

    A date-range overlap becomes an equality on (employee, day), so Spark can hash-partition
    it instead of comparing every pair of an employee's rows.
    """
    return missions.withColumn("day", F.explode(F.sequence("start_day", "end_day")))


def manual_derived_overlap(ledger: DataFrame, missions: DataFrame) -> DataFrame:
    """Employee-days credited in the ledger and also covered by a hand-entered mission."""
    per_day = ledger.groupBy("employee_id", "day", "ledger_date").agg(
        F.sum("credit").cast(SUM).alias("ledger_credit")
    )
    covered = mission_days_exploded(
        missions.select("mission_id", "employee_id", "start_day", "end_day", "mtime", "approve")
        .distinct()
    )
    return per_day.join(covered, ["employee_id", "day"]).select(
        "employee_id", "ledger_date", "mission_id", "ledger_credit", "mtime", "approve"
    )


# Missions of one employee meet in stretches of so many days.
STRETCH_DAYS = 32


def mission_overlaps(missions: DataFrame) -> DataFrame:
    """Pairs of one employee's missions whose date ranges share days, with their number.

    Two ranges overlap exactly if one of them starts within the other. So a mission waits in every
    stretch of days that it covers, and the later one of a pair meets it in the stretch where it
    starts: each pair meets once, however many days it shares.
    """
    spans = missions.select("mission_id", "employee_id", "start_day", "end_day").distinct()
    stretch = lambda day: F.floor(F.unix_date(F.col(day)) / STRETCH_DAYS)
    waiting = spans.withColumn("stretch", F.explode(F.sequence(stretch("start_day"), stretch("end_day"))))
    starting = spans.select(
        "employee_id", stretch("start_day").alias("stretch"), F.col("mission_id").alias("later_id"),
        F.col("start_day").alias("later_start"), F.col("end_day").alias("later_end"),
    )
    # Of two that start on one day, the greater id counts as the later one.
    is_later = F.struct("start_day", "mission_id") < F.struct("later_start", "later_id")
    shared = F.datediff(F.least("end_day", "later_end"), F.col("later_start")) + 1
    return (
        waiting.join(starting, ["employee_id", "stretch"])
        .where(is_later & (F.col("later_start") <= F.col("end_day"))
               & (F.col("mission_id") != F.col("later_id")))
        .groupBy("employee_id", F.least("mission_id", "later_id").alias("mission_id_a"),
                 F.greatest("mission_id", "later_id").alias("mission_id_b"))
        .agg(F.sum(shared).cast("int").alias("overlap_days"))
    )


def mission_trip_spans(ledger: DataFrame) -> DataFrame:
    """Maximal runs of consecutive credited days per employee.

    Days minus their rank within the employee is constant along a run (gaps and islands).
    The window holds one row per credited day of one employee, bounded by the calendar.
    """
    per_day = ledger.groupBy("employee_id", "day").agg(
        F.sum("credit").alias("credit"), F.max("max_distance").alias("max_distance")
    )
    rank = F.row_number().over(Window.partitionBy("employee_id").orderBy("day"))
    islands = per_day.withColumn("run", F.date_sub(F.col("day"), rank))
    return islands.groupBy("employee_id", "run").agg(
        date_to_jalali(F.min("day")).alias("first_date"),
        date_to_jalali(F.max("day")).alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("credit").cast(SUM).alias("credit"),
        F.max("max_distance").alias("max_distance"),
    ).drop("run")


def longest_spans(spans: DataFrame) -> DataFrame:
    """The longest span that each employee began in each Jalali year; of equals, the earliest."""
    year = F.substring("first_date", 1, 4).cast("int").alias("jalali_year")
    # Valid dates sort as texts; the day number turns "earliest" into "greatest".
    before = -F.unix_date(jalali_to_date(F.col("first_date")))
    best = F.max_by(
        F.struct("first_date", "last_date", "n_days", "credit"), F.struct("n_days", before)
    )
    return spans.groupBy("employee_id", year).agg(best.alias("best")).select(
        "employee_id", "jalali_year", "best.*"
    )


def manual_month_totals(missions: DataFrame) -> DataFrame:
    """Approved hand-entered mission time and cost per employee and pay month."""
    return (
        missions.where(
            (F.col("approve") == 1) & F.col("pay_year").isNotNull() & F.col("pay_month").isNotNull()
        )
        .groupBy("employee_id", "pay_year", "pay_month")
        .agg(
            F.count(F.lit(1)).alias("n_missions"),
            F.sum("mtime").cast(SUM).alias("mtime"),
            F.sum("cost_price").cast("long").alias("cost"),
        )
    )


def closed_period_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Employee-days whose summed credit changes once late records are included."""
    b = before.groupBy("employee_id", "ledger_date").agg(F.sum("credit").alias("credit_before"))
    a = after.groupBy("employee_id", "ledger_date").agg(F.sum("credit").alias("credit_after"))
    both = b.join(a, ["employee_id", "ledger_date"], "full_outer").select(
        "employee_id",
        "ledger_date",
        F.coalesce("credit_before", F.lit(0)).cast(SUM).alias("credit_before"),
        F.coalesce("credit_after", F.lit(0)).cast(SUM).alias("credit_after"),
    )
    return both.where(F.col("credit_before") != F.col("credit_after"))


# --- legs ------------------------------------------------------------------------------


def route_usage_top(legs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most travelled routes; the ranking is the feature, so only those rows
    leave the aggregation (a per-partition top-k, then one merge)."""
    per_route = legs.groupBy("from_post", "to_post").agg(
        F.min("distance").alias("distance"),
        F.count(F.lit(1)).alias("n_legs"),
        F.countDistinct("employee_id").alias("n_employees"),
    )
    order = [F.col("n_legs").desc(), F.col("from_post").asc(), F.col("to_post").asc()]
    best = per_route.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "from_post", "to_post", "distance", "n_legs", "n_employees")


def route_day_load(legs: DataFrame) -> DataFrame:
    """Legs of each route on each day, as a share of the day's legs and of all legs.

    Legs are counted once per route and day; the totals are sums of these counts.
    """
    load = legs.groupBy("from_post", "to_post", "work_date").agg(F.count(F.lit(1)).alias("n_legs"))
    per_day = load.groupBy("work_date").agg(F.sum("n_legs").alias("day_legs"))
    per_route = load.groupBy("from_post", "to_post").agg(F.sum("n_legs").alias("route_legs"))
    total = per_route.agg(F.sum("route_legs").alias("all_legs"))
    usual = per_route.crossJoin(F.broadcast(total)).select(  # the total is a single row
        "from_post", "to_post", (F.col("route_legs") / F.col("all_legs")).alias("usual_share")
    )
    return load.join(per_day, "work_date").join(usual, ["from_post", "to_post"]).select(
        "from_post", "to_post", "work_date", "n_legs",
        (F.col("n_legs") / F.col("day_legs")).alias("day_share"), "usual_share",
    )


def post_month_traffic(legs: DataFrame, posts: DataFrame) -> DataFrame:
    def end(post: str, is_out: int) -> F.Column:
        return F.struct(
            F.col(post).alias("post_id"), F.lit(is_out).alias("is_out"), F.lit(1 - is_out).alias("is_in")
        )

    ends = legs.select(
        jalali_month(F.col("work_date")).alias("jalali_month"), "employee_id",
        F.inline(F.array(end("from_post", 1), end("to_post", 0))),
    )
    agg = ends.groupBy("post_id", "jalali_month").agg(
        F.sum("is_out").cast("long").alias("legs_out"),
        F.sum("is_in").cast("long").alias("legs_in"),
        F.countDistinct("employee_id").alias("n_employees"),
    )
    return agg.join(posts.select("post_id", "name"), "post_id", "left").select(
        "post_id", "name", "jalali_month", "legs_out", "legs_in", "n_employees"
    )


def employee_travel_profile(legs: DataFrame) -> DataFrame:
    return legs.groupBy("employee_id").agg(
        F.countDistinct("work_date").alias("travel_days"),
        F.count(F.lit(1)).alias("n_legs"),
        F.sum("distance").cast("long").alias("total_km"),
        F.max("distance").alias("max_km"),
        F.countDistinct("from_post", "to_post").alias("n_routes"),
        F.min("work_date").alias("first_date"),
        F.max("work_date").alias("last_date"),
    )
