"""The credited days as they would be under other distance limits, without a form, or as known at an
earlier time.

A ledger is costly to compute, and these questions ask for very many of them. But credit on a date
depends only on the days next to it, and of those only on how long the longest leg was and whether one
began early. So each day row keeps, beside its distance and start, what the questions turn on: who
alone holds its length, or since when it is known. The days are grouped with their neighbours once,
and every variant of a date is then credited from that one row by the ordinary rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.jalali import date_to_jalali, jalali_month, jalali_to_date
from roadledger.operators import bonuses, legs
from roadledger.operators.payroll import AMOUNT, DAYS
from roadledger.operators.rates import RATE_COLUMNS, rate_of, with_rates
from roadledger.operators.spans import EachMonth, OnePeriod, Span
from roadledger.policy import CORRECTED_COUNTS, Period, Policy

# How far a form got on its way into the ledger, in this order.
OUTCOMES = ("bad_date", "no_post", "no_route", "short", "bad_clock", "no_employee", "counted")
LEVELS = ("near", "long", "far", "early")
_SOURCES = ("work", "ret", "dep")


def _day_rows(trips: DataFrame, detail: Column) -> DataFrame:
    """One row per employee and ``day`` with ``detail``, an aggregate over the day's legs."""
    days = trips.groupBy("employee_id", "day").agg(
        F.max("distance").alias("max_distance"), F.min("begin_hhmm").alias("begin_min"),
        detail.alias("detail"),
    )
    text = F.lit(None).cast("string")
    return days.select(
        "employee_id", "day", text.alias("work_date"), "max_distance", "begin_min",
        F.lit(None).cast("int").alias("end_max"), text.alias("cost_code_max"),
        text.alias("itinerary"), "detail",
    )


def _priced_events(
    days: DataFrame, arrived: DataFrame, rates: DataFrame, span: Span, policy: Policy
) -> DataFrame:
    """Events that may pay anything, with the ``rates`` in force on their day."""
    events = bonuses.dated_events(days, arrived, span, policy)
    paying = F.coalesce(*[F.col(f"{source}.max_distance") for source in _SOURCES]).isNotNull()
    return with_rates(events.where(paying), rates)


def _amount() -> Column:
    """What a ledger row costs; nothing without a rate."""
    return F.col("credit") * F.coalesce(rate_of(F.col("band")), F.lit(0))


def _by_level(aggregate: Callable[[Column], Column], policy: Policy) -> Column:
    """A struct of ``aggregate`` over the legs of each length, and over those that begin early."""
    distance = F.col("distance")
    tests = (
        distance >= policy.min_distance, distance >= policy.bonus_distance,
        distance >= policy.full_return_distance, F.col("begin_hhmm") <= policy.early_start_hhmm,
    )
    return F.struct(*[aggregate(test).alias(level) for level, test in zip(LEVELS, tests)])


def _lessened(day: Column, left: Callable[[str], Column], policy: Policy) -> Column:
    """A day row with only those lengths, and that early start, of which ``left`` says that a leg
    is left. A shortened day gets the greatest distance of its new band."""
    longest, far, long = day["max_distance"], policy.full_return_distance, policy.bonus_distance
    distance = (
        F.when((longest >= far) & left("far"), longest)
        .when((longest >= long) & left("long"), F.least(longest, F.lit(far - 1)))
        .when(left("near"), F.least(longest, F.lit(long - 1)))
    )
    begin = F.when(left("early"), day["begin_min"])
    return F.when(
        distance.isNotNull(), day.withField("max_distance", distance).withField("begin_min", begin)
    )


# --- other limits ----------------------------------------------------------------------


def alike_under(limits: list[tuple[int, int, int]], policy: Policy) -> Column:
    """What the credit of a date turns on under any of ``limits``: its year, whether someone arrived,
    and its day rows, each shortened to the greatest limit that it reaches."""
    steps = F.array(*[F.lit(km) for km in sorted({km for chosen in limits for km in chosen})])

    def rounded(source: str, begins: Column) -> Column:
        day = F.col(source)
        reached = F.array_max(F.filter(steps, lambda km: km <= day["max_distance"]))
        begins = begins.cast("array<int>")
        return F.when(
            day.isNotNull(),
            day.withField("max_distance", reached).withField("begin_min", F.lit(None).cast("int"))
            .withField("detail", begins),
        ).alias(source)

    # Only a departure depends on when the day began, and only on whether that was early.
    early = F.lit(policy.early_start_hhmm)
    begins = F.transform("dep.detail", lambda begin: F.when(begin <= early, early))
    return F.struct(
        F.substring(date_to_jalali(F.col("day")), 1, 4).cast("int").alias("jalali_year"),
        rounded("work", F.lit(None)), rounded("ret", F.lit(None)), rounded("dep", begins), "n_arrivals",
    )


def limit_costs(
    work_forms: DataFrame, routes: DataFrame, posts: DataFrame, arrivals: DataFrame,
    rates: DataFrame, period: Period, limits: list[tuple[int, int, int]],
) -> DataFrame:
    """Travellers, days and cost per Jalali year for each of ``limits``: the distance from which a
    leg counts, from which a day earns bonuses, and from which a return earns a full day."""
    nears = sorted({near for near, _, _ in limits})
    widest = replace(
        CORRECTED_COUNTS, min_distance=nears[0], bonus_distance=min(long for _, long, _ in limits),
        full_return_distance=min(far for _, _, far in limits),
    )
    trips = legs.trip_legs(work_forms, routes, posts, period, policy=widest, keep_day=True)
    # A leg that no longer counts may have been the day's earliest.
    begins = F.array(*[F.min(F.when(F.col("distance") >= n, F.col("begin_hhmm"))) for n in nears])
    arrived = bonuses.arrival_days(arrivals, widest).withColumnRenamed("arrival_day", "day")
    span = OnePeriod(period)
    events = _priced_events(_day_rows(trips, begins), arrived, rates, span, widest)

    # Days alike in all that the limits can tell apart are credited once, however many employees have one.
    names, year = ("near", "long", "far"), F.col("alike.jalali_year")
    for test in (span.from_first(F.col("day")), span.to_last(F.col("day"))):
        events = events if test is None else events.where(test)
    kinds = events.select("employee_id", "day", "rates", alike_under(limits, widest).alias("alike"))
    kinds = kinds.groupBy("employee_id", "rates", "alike").agg(
        F.min("day").alias("day"), F.count(F.lit(1)).alias("n")
    )
    # What a credited day costs in each band, summed over all days of the kind.
    every = lambda value: F.struct(*[F.sum(value(F.col(f"rates.{rate}"))).alias(rate) for rate in RATE_COLUMNS])
    totals = kinds.groupBy("alike").agg(
        F.min("day").alias("day"), F.sum("n").alias("n"),
        every(lambda rate: F.col("n") * rate.cast("decimal(20,0)")).alias("costs"),
        every(lambda rate: F.when(rate.isNull(), F.col("n")).otherwise(0)).alias("unpriced"),
    )
    choices = F.array(*[
        F.struct(*[F.lit(km).alias(name) for name, km in zip(names, chosen)],
                 F.lit(nears.index(chosen[0])).alias("begin"))
        for chosen in limits
    ])
    totals = totals.withColumn("limits", F.explode(choices)).select(
        F.lit(None).cast("long").alias("employee_id"), "*", "alike.*", "limits.*"
    )
    own = replace(
        widest, min_distance=F.col("near"), bonus_distance=F.col("long"),
        full_return_distance=F.col("far"),
    )

    def under_limits(day: Column) -> Column:
        begin = F.get(day["detail"], F.col("begin"))
        return F.when(day["max_distance"] >= F.col("near"), day.withField("begin_min", begin))

    carried = (*names, "alike", "n", "costs", "unpriced")
    ledger = bonuses.mission_ledger(
        bonuses.reconsidered(totals, under_limits, own), OnePeriod(period, carried), own
    )
    of_band = lambda sums: F.coalesce(rate_of(F.col("band"), sums), F.lit(0))
    credited = ledger.groupBy("alike", *names).agg(
        F.sum(F.col("credit") * F.col("n")).alias("days"),
        F.sum(F.col("credit") * of_band("unpriced")).alias("unpriced_days"),
        F.sum(F.col("credit") * of_band("costs")).alias("amount"),
    )
    costs = credited.groupBy(*names, year.alias("jalali_year")).agg(
        F.sum("days").cast(DAYS).alias("days"), F.sum("unpriced_days").cast(DAYS).alias("unpriced_days"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
    )
    paying = credited.groupBy("alike").agg(F.sort_array(F.collect_set(F.struct(*names))).alias("limits"))
    travellers = kinds.join(F.broadcast(paying), "alike").groupBy(
        "employee_id", year.alias("jalali_year")
    ).agg(F.array_distinct(F.flatten(F.collect_set("limits"))).alias("limits"))
    counts = travellers.select("jalali_year", F.inline("limits")).groupBy(*names, "jalali_year").agg(
        F.count(F.lit(1)).alias("n_employees")
    )
    return costs.join(counts, [*names, "jalali_year"]).select(
        *names, "jalali_year", "n_employees", "days", "unpriced_days", "amount"
    )


# --- without a form --------------------------------------------------------------------


def _staged_forms(
    work_forms: DataFrame, routes: DataFrame, posts: DataFrame, employees: DataFrame, policy: Policy
) -> DataFrame:
    """Every form row with its ``stage``, a number in :data:`OUTCOMES`, and its longest stored
    distance."""
    yes = F.lit(True)
    longest = routes.groupBy("from_post", "to_post").agg(
        F.max("distance").alias("distance"), F.first(yes).alias("routed")
    )
    origins = posts.select(F.col("post_id").alias("from_post"), yes.alias("has_from")).distinct()
    targets = posts.select(F.col("post_id").alias("to_post"), yes.alias("has_to")).distinct()
    known = employees.select("employee_id", yes.alias("known")).distinct()
    rows = (
        work_forms.select(
            "form_id", "employee_id", "form_date", "begin_time", "end_time", "from_post", "to_post"
        )
        .join(longest, ["from_post", "to_post"], "left").join(origins, "from_post", "left")
        .join(targets, "to_post", "left").join(known, "employee_id", "left")
        .withColumn("day", jalali_to_date(F.col("form_date")))
    )
    passed = (
        F.col("day").isNotNull(), F.col("has_from") & F.col("has_to"), F.col("routed"),
        F.col("distance") >= policy.min_distance, legs.clock_fault().isNull(), F.col("known"),
    )
    stage = F.lit(len(passed))
    for number, test in reversed(list(enumerate(passed))):
        stage = F.when(test, stage).otherwise(number)
    return rows.select(
        "form_id", "employee_id", "day", "distance", stage.alias("stage"),
        legs.report_hhmm(F.col("begin_time")).alias("begin_hhmm"),
    )


def form_outcomes(
    work_forms: DataFrame, routes: DataFrame, posts: DataFrame, arrivals: DataFrame,
    employees: DataFrame, rates: DataFrame, period: Period, policy: Policy = CORRECTED_COUNTS,
) -> DataFrame:
    """For every form id how far it got, and the days and amount that its employee would lose if all
    its rows were withdrawn.

    Only a form that alone gives a day its length, or its early start, can change anything. A day has
    two of them at most, however many forms an account files on it.
    """
    forms = _staged_forms(work_forms, routes, posts, employees, policy)
    counted = forms.where(F.col("stage") == len(OUTCOMES) - 1)

    def holder(test: Column) -> Column:
        """The only form with such legs; NULL if there are several or none."""
        form = F.when(test, F.col("form_id"))
        return F.when(F.min(form) == F.max(form), F.min(form))

    days = _day_rows(counted, _by_level(holder, policy))
    arrived = bonuses.arrival_days(arrivals, policy).withColumnRenamed("arrival_day", "day")
    events = _priced_events(days, arrived, rates, OnePeriod(period), policy)
    holders = F.array(*[F.col(f"{s}.detail.{level}") for s in _SOURCES for level in LEVELS])
    # Each date is credited with the form and, as a deduction, without it.
    events = events.withColumn(
        "form_id", F.explode(F.array_distinct(F.filter(holders, lambda form: form.isNotNull())))
    ).withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1))))

    def kept(day: Column) -> Column:
        stays = lambda level: ~day["detail"][level].eqNullSafe(F.col("form_id"))
        return F.when(F.col("sign") == 1, day).otherwise(_lessened(day, stays, policy))

    ledger = bonuses.mission_ledger(
        bonuses.reconsidered(events, kept, policy), OnePeriod(period, ("form_id", "sign", "rates")),
        policy,
    )
    stakes = ledger.groupBy("form_id").agg(
        F.sum(F.col("credit") * F.col("sign")).alias("days"), F.sum(_amount() * F.col("sign")).alias("amount")
    )
    names = F.array(*[F.lit(name) for name in OUTCOMES])
    outcomes = forms.groupBy("form_id").agg(F.get(names, F.max("stage")).alias("outcome"))
    return outcomes.join(stakes, "form_id", "left").select(
        "form_id", "outcome", F.coalesce("days", F.lit(0)).cast(DAYS).alias("days_at_stake"),
        F.coalesce("amount", F.lit(0)).cast(AMOUNT).alias("amount_at_stake"),
    )


# --- as known earlier ------------------------------------------------------------------


def recorded_month(recorded_at: Column) -> Column:
    """The Jalali month in which a row was recorded, by the UTC date."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(recorded_at) / 86400).cast("int"))
    return jalali_month(date_to_jalali(day))


def settlements(
    work_forms: DataFrame, routes: DataFrame, posts: DataFrame, arrivals: DataFrame,
    rates: DataFrame, months: EachMonth, policy: Policy = CORRECTED_COUNTS,
) -> DataFrame:
    """What each monthly pay run pays for each travel month: all that is known of the month at its
    end, and from then on the difference that newly recorded forms and arrivals make.

    Only the months in which a date's forms or arrivals were recorded are looked at, since its credit
    stays the same between them. Columns: employee_id, travel_month, run_month, days, amount.
    """
    trips = legs.trip_legs(
        work_forms, routes, posts, months.period, policy=policy, keep_day=True, keep_recorded=True
    )
    since = _by_level(lambda test: recorded_month(F.min(F.when(test, F.col("recorded_at")))), policy)
    arrived = arrivals.select(
        "employee_id", jalali_to_date(F.col("arrived_date")).alias("day"), "recorded_at"
    ).where("employee_id IS NOT NULL AND day IS NOT NULL").groupBy("employee_id", "day").agg(
        recorded_month(F.min("recorded_at")).alias("detail")
    )
    events = _priced_events(_day_rows(trips, since), arrived, rates, months, policy)
    changes = F.array(
        "arrival_detail", *[F.col(f"{s}.detail.{level}") for s in _SOURCES for level in LEVELS]
    )
    # What was recorded before the end of the travel month is first paid by that month's run.
    runs = F.transform(
        F.filter(changes, lambda month: month.isNotNull()), lambda month: F.greatest(month, "run_month")
    )
    events = events.withColumn("paid_in", F.explode(F.array_distinct(runs))).withColumn(
        "sign", F.explode(F.array(F.lit(1), F.lit(-1)))
    ).where("sign = 1 OR paid_in > run_month")

    def known(since: Column) -> Column:
        """Whether a run knows it; deductions are what the run before knew."""
        by_now = F.when(F.col("sign") == 1, since <= F.col("paid_in")).otherwise(since < F.col("paid_in"))
        return F.coalesce(by_now, F.lit(False))

    events = events.withColumn("n_arrivals", F.when(known(F.col("arrival_detail")), 1).otherwise(0))
    as_known = bonuses.reconsidered(
        events, lambda day: _lessened(day, lambda level: known(day["detail"][level]), policy), policy
    )
    keys = (*months.keys, "paid_in", "sign", "rates")
    ledger = bonuses.mission_ledger(as_known, replace(months, keys=keys), policy)
    return ledger.groupBy(
        "employee_id", F.col("run_month").alias("travel_month"), F.col("paid_in").alias("run_month")
    ).agg(
        F.sum(F.col("credit") * F.col("sign")).cast(DAYS).alias("days"),
        F.sum(_amount() * F.col("sign")).cast(AMOUNT).alias("amount"),
    ).where("days != 0 OR amount != 0")
