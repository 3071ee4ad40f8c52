"""Qualifying trip legs of a period.

A leg is a work form whose direction has a stored route of at least the minimum distance.
Routes are looked up for the form's own direction only: a pair stored only the other way
does not qualify, and a pair stored twice yields two legs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.clock import has_colon, report_hhmm
from roadledger.functions.jalali import jalali_to_date, shift
from roadledger.policy import DEFAULT, Period, Policy

LEG_COLUMNS = [
    "form_id", "employee_id", "work_date", "begin_hhmm", "end_hhmm", "from_post", "to_post",
    "distance", "cost_code", "from_name", "to_name", "band",
]


def distance_band(distance: Column, policy: Policy = DEFAULT) -> Column:
    """1 for short, 2 for bonus-length, 4 for full-return-length distances; 0 below the minimum.

    There is no band 3: code 3 is a region code of hand-entered missions.
    """
    return (
        F.when(distance >= policy.full_return_distance, F.lit(4))
        .when(distance >= policy.bonus_distance, F.lit(2))
        .when(distance >= policy.min_distance, F.lit(1))
        .otherwise(F.lit(0))
    )


def padded_text_prefilter(text: Column, period: Period) -> Column:
    """The padded period (start - 1 .. end + 1) as a range on the stored date text.

    Valid dates are zero-padded, so their text order is date order: among valid dates this
    range is exactly the padded period, and invalid texts are dropped by the date parse.
    The range is a plain comparison on the stored column, so Parquet skips row groups
    outside it.
    """
    cond = text.isNotNull()
    if period.start is not None:
        cond = cond & (text >= F.lit(shift(period.start, -1)))
    if period.end is not None:
        cond = cond & (text <= F.lit(shift(period.end, 1)))
    return cond


def employee_filter(employee: Column, employee_id: int) -> Column:
    """``-1`` selects every employee."""
    return F.lit(True) if employee_id == -1 else (employee == F.lit(employee_id))


def clock_fault() -> Column:
    """Which clock of a form has a text without a colon: its name, ``both``, or NULL for none."""
    begin_bad = F.col("begin_time").isNotNull() & ~F.coalesce(has_colon(F.col("begin_time")), F.lit(False))
    end_bad = F.col("end_time").isNotNull() & ~F.coalesce(has_colon(F.col("end_time")), F.lit(False))
    return (
        F.when(begin_bad & end_bad, F.lit("both"))
        .when(begin_bad, F.lit("begin_time"))
        .when(end_bad, F.lit("end_time"))
    )


def classified_legs(
    work_forms: DataFrame,
    routes: DataFrame,
    posts: DataFrame,
    period: Period,
    employee_id: int = -1,
    policy: Policy = DEFAULT,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every qualifying leg, with ``bad_clock_reason`` set when its clock text has no colon, and
    with the columns ``carry`` of its route."""
    forms = (
        work_forms.select(
            "form_id", "employee_id", "form_date", "begin_time", "end_time", "cost_code",
            "from_post", "to_post", "recorded_at",
        )
        .where(employee_filter(F.col("employee_id"), employee_id))
        # A form without an employee reaches no report row. Stating the test here, at the
        # source, keeps every copy of the plan built on these legs identical when a later
        # inner join on the employee would otherwise push it into one copy only, which
        # stops Spark from reusing their shared shuffle.
        .where(F.col("employee_id").isNotNull())
        .where(padded_text_prefilter(F.col("form_date"), period))
        .withColumn("day", jalali_to_date(F.col("form_date")))
        .where(F.col("day").isNotNull())
    )
    good_routes = routes.where(F.col("distance") >= policy.min_distance).select(
        "from_post", "to_post", "distance", *carry
    )
    # Post names for both ends. As the report has always done, the origin label carries the
    # destination's name and vice versa; corrected mode names each end itself.
    name_of_to = posts.select(F.col("post_id").alias("to_post"), F.col("name").alias("to_post_name"))
    name_of_from = posts.select(
        F.col("post_id").alias("from_post"), F.col("name").alias("from_post_name")
    )
    legs = (
        forms.join(good_routes, ["from_post", "to_post"], "inner")
        .join(name_of_to, "to_post", "inner")
        .join(name_of_from, "from_post", "inner")
    )
    if policy.corrected:
        from_name, to_name = F.col("from_post_name"), F.col("to_post_name")
    else:
        from_name, to_name = F.col("to_post_name"), F.col("from_post_name")
    return legs.select(
        "form_id",
        "employee_id",
        F.col("form_date").alias("work_date"),
        "day",
        report_hhmm(F.col("begin_time")).alias("begin_hhmm"),
        report_hhmm(F.col("end_time")).alias("end_hhmm"),
        "from_post",
        "to_post",
        "distance",
        "cost_code",
        from_name.alias("from_name"),
        to_name.alias("to_name"),
        distance_band(F.col("distance"), policy).alias("band"),
        clock_fault().alias("bad_clock_reason"),
        F.col("begin_time"),
        F.col("end_time"),
        "recorded_at",
        *carry,
    )


def trip_legs(
    work_forms: DataFrame,
    routes: DataFrame,
    posts: DataFrame,
    period: Period,
    employee_id: int = -1,
    policy: Policy = DEFAULT,
    keep_day: bool = False,
    carry: tuple[str, ...] = (),
    keep_recorded: bool = False,
) -> DataFrame:
    """Qualifying legs of the padded period; legs with an unreadable clock are left out.

    One row per leg: a repeated form row or a route stored twice gives repeated legs. ``carry``
    names further columns of the routes to keep.
    """
    legs = classified_legs(work_forms, routes, posts, period, employee_id, policy, carry).where(
        F.col("bad_clock_reason").isNull()
    )
    kept = [*(["day"] if keep_day else []), *(["recorded_at"] if keep_recorded else [])]
    return legs.select(*LEG_COLUMNS, *kept, *carry)


def leg_quarantine(
    work_forms: DataFrame,
    routes: DataFrame,
    posts: DataFrame,
    period: Period,
    employee_id: int = -1,
    policy: Policy = DEFAULT,
) -> DataFrame:
    """Qualifying legs held back because a clock has no colon; ``reason`` names the clock at
    fault, or ``both``."""
    legs = classified_legs(work_forms, routes, posts, period, employee_id, policy)
    return legs.where(F.col("bad_clock_reason").isNotNull()).select(
        "form_id", "employee_id", "work_date", "from_post", "to_post", "distance", "begin_time",
        "end_time", F.col("bad_clock_reason").alias("reason"),
    )
