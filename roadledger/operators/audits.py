"""Data-quality audits: rows the report drops, repeats or cannot price.

Each audit is one or two aggregations or anti-joins over whole tables; none collects rows
to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.clock import report_hhmm
from roadledger.functions.text import normalise_persian
from roadledger.sources.tables import SCHEMAS


def name_normalize(employees: DataFrame, posts: DataFrame, units: DataFrame) -> DataFrame:
    """Raw and normalised text of every employee, post and unit name field."""

    def fields(df: DataFrame, source: str, id_col: str, cols: list[str]) -> DataFrame:
        parts = [
            df.select(
                F.lit(source).alias("source"),
                F.col(id_col).alias("id"),
                F.lit(c).alias("field"),
                F.col(c).alias("raw"),
            )
            for c in cols
        ]
        return reduce(DataFrame.unionByName, parts)

    rows = (
        fields(employees, "employees", "employee_id", ["first_name", "family_name"])
        .unionByName(fields(posts, "posts", "post_id", ["name"]))
        .unionByName(fields(units, "units", "unit_id", ["title"]))
    )
    return rows.withColumn("normalised", normalise_persian(F.col("raw")))


def post_name_matches(posts: DataFrame) -> DataFrame:
    """Pairs of posts whose names are equal ignoring trailing spaces and case.

    Names are joined on their folded key; the output is the list of colliding pairs, which is
    what the check reports, and posts form a small reference table.
    """
    keyed = posts.where(F.col("name").isNotNull()).select(
        "post_id", F.lower(F.rtrim(F.col("name"))).alias("key")
    )
    a = keyed.select(F.col("post_id").alias("post_id_a"), "key")
    b = keyed.select(F.col("post_id").alias("post_id_b"), "key")
    return (
        a.join(b, "key")
        .where(F.col("post_id_a") < F.col("post_id_b"))
        .select("post_id_a", "post_id_b")
        .distinct()
    )


def employee_fanout_audit(
    employees: DataFrame, profiles: DataFrame, user_accounts: DataFrame
) -> DataFrame:
    """How many times the report repeats each employee's rows through duplicate accounts
    and profiles (profiles are joined twice on the derived side)."""
    n_prof = profiles.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n_profiles"))
    n_user = (
        user_accounts.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    emp = employees.select("employee_id").distinct()
    rows = emp.join(n_prof, "employee_id", "left").join(n_user, "employee_id", "left").select(
        "employee_id",
        F.coalesce("n_profiles", F.lit(0)).cast("long").alias("n_profiles"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
    )
    p = F.greatest(F.col("n_profiles"), F.lit(1))
    u = F.greatest(F.col("n_users"), F.lit(1))
    out = rows.withColumn("derived_factor", (u * p * p).cast("long")).withColumn(
        "manual_factor", p.cast("long")
    )
    return out.where((F.col("derived_factor") > 1) | (F.col("manual_factor") > 1))


def duplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Employee-days with more than one arrival record (each multiplies the return bonus)."""
    return (
        arrivals.where(F.col("arrived_date").isNotNull())
        .groupBy("employee_id", "arrived_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("arrival_id").alias("n_ids"),
        )
        .where(F.col("n_rows") > 1)
    )


def unrouted_forms(work_forms: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct work-form rows with no route stored for their direction, with the reason."""
    forms = work_forms.where(F.col("from_post").isNotNull() & F.col("to_post").isNotNull())
    pairs = routes.select("from_post", "to_post").distinct()
    unrouted = forms.join(pairs, ["from_post", "to_post"], "left_anti").distinct()
    reverse = pairs.select(
        F.col("to_post").alias("from_post"),
        F.col("from_post").alias("to_post"),
        F.lit(True).alias("has_reverse"),
    )
    out = unrouted.join(reverse, ["from_post", "to_post"], "left")
    reason = (
        F.when(F.col("from_post") == F.col("to_post"), F.lit("same_post"))
        .when(F.col("has_reverse"), F.lit("reverse_only"))
        .otherwise(F.lit("no_route"))
    )
    return out.select(
        "form_id", "employee_id", "form_date", "from_post", "to_post", reason.alias("reason")
    )


def employee_company_mismatch(employees: DataFrame, profiles: DataFrame) -> DataFrame:
    """Employee/profile pairs whose company ids differ (NULL differs from a value)."""
    e = employees.select("employee_id", F.col("company_id").alias("employee_company_id"))
    p = profiles.select("employee_id", F.col("company_id").alias("profile_company_id"))
    return (
        e.join(p, "employee_id")
        .where(~F.col("employee_company_id").eqNullSafe(F.col("profile_company_id")))
        .distinct()
    )


def employee_directory(
    employees: DataFrame,
    user_accounts: DataFrame,
    profiles: DataFrame,
    units: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """One enriched row per employee: lowest user id, sole profile's unit, company, rates."""
    users = (
        user_accounts.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.min("user_id").alias("user_id"))
    )
    fields = ["unit_id", "company_id", "rate1", "rate2", "rate3", "rate4"]
    one = F.count(F.lit(1)) == 1
    prof = profiles.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("n_profiles"), *[F.when(one, F.max(c)).alias(c) for c in fields]
    )
    rows = (
        employees.select("employee_id", "first_name", "family_name")
        .join(users, "employee_id", "left")
        .join(prof, "employee_id", "left")
        .join(units.select("unit_id", F.col("title").alias("unit_title")), "unit_id", "left")
        .join(companies.select("company_id", F.col("name").alias("company_name")), "company_id", "left")
    )
    return rows.select(
        "employee_id", "first_name", "family_name", "user_id",
        F.coalesce("n_profiles", F.lit(0)).cast("long").alias("n_profiles"),
        "unit_id", "unit_title", F.col("company_id").alias("profile_company_id"),
        "company_name", "rate1", "rate2", "rate3", "rate4",
    )


def reloaded_forms(work_forms: DataFrame) -> DataFrame:
    """Form ids with more than one row: exact reloads or resubmitted versions.

    First collapse equal rows (map-side), then roll the versions up per form id; no join.
    """
    cols = SCHEMAS["work_forms"].fieldNames()
    versions = work_forms.where(F.col("form_id").isNotNull()).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        versions.groupBy("form_id")
        .agg(
            F.sum("copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("recorded_at").alias("first_recorded"),
            F.max("recorded_at").alias("last_recorded"),
            F.max(F.struct("recorded_at", "employee_id")).alias("latest"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "form_id", F.col("latest.employee_id").alias("employee_id"), "n_rows", "n_versions",
            "first_recorded", "last_recorded",
        )
    )


def unknown_employee_rows(
    work_forms: DataFrame, arrivals: DataFrame, missions: DataFrame, employees: DataFrame
) -> DataFrame:
    """Rows per source table whose employee is absent from the employee table."""
    known = employees.select("employee_id").distinct()

    def unknown(df: DataFrame, source: str) -> DataFrame:
        return (
            df.select("employee_id")
            .where(F.col("employee_id").isNotNull())
            .join(known, "employee_id", "left_anti")
            .groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(source).alias("source"), "employee_id", "n_rows")
        )

    return (
        unknown(work_forms, "work_forms")
        .unionByName(unknown(arrivals, "arrivals"))
        .unionByName(unknown(missions, "missions"))
    )


def route_asymmetry(routes: DataFrame) -> DataFrame:
    """Post pairs stored one way only, or with different distances each way."""
    r = routes.where(F.col("from_post") != F.col("to_post"))
    forward = F.col("from_post") < F.col("to_post")
    keyed = r.select(
        F.least("from_post", "to_post").alias("post_a"),
        F.greatest("from_post", "to_post").alias("post_b"),
        forward.alias("is_forward"),
        "distance",
    )
    agg = keyed.groupBy("post_a", "post_b").agg(
        F.max(F.col("is_forward").cast("int")).alias("has_forward"),
        F.max((~F.col("is_forward")).cast("int")).alias("has_backward"),
        F.min(F.when(F.col("is_forward"), F.col("distance"))).alias("forward"),
        F.min(F.when(~F.col("is_forward"), F.col("distance"))).alias("backward"),
    )
    one_way = F.col("has_forward") + F.col("has_backward") == 1
    differ = (
        F.col("forward").isNotNull()
        & F.col("backward").isNotNull()
        & (F.col("forward") != F.col("backward"))
    )
    return agg.where(one_way | differ).select("post_a", "post_b", "forward", "backward")


def route_table_check(routes: DataFrame) -> DataFrame:
    """Directed pairs stored more than once or with a missing distance."""
    return (
        routes.groupBy("from_post", "to_post")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("distance").alias("n_distances"),
            F.max(F.col("distance").isNull()).alias("has_null"),
        )
        .where((F.col("n_rows") > 1) | F.col("has_null"))
    )


def clock_anomalies(clean_forms: DataFrame) -> DataFrame:
    """Valid forms whose end clock reads earlier than their start clock."""
    rows = clean_forms.where(
        F.col("begin_time").isNotNull() & F.col("end_time").isNotNull()
    ).select(
        "form_id", "employee_id", "form_date",
        report_hhmm(F.col("begin_time")).alias("begin_hhmm"),
        report_hhmm(F.col("end_time")).alias("end_hhmm"),
    )
    return rows.where(F.col("end_hhmm") < F.col("begin_hhmm"))


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_records(
    rows: DataFrame, day_col: str, date_text_col: str, delay_days: int
) -> DataFrame:
    """Per (employee, Jalali month of the row's date): rows recorded more than
    ``delay_days`` after their day, and the greatest delay."""
    delay = F.datediff(utc_date(F.col("recorded_at")), F.col(day_col))
    return (
        rows.withColumn("delay", delay)
        .where(F.col("delay") > delay_days)
        .groupBy("employee_id", F.substring(date_text_col, 1, 7).alias("jalali_month"))
        .agg(
            F.count(F.lit(1)).alias("n_late"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
    )
