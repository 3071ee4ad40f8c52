"""What employees lose because a form's route is not stored.

A form without a stored route earns nothing. Here such forms count at the shortest known road
distance, and only the days around them are credited again: a day's credit depends on the days
before and after it and on no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.operators import bonuses, legs
from roadledger.operators.spans import OnePeriod
from roadledger.policy import CORRECTED_COUNTS, Period, Policy

CREDIT_SUM = "decimal(20,1)"


def recovered_days(
    work_forms: DataFrame, routes: DataFrame, posts: DataFrame, arrivals: DataFrame,
    found_routes: DataFrame, period: Period, policy: Policy = CORRECTED_COUNTS,
) -> DataFrame:
    """Employee-days whose credit or band changes when ``found_routes`` (from_post, to_post, km) are
    added to the stored ones; rows with a NULL km add nothing."""
    every_route = routes.select("from_post", "to_post", "distance", F.lit(False).alias("found"))
    every_route = every_route.unionByName(found_routes.where("km IS NOT NULL").select(
        "from_post", "to_post", F.col("km").cast("int").alias("distance"), F.lit(True).alias("found")
    ))
    trips = legs.trip_legs(
        work_forms, every_route, posts, period, policy=policy, keep_day=True, carry=("found",)
    )
    stored = F.when(~F.col("found"), True)
    # Both versions of each day come from one pass over the forms.
    days = trips.groupBy("employee_id", "day").agg(
        F.min("work_date").alias("work_date"), F.max("found").alias("touched"),
        F.max(F.when(stored, F.col("distance"))).alias("distance_before"),
        F.min(F.when(stored, F.col("begin_hhmm"))).alias("begin_before"),
        F.max("distance").alias("distance_after"), F.min("begin_hhmm").alias("begin_after"),
    )
    # Credit on a day next to a recovered leg depends on days up to two away from it.
    near = days.where("touched").select(
        "employee_id", F.explode(F.sequence(F.date_sub("day", 2), F.date_add("day", 2))).alias("day")
    ).distinct()
    days = days.join(near, ["employee_id", "day"], "left_semi")
    arrived = bonuses.arrival_days(arrivals, policy).withColumnRenamed("arrival_day", "day").join(
        near, ["employee_id", "day"], "left_semi"
    )

    span, nothing = OnePeriod(period), F.lit(None)

    def ledger(version: str) -> DataFrame:
        own = days.where(F.col(f"distance_{version}").isNotNull()).select(
            "employee_id", "day", "work_date", F.col(f"distance_{version}").alias("max_distance"),
            F.col(f"begin_{version}").alias("begin_min"), nothing.cast("int").alias("end_max"),
            nothing.cast("string").alias("cost_code_max"), nothing.cast("string").alias("itinerary"),
        )
        rows = bonuses.mission_ledger(bonuses.dated_events(own, arrived, span, policy), span, policy)
        return rows.select(
            "employee_id", "ledger_date", "credit", "band", F.lit(version).alias("version")
        )

    of = lambda version, column: F.when(F.col("version") == version, F.col(column))
    credit = lambda version: F.coalesce(F.sum(of(version, "credit")), F.lit(0)).cast(CREDIT_SUM)
    return (
        ledger("before").unionByName(ledger("after")).groupBy("employee_id", "ledger_date").agg(
            credit("before").alias("credit_before"), credit("after").alias("credit_after"),
            F.max(of("before", "band")).alias("band_before"),
            F.max(of("after", "band")).alias("band_after"),
        )
        .where("credit_before != credit_after OR NOT band_before <=> band_after")
    )
