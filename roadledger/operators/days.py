"""Daily rollup: one credited row per employee and travel day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger import policy as rules
from roadledger.functions.jalali import date_to_jalali
from roadledger.functions.text import leg_label, ranked_text, text_rank
from roadledger.operators.legs import distance_band
from roadledger.policy import DEFAULT, Policy

CREDIT = "decimal(9,1)"

DAY_COLUMNS = [
    "employee_id", "work_date", "max_distance", "min_distance", "begin_min", "end_max",
    "cost_code_max", "itinerary", "credit", "band",
]


def mission_days(legs: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Collapse legs (with their ``day`` column) to one row per (employee, day).

    Each aggregate is independent, so the longest leg and the earliest start may come from
    different legs. The project code is compared as text, so ``'9'`` beats ``'10'``. The
    itinerary joins leg labels in form-id order; a leg whose origin name is NULL adds no label
    and a day with no label has a NULL itinerary. Without ``policy.with_itinerary`` it is always
    NULL, and the texts are neither joined nor shuffled.

    The grouping key is (employee, day), not employee alone, so an account that files many
    legs on most days still spreads over many reducers; max/min combine map-side.
    """
    labelled = legs.withColumn(
        "label", leg_label(F.col("from_name"), F.col("to_name"), F.col("distance"))
    )
    itinerary = F.lit(None).cast("string")
    sep = rules.LABEL_SEPARATOR.replace("'", "''")
    if policy.with_itinerary:
        itinerary = F.expr(f"listagg(label, '{sep}') WITHIN GROUP (ORDER BY form_id, label)")
    days = labelled.groupBy("employee_id", "day").agg(
        F.max("distance").alias("max_distance"),
        F.min("distance").alias("min_distance"),
        F.min("begin_hhmm").alias("begin_min"),
        F.max("end_hhmm").alias("end_max"),
        F.max(text_rank(F.col("cost_code"))).alias("cost_code_rank"),
        *([itinerary.alias("itinerary")] if policy.with_itinerary else []),
    )
    if not policy.with_itinerary:
        days = days.withColumn("itinerary", itinerary)
    return days.select(
        "employee_id",
        date_to_jalali(F.col("day")).alias("work_date"),
        "day",
        "max_distance",
        "min_distance",
        "begin_min",
        "end_max",
        ranked_text(F.col("cost_code_rank")).alias("cost_code_max"),
        "itinerary",
        F.lit(policy.work_credit).cast(CREDIT).alias("credit"),
        distance_band(F.col("max_distance"), policy).alias("band"),
    )
