"""Ingestion: validate raw tables, drop reloaded copies, write clean and quarantine tables.

Validation is a pure column expression per row, so it runs in the scan's stage. Dropping
exact reloads is one aggregation over whole rows; its map-side combine removes copies that
sit in the same input split before anything is shuffled.

Writers overwrite their output folder, so a rerun gives the same table. Clean work forms are
partitioned by Jalali month, which lets period jobs read only the months they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.clock import is_valid_clock
from roadledger.functions.jalali import jalali_month, jalali_to_date
from roadledger.sources.tables import SCHEMAS, read_table

WORK_FORM_COLUMNS = [
    "form_id", "employee_id", "form_date", "work_day", "begin_time", "end_time", "overtime",
    "description", "cost_code", "from_post", "to_post", "recorded_at",
]
REJECT_COLUMNS = [
    "form_id", "employee_id", "reason", "form_date", "begin_time", "end_time", "overtime",
]
ARRIVAL_COLUMNS = ["arrival_id", "employee_id", "arrived_date", "arrival_day", "recorded_at"]
MISSION_COLUMNS = [
    "mission_id", "employee_id", "start_date", "end_date", "start_day", "end_day", "span_days",
    "mtime", "mis_code", "approve",
]


def work_form_reason(df: DataFrame) -> F.Column:
    """The first rule a work-form row breaks, or NULL for a valid row."""
    keys = ["form_id", "employee_id", "from_post", "to_post"]
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    clocks_ok = (
        is_valid_clock(F.col("begin_time"))
        & is_valid_clock(F.col("end_time"))
        & is_valid_clock(F.col("overtime"))
    )
    return (
        F.when(missing, F.lit("missing_key"))
        .when(jalali_to_date(F.col("form_date")).isNull(), F.lit("bad_date"))
        .when(~clocks_ok, F.lit("bad_clock"))
    )


def classify_work_forms(forms: DataFrame) -> DataFrame:
    """Distinct work-form rows with ``reason`` (NULL when valid) and ``work_day``."""
    distinct = forms.select(*SCHEMAS["work_forms"].fieldNames()).distinct()
    return distinct.withColumn("reason", work_form_reason(distinct)).withColumn(
        "work_day", jalali_to_date(F.col("form_date"))
    )


def clean_work_forms(forms: DataFrame) -> DataFrame:
    """One row per distinct valid work form, with its Gregorian ``work_day``."""
    return classify_work_forms(forms).where(F.col("reason").isNull()).select(*WORK_FORM_COLUMNS)


def rejected_work_forms(forms: DataFrame) -> DataFrame:
    """One row per distinct invalid work form with the first rule it breaks."""
    return classify_work_forms(forms).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def clean_arrivals(arrivals: DataFrame) -> DataFrame:
    """Arrivals with ids and a valid date, with ``arrival_day``; repeats are kept."""
    day = jalali_to_date(F.col("arrived_date"))
    ok = F.col("arrival_id").isNotNull() & F.col("employee_id").isNotNull() & day.isNotNull()
    return arrivals.where(ok).select(
        "arrival_id", "employee_id", "arrived_date", day.alias("arrival_day"), "recorded_at"
    )


def rejected_arrivals(arrivals: DataFrame) -> DataFrame:
    day = jalali_to_date(F.col("arrived_date"))
    reason = F.when(
        F.col("arrival_id").isNull() | F.col("employee_id").isNull(), F.lit("missing_key")
    ).when(day.isNull(), F.lit("bad_date"))
    return arrivals.withColumn("reason", reason).where(F.col("reason").isNotNull())


def mission_reason() -> F.Column:
    start, end = jalali_to_date(F.col("start_date")), jalali_to_date(F.col("end_date"))
    return (
        F.when(F.col("mission_id").isNull() | F.col("employee_id").isNull(), F.lit("missing_key"))
        .when(start.isNull() | end.isNull(), F.lit("bad_date"))
        .when(end < start, F.lit("end_before_start"))
    )


def clean_missions_full(missions: DataFrame) -> DataFrame:
    """Distinct valid mission rows with every column plus start_day, end_day, span_days."""
    distinct = missions.select(*SCHEMAS["missions"].fieldNames()).distinct()
    valid = distinct.where(mission_reason().isNull())
    return (
        valid.withColumn("start_day", jalali_to_date(F.col("start_date")))
        .withColumn("end_day", jalali_to_date(F.col("end_date")))
        .withColumn("span_days", F.datediff("end_day", "start_day") + 1)
    )


def clean_missions(missions: DataFrame) -> DataFrame:
    return clean_missions_full(missions).select(*MISSION_COLUMNS)


def rejected_missions(missions: DataFrame) -> DataFrame:
    distinct = missions.select(*SCHEMAS["missions"].fieldNames()).distinct()
    return distinct.withColumn("reason", mission_reason()).where(F.col("reason").isNotNull())


# --- writers ---------------------------------------------------------------------------


def write_work_forms(
    spark: SparkSession, tables_dir: str, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Ingest ``work_forms`` into ``out_dir/clean`` (partitioned by Jalali month) and
    ``out_dir/quarantine``; return both tables read back."""
    forms = read_table(spark, tables_dir, "work_forms")
    classified = classify_work_forms(forms)
    clean_path, quarantine_path = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")
    (
        classified.where(F.col("reason").isNull())
        .select(*WORK_FORM_COLUMNS)
        .withColumn("form_month", jalali_month(F.col("form_date")))
        .write.mode("overwrite")
        .partitionBy("form_month")
        .parquet(clean_path)
    )
    classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    clean = spark.read.parquet(clean_path).select(*WORK_FORM_COLUMNS)
    return clean, spark.read.parquet(quarantine_path).select(*REJECT_COLUMNS)


def write_arrivals(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    arrivals = read_table(spark, tables_dir, "arrivals")
    clean_path = os.path.join(out_dir, "clean")
    clean_arrivals(arrivals).write.mode("overwrite").parquet(clean_path)
    rejected_arrivals(arrivals).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(clean_path).select(*ARRIVAL_COLUMNS)


def write_missions(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    missions = read_table(spark, tables_dir, "missions")
    clean_path = os.path.join(out_dir, "clean")
    clean_missions(missions).write.mode("overwrite").parquet(clean_path)
    rejected_missions(missions).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(clean_path).select(*MISSION_COLUMNS)
