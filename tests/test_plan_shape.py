"""Plan shape of the ledger and report: the work forms are read once.

The ledger's branches (work days, return and departure candidates, the dates that hold a
merged bonus) and the report's joins all start from one daily rollup. If a filter inferred
by the optimizer reaches only one copy of that rollup, Spark can no longer reuse its
shuffle and reads and joins the whole form table again for each copy. These tests run the
plans and count the executed scans that feed the rollup (the ones reading ``begin_time``). The
report's province labels read four other columns of the forms on their own, by design.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadledger.functions.text import ranked_text, text_rank
from roadledger.plans import jobs
from roadledger.policy import CORRECTED_COUNTS, EVERY_DAY
from roadledger.sources.tables import Tables


def executed_rollup_scans(df) -> int:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    final = execution.executedPlan().toString().split("Initial Plan")[0]
    return sum(
        1 for line in final.splitlines()
        if "FileScan parquet" in line and "begin_time#" in line and "work_forms.parquet" in line
    )


@pytest.mark.parametrize("name", [
    "mission_ledger", "mission_ledger_corrected", "derived_report", "mission_report",
    "mission_report_corrected", "employee_month_allowance",
])
def test_forms_are_scanned_once(spark, small_dir, name):
    assert executed_rollup_scans(getattr(jobs, name)(spark, small_dir)) == 1


@pytest.mark.parametrize("name", [
    "company_month_summary", "employee_month_allowance", "cross_employee_bonus_loss",
    "period_edge_overlap", "closed_period_restatement", "day_province_labels",
])
def test_summaries_leave_the_itinerary_out(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "listagg" not in plan.lower()


def test_days_are_grouped_without_sorting_their_legs(spark, small_dir):
    daily = jobs.chain_from_tables(Tables(spark, small_dir), EVERY_DAY, policy=CORRECTED_COUNTS).days
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHash" not in plan


def test_whole_numbers_rank_as_their_texts(spark):
    numbers = [0, 5, 9, 10, 19, 50, 500, -1, -5, -10, -50, 2**63 - 1, -(2**63), None]
    rank = text_rank(F.col("n"))
    rows = spark.createDataFrame([(n,) for n in numbers], "n long").select(
        F.col("n").cast("string").alias("text"), rank.alias("rank"), ranked_text(rank).alias("back")
    ).collect()
    assert all(r.back == r.text for r in rows)
    known = [r for r in rows if r.text is not None]
    assert sorted(known, key=lambda r: r["rank"]) == sorted(known, key=lambda r: r.text)
