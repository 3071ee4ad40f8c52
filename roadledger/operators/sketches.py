"""Approximate aggregates with stated error, in one pass and bounded memory per task.

* Distinct travellers: HyperLogLog++ registers per group, merged map-side.
* Distance quantiles: Greenwald-Khanna summaries per group (``percentile_approx``).
* Heavy routes: Misra-Gries frequent-item summaries per partition, merged by adding counters
  and subtracting the (k+1)-th largest, which keeps the undercount below N / (k + 1).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger.functions.jalali import jalali_month

# The per-partition summary below runs in Python workers. Shipping this module's functions
# by value lets workers run them without the package installed or on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative standard deviation of the distinct-count sketch (16384 registers).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Counters kept by each frequent-item summary: undercount at most N / (k + 1).
HEAVY_COUNTERS = 1_000


def approx_distinct_travellers(legs: DataFrame) -> DataFrame:
    return legs.groupBy("to_post", jalali_month(F.col("work_date")).alias("jalali_month")).agg(
        F.approx_count_distinct("employee_id", DISTINCT_RSD).cast("double").alias("est_employees")
    )


def approx_distance_quantiles(legs: DataFrame) -> DataFrame:
    q = F.percentile_approx("distance", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        legs.groupBy("band", jalali_month(F.col("work_date")).alias("jalali_month"))
        .agg(F.count(F.lit(1)).alias("n_legs"), q.alias("q"))
        .select(
            "band", "jalali_month", "n_legs",
            F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        )
    )


_SUMMARY = T.StructType([
    T.StructField("from_post", T.LongType()),
    T.StructField("to_post", T.LongType()),
    T.StructField("count", T.LongType()),
])


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest counter, keep positives."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _partition_summary(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, total = pd.Series(dtype="int64"), 0
        for batch in batches:
            if batch.empty:
                continue
            total += len(batch)
            counts = batch.groupby(["from_post", "to_post"]).size()
            merged = summary.add(counts, fill_value=0) if len(summary) else counts
            summary = _prune(merged.astype("int64"), k)
        if len(summary):
            yield summary.rename("count").reset_index()[["from_post", "to_post", "count"]]
        if total:
            yield pd.DataFrame({
                "from_post": pd.array([None], "Int64"), "to_post": pd.array([None], "Int64"),
                "count": [total],
            })

    return summarise


def route_summaries(legs: DataFrame, k: int = HEAVY_COUNTERS) -> DataFrame:
    """Frequent-route summaries of the partitions of ``legs``: (from_post, to_post, count).

    Each partition streams its legs through a summary of ``k`` counters (memory: these and one
    Arrow batch). A row without posts holds the partition's number of legs. Store the result before
    merging it, so that the legs are read once.
    """
    return legs.select("from_post", "to_post").mapInPandas(_partition_summary(k), _SUMMARY)


def frequent_routes(summaries: DataFrame, k: int = HEAVY_COUNTERS) -> DataFrame:
    """(from_post, to_post, est) with est <= true count and true - est <= N / (k + 1).

    Summaries of :func:`route_summaries` are merged by summing counters per route and subtracting
    the (k+1)-th largest sum once, which is the mergeable form of the same summary.
    """
    summed = (
        summaries.where("from_post IS NOT NULL")
        .groupBy("from_post", "to_post").agg(F.sum("count").alias("count"))
    )
    cut = (
        summed.orderBy(F.col("count").desc())
        .limit(k + 1)
        .agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0)).alias("cut"))
        .scalar()
    )
    return (
        summed.select("from_post", "to_post", (F.col("count") - cut).alias("est"))
        .where(F.col("est") > 0)
    )


def top_routes(summaries: DataFrame, share: float = 0.01, k: int = HEAVY_COUNTERS) -> DataFrame:
    """Routes carrying at least ``share`` of all legs, with counts that never overcount.

    With undercount below N / (k + 1), every route at ``share`` of N has an estimate of at
    least (share - 1/(k+1)) N, so that is the reporting threshold, and nothing below it can
    pass since estimates never exceed true counts.
    """
    total = summaries.where("from_post IS NULL").agg(F.sum("count").alias("n")).scalar()
    return (
        frequent_routes(summaries, k)
        .where(F.col("est") >= (share - 1.0 / (k + 1)) * total)
        .select("from_post", "to_post", F.col("est").cast("long").alias("est_legs"))
    )
