"""Stored route distances longer than a known way through other posts, and the days they lifted into a
higher pay band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators.graph import directed_edges, shortest_distances
from roadledger.operators.legs import distance_band
from roadledger.policy import DEFAULT, Policy

PAIR = ["from_post", "to_post"]


def overstated_pairs(spark: SparkSession, routes: DataFrame) -> DataFrame:
    """Pairs of different posts whose greatest stored distance (``stored_km``) exceeds the shortest
    way over stored routes (``km``). Routes without a distance, or a negative one, do not count."""
    usable = routes.where("distance >= 0")
    stored = usable.where("from_post != to_post").groupBy(*PAIR).agg(
        F.max("distance").cast("long").alias("stored_km")
    )
    targets = stored.select(F.col("from_post").alias("source"), F.col("to_post").alias("node"))
    found = shortest_distances(spark, directed_edges(usable), targets).select(
        F.col("source").alias("from_post"), F.col("node").alias("to_post"), "km"
    )
    return stored.join(found, PAIR).where("stored_km > km")


def with_lifted_days(pairs: DataFrame, trips: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Add ``n_days``: the travel days that would get a lower band, or none, if the pair's distance
    were ``km``. A day that a leg of another pair keeps in its band does not count."""
    # The first and the last pair among the day's legs of the highest band; equal if it is the only one.
    days = trips.groupBy("employee_id", "day").agg(
        F.min(F.struct(-F.col("band"), *PAIR)).alias("first"), F.max(F.struct("band", *PAIR)).alias("last")
    )
    alone = days.where(" AND ".join(f"first.{post} = last.{post}" for post in PAIR))
    held = alone.groupBy(*[F.col(f"last.{post}").alias(post) for post in PAIR]).agg(
        F.count(F.lit(1)).alias("held")
    )
    lower = distance_band(F.col("km"), policy) < distance_band(F.col("stored_km"), policy)
    return pairs.join(held, PAIR, "left").select(
        *PAIR, "stored_km", "km", F.when(lower, F.coalesce("held", F.lit(0))).otherwise(0).alias("n_days")
    )
