"""Likelihood that a hand-entered mission is approved, learned from past decisions.

A logistic regression on mission attributes (claimed time, date span and its mismatch with
the claim, cost, vehicles, region code, pay month). Training and scoring are Spark ML
stages: features are assembled per row inside the JVM and the optimiser runs distributed
over the training rows. The model is deterministic, so equal features score equally.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from roadledger.functions.jalali import jalali_to_date

NUMERIC = ["mtime_d", "span", "claim_gap", "log_cost", "has_cost", "month_known"]
CATEGORICAL = ["mis_code_i", "vehicle1_i", "vehicle2_i"]


def mission_features(missions: DataFrame) -> DataFrame:
    """Model features of distinct missions with a known decision."""
    start = jalali_to_date(F.col("start_date"))
    end = jalali_to_date(F.col("end_date"))
    span = F.coalesce(F.datediff(end, start) + 1, F.lit(0)).cast("double")
    mtime = F.coalesce(F.col("mtime").cast("double"), F.lit(0.0))
    return (
        missions.distinct()
        .where(F.col("mission_id").isNotNull() & F.col("approve").isin(0, 1))
        .select(
            "mission_id",
            F.col("approve").cast("double").alias("label"),
            mtime.alias("mtime_d"),
            span.alias("span"),
            (mtime - span).alias("claim_gap"),
            F.log1p(F.greatest(F.coalesce(F.col("cost_price"), F.lit(0)), F.lit(0))).alias("log_cost"),
            (F.coalesce(F.col("cost_price"), F.lit(0)) > 0).cast("double").alias("has_cost"),
            F.col("pay_month").isNotNull().cast("double").alias("month_known"),
            # Unknown codes form their own category.
            F.coalesce(F.col("mis_code"), F.lit(5)).cast("double").alias("mis_code_i"),
            F.coalesce(F.col("vehicle1"), F.lit(3)).cast("double").alias("vehicle1_i"),
            F.coalesce(F.col("vehicle2"), F.lit(3)).cast("double").alias("vehicle2_i"),
        )
    )


def approval_pipeline() -> Pipeline:
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        OneHotEncoder(inputCols=CATEGORICAL, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC + encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])


def held_out(features: DataFrame) -> F.Column:
    """Every fifth mission id is kept out of training and scored."""
    return F.pmod(F.col("mission_id"), F.lit(5)) == 0


def mission_approval_model(missions: DataFrame) -> DataFrame:
    """Train on missions outside the held-out fifth, score the held-out fifth."""
    features = mission_features(missions)
    model = approval_pipeline().fit(features.where(~held_out(features)))
    scored = model.transform(features.where(held_out(features)))
    return scored.select(
        "mission_id", vector_to_array("probability")[1].alias("p_approve"), "label"
    )
