"""Input tables with declared schemas.

Every table is read with an explicit schema, so a file with a drifting schema fails at the
scan instead of producing silently different types downstream, and Spark never samples files
to infer one. Only the columns a plan uses survive column pruning, and filters on them reach
the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "work_forms": _schema(
        ("form_id", L), ("employee_id", L), ("form_date", S), ("begin_time", S),
        ("end_time", S), ("overtime", S), ("description", S), ("cost_code", L),
        ("from_post", L), ("to_post", L), ("recorded_at", TS),
    ),
    "arrivals": _schema(
        ("arrival_id", L), ("employee_id", L), ("arrived_date", S), ("recorded_at", TS),
    ),
    "missions": _schema(
        ("mission_id", L), ("employee_id", L), ("mtime", T.DecimalType(9, 1)),
        ("prj_code", S), ("start_date", S), ("end_date", S), ("user_id", L),
        ("mtime_desc", S), ("vehicle1", I), ("vehicle2", I), ("subject", S), ("report", S),
        ("time_in", S), ("time_out", S), ("pay_year", I), ("pay_month", I),
        ("entry_date", S), ("entry_user", L), ("approve", I), ("cost_price", L),
        ("mis_code", I), ("city_id", L), ("state_id", L),
    ),
    "employees": _schema(
        ("employee_id", L), ("personal_code", L), ("tf_id", L), ("first_name", S),
        ("family_name", S), ("company_id", L),
    ),
    "profiles": _schema(
        ("employee_id", L), ("unit_id", L), ("company_id", L),
        ("rate1", L), ("rate2", L), ("rate3", L), ("rate4", L),
    ),
    "rates": _schema(
        ("rate_id", L), ("employee_id", L), ("valid_from", S),
        ("rate1", L), ("rate2", L), ("rate3", L), ("rate4", L),
    ),
    "user_accounts": _schema(("user_id", L), ("employee_id", L)),
    "posts": _schema(("post_id", L), ("name", S)),
    "post_provinces": _schema(("post_id", L), ("province_id", L), ("province_name", S)),
    "routes": _schema(("from_post", L), ("to_post", L), ("distance", I)),
    "units": _schema(("unit_id", L), ("title", S)),
    "companies": _schema(("company_id", L), ("name", S)),
    "places": _schema(("place_id", L), ("name", S)),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the input tables under one folder: ``Tables(spark, root).work_forms``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
