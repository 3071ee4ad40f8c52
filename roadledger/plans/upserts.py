"""The forms table: one row per form id, into which batches of new and resubmitted forms are merged.

The table is partitioned into buckets of form ids, and a merge rewrites only those buckets that hold
an id of the batch. Buckets keep their size as the table grows: whenever the rows call for one more,
the next bucket in turn is split in two (linear hashing), so growing by a batch never rewrites the
whole table.

A merge stages the new content of its buckets, notes where it lies, and then swaps it in. If it is
stopped while swapping, the next merge finishes that swap before it begins. Only one merge may run at a
time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.plans.months import delete_own, read_note, write_note
from roadledger.session import job_folder
from roadledger.sources.tables import SCHEMAS, Tables

FORM_COLUMNS = SCHEMAS["work_forms"].fieldNames()
# A bucket of so many forms is a file of some 100 MB.
BUCKET_ROWS = 1_000_000


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per form id: greatest recorded_at, then batch rows, then the greatest row."""
    others = [c for c in FORM_COLUMNS if c not in ("form_id", "recorded_at")]
    ranked = F.struct("recorded_at", "from_batch", *others)
    best = rows.where(F.col("form_id").isNotNull()).groupBy("form_id").agg(
        F.max(ranked).alias("best")
    )
    return best.select("form_id", "best.*").select(*FORM_COLUMNS)


def bucket_of(buckets: int) -> F.Column:
    """The bucket of a form id in a table of ``buckets`` buckets.

    It is the id's hash modulo the next power of two; buckets that do not exist yet are still part
    of the one they will be split from. Another bucket therefore moves ids out of one bucket only.
    """
    size = 1 << (buckets - 1).bit_length()
    place = F.pmod(F.xxhash64("form_id"), F.lit(size))
    place = F.when(place < buckets, place).otherwise(place - size // 2)
    return place.cast("int").alias("bucket")


def split_buckets(before: int, after: int) -> set[int]:
    """The buckets that lose ids when a table grows from ``before`` to ``after`` buckets."""
    split = set()
    for new in range(before, after):
        while new >= before:
            new -= 1 << (new.bit_length() - 1)
        split.add(new)
    return split


def create_forms_table(
    spark: SparkSession, rows: DataFrame, target: str, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Create the forms table at ``target`` from ``rows`` (latest version per form id)."""
    buckets = max(1, -(-rows.count() // bucket_rows))
    base = latest_versions(rows.select(*FORM_COLUMNS, F.lit(False).alias("from_batch")))
    (
        base.withColumn("bucket", bucket_of(buckets)).repartition("bucket")
        .write.mode("overwrite").partitionBy("bucket").parquet(target)
    )
    count = _table(spark, target).count()
    write_note(spark, f"{target}_layout", json.dumps({"buckets": buckets, "rows": count}))
    return _table(spark, target).select(*FORM_COLUMNS)


def merge_forms(
    spark: SparkSession, target: str, batch: DataFrame, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Merge ``batch`` into the forms table at ``target``, the latest recorded version of a form
    winning, and return the table. Rows without a form id are left out.

    Merging takes a maximum, so merging a batch again changes nothing.
    """
    _finish_swap(spark, target)
    layout = json.loads(read_note(spark, f"{target}_layout") or "null")
    if layout is None:
        raise ValueError(f"no forms table at {target}")
    before = layout["buckets"]
    batch = batch.select(*FORM_COLUMNS, F.lit(True).alias("from_batch")).where("form_id IS NOT NULL")
    # At most one small number for each bucket of the table.
    arriving = batch.groupBy(bucket_of(before)).agg(F.count(F.lit(1)).alias("n")).collect()
    wanted = -(-(layout["rows"] + sum(r["n"] for r in arriving)) // bucket_rows)
    after = max(before, wanted)
    touched = sorted({r["bucket"] for r in arriving} | split_buckets(before, after))
    if not touched:
        return _table(spark, target).select(*FORM_COLUMNS)
    current = _table(spark, target).where(F.col("bucket").isin(touched))
    merged = latest_versions(
        current.select(*FORM_COLUMNS, F.lit(False).alias("from_batch")).unionByName(batch)
    )
    staged = f"{target}_staging/{uuid.uuid4().hex}"
    merged.withColumn("bucket", bucket_of(after)).repartition("bucket").write.parquet(staged)
    rows = layout["rows"] - current.count() + spark.read.parquet(staged).count()
    write_note(spark, f"{target}_swap", json.dumps(
        {"staged": staged, "touched": touched, "layout": {"buckets": after, "rows": rows}}
    ))
    _finish_swap(spark, target)
    delete_own(spark, staged)
    return _table(spark, target).select(*FORM_COLUMNS)


def _table(spark: SparkSession, path: str) -> DataFrame:
    schema = SCHEMAS["work_forms"].simpleString()[len("struct<"):-1].replace(":", " ")
    return spark.read.schema(f"{schema}, bucket int").parquet(path)


def _finish_swap(spark: SparkSession, target: str) -> None:
    """Put staged buckets into the table, if a note says that there are any.

    Each bucket is replaced as a whole, so this can be repeated after a stop at any point."""
    swap = json.loads(read_note(spark, f"{target}_swap") or "null")
    if swap is None:
        return
    staged = _table(spark, swap["staged"])
    (
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket").parquet(target)
    )
    filled = {r["bucket"] for r in staged.select("bucket").distinct().collect()}
    for bucket in set(swap["touched"]) - filled:
        # A dynamic overwrite leaves a bucket alone if all its forms moved to another one.
        staged.limit(0).drop("bucket").write.mode("overwrite").parquet(f"{target}/bucket={bucket}")
    write_note(spark, f"{target}_layout", json.dumps(swap["layout"]))
    write_note(spark, f"{target}_swap", "")


def work_form_upsert(spark: SparkSession, tables_dir: str, cutoff: str = "2024-09-22 00:00:00") -> DataFrame:
    """Forms recorded before ``cutoff`` form the table; later (or unstamped) ones arrive as a
    batch merged into it by form id."""
    forms = Tables(spark, tables_dir).work_forms
    before = F.col("recorded_at") < F.lit(cutoff).cast("timestamp")
    target = job_folder(spark, "work_form_upsert", uuid.uuid4().hex, "forms")
    create_forms_table(spark, forms.where(before), target)
    return merge_forms(spark, target, forms.where(~F.coalesce(before, F.lit(False))))
