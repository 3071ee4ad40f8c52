"""Jobs that write tables: resumable backfill, period export, idempotent upsert."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from oracle import  rows_of_spark
from roadledger.operators.legs import classified_legs
from roadledger.plans import jobs, upserts
from roadledger.policy import EVERY_DAY
from roadledger.session import job_folder
from roadledger.sources.tables import SCHEMAS, Tables


def _folder(spark, name):
    return job_folder(spark, "tests", name, uuid.uuid4().hex)


class _Changed(Tables):
    """The same tables without the forms dated in some months."""

    def __init__(self, spark, root, gone):
        super().__init__(spark, root)
        self.gone = gone

    def __getattr__(self, name):
        table = super().__getattr__(name)
        if name == "work_forms":
            table = table.where(~F.coalesce(F.substring("form_date", 1, 7).isin(self.gone), F.lit(False)))
        return table


def test_clean_forms_and_rejects_can_both_be_read(spark, small_dir):
    clean = jobs.work_form_ingest(spark, small_dir)
    rejects = jobs.work_form_rejects(spark, small_dir)
    assert clean.count() > 0 and rejects.count() > 0


def test_legs_and_rejects_are_all_qualifying_legs(spark, small_dir):
    t = Tables(spark, small_dir)
    held = jobs.trip_leg_rejects(spark, small_dir)
    every = classified_legs(t.work_forms, t.routes, t.posts, EVERY_DAY)
    legs = jobs.trip_legs_for(t, EVERY_DAY)
    assert held.count() > 0 and held.count() + legs.count() == every.count()
    assert {r.reason for r in held.collect()} <= {"begin_time", "end_time", "both"}


@pytest.mark.parametrize("bucket_rows", [upserts.BUCKET_ROWS, 500])
def test_upsert_is_independent_of_cutoff_and_idempotent(spark, small_dir, bucket_rows):
    forms = Tables(spark, small_dir).work_forms
    results = []
    for cutoff in ("2023-09-01 00:00:00", "2024-09-22 00:00:00"):
        target = os.path.join(_folder(spark, "upsert"), "forms")
        before = F.col("recorded_at") < F.lit(cutoff).cast("timestamp")
        upserts.create_forms_table(spark, forms.where(before), target, bucket_rows)
        batch = forms.where(~before)
        once = rows_of_spark(upserts.merge_forms(spark, target, batch, bucket_rows))
        twice = rows_of_spark(upserts.merge_forms(spark, target, batch, bucket_rows))
        assert once == twice
        results.append(once)
    assert results[0] == results[1]
    ids = [k[0] for k in results[0]]
    assert len(ids) == len(set(ids))


def _made_up_forms(spark, ids, recorded_at, end_time="16:00"):
    fixed = {"end_time": end_time, "recorded_at": recorded_at}
    return spark.createDataFrame([(i,) for i in ids], "form_id long").select(*[
        F.lit(fixed.get(field.name)).cast(field.dataType).alias(field.name)
        if field.name != "form_id" else F.col("form_id") for field in SCHEMAS["work_forms"]
    ])


def _bucket_files(table):
    return {
        folder: sorted(f for f in os.listdir(os.path.join(table, folder)) if f.endswith(".parquet"))
        for folder in os.listdir(table) if folder.startswith("bucket=")
    }


def test_upsert_rewrites_few_buckets_and_grows(spark):
    target = os.path.join(_folder(spark, "upsert"), "forms")
    upserts.create_forms_table(spark, _made_up_forms(spark, range(1000), "2024-01-01"), target, 50)
    before = _bucket_files(target)
    assert len(before) == 20
    # One resubmitted form and one new: their two buckets, and one that is split for the new form.
    late = _made_up_forms(spark, [7, 5000, None], "2024-02-01", "17:30")
    table = upserts.merge_forms(spark, target, late, 50)
    after = _bucket_files(target)
    assert len(after) == 21 and sum(after[b] != before[b] for b in before) <= 3
    assert {r.form_id for r in table.collect()} == {*range(1000), 5000}
    assert {r.form_id for r in table.where("end_time = '17:30'").collect()} == {7, 5000}
    table = upserts.merge_forms(spark, target, _made_up_forms(spark, range(900, 3000), "2024-03-01"), 50)
    assert sorted(r.form_id for r in table.collect()) == [*range(3000), 5000]
    assert len(_bucket_files(target)) > 60


def test_upsert_finishes_a_stopped_swap(spark, monkeypatch):
    target = os.path.join(_folder(spark, "upsert"), "forms")
    upserts.create_forms_table(spark, _made_up_forms(spark, range(100), "2024-01-01"), target, 10)
    finish, calls = upserts._finish_swap, []

    def stopped(spark, path):
        calls.append(path)
        if len(calls) == 2:  # staged and noted, but one bucket is already gone from the table
            shutil.rmtree(os.path.join(path, "bucket=3"))
            raise RuntimeError("stopped")
        finish(spark, path)

    monkeypatch.setattr(upserts, "_finish_swap", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        upserts.merge_forms(spark, target, _made_up_forms(spark, range(50, 150), "2024-02-01"), 10)
    monkeypatch.undo()
    table = upserts.merge_forms(spark, target, _made_up_forms(spark, [200], "2024-03-01"), 10)
    found = {r.form_id: r.recorded_at.month for r in table.collect()}
    assert found == {i: 1 for i in range(50)} | {i: 2 for i in range(50, 150)} | {200: 3}


@pytest.mark.parametrize("before", [1, 2, 3, 5, 8, 11])
def test_growing_moves_ids_out_of_split_buckets_only(spark, before):
    ids = spark.range(2000).withColumnRenamed("id", "form_id")
    for after in (before, before + 1, 4 * before + 1):
        moved = ids.select(
            upserts.bucket_of(before).alias("old"), upserts.bucket_of(after).alias("new")
        ).collect()
        assert {r.old for r in moved if r.old != r.new} == upserts.split_buckets(before, after)
        assert {r.new for r in moved} == set(range(after))
