"""Tables partitioned by Jalali month that are replaced together, one month after the other.

A run computes all its months in one pass into a staged copy and then publishes them month by month.
A marker records each finished month with the state of the input it came from. A stopped run, when
repeated, takes up the staged copy and publishes only the months that are missing; new input makes
every month due again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.sources.tables import Tables

MONTH = "jalali_month"


def _located(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _located(spark, path)
    return fs.exists(target)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made in this run."""
    fs, target = _located(spark, path)
    fs.delete(target, True)


def read_note(spark: SparkSession, path: str) -> str:
    """The text of a small file; empty without one."""
    fs, target = _located(spark, path)
    if not fs.exists(target):
        return ""
    stream = fs.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, note: str) -> None:
    fs, target = _located(spark, path)
    stream = fs.create(target, True)
    stream.write(bytearray(note, "utf-8"))
    stream.close()


def input_state(tables: Tables, names: list[str]) -> str:
    """A digest of the files behind some tables: their paths, sizes and times."""
    states = []
    for name in names:
        files = getattr(tables, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
        ).distinct()
        states.append(files.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))
        ).first())
    return "_".join(f"{count}.{digest}" for count, digest in states)


def replace_month(rows: DataFrame, month: str, table: str, column: str = MONTH) -> None:
    """Make ``rows`` (without their month) the whole partition of ``month``, also if there are none."""
    rows.write.mode("overwrite").parquet(f"{table}/{column}={month.replace('/', '%2F')}")


class MonthlyTables:
    """``tables`` maps a name to the path and the schema (without the month) of each table.

    One small file per finished month lies in the folder ``markers``. A month is finished only when
    all tables have it. ``column`` holds the month.
    """

    def __init__(
        self, spark: SparkSession, markers: str, tables: dict[str, tuple[str, str]], column: str = MONTH
    ):
        self.spark, self.markers, self.tables, self.column = spark, markers, tables, column

    def _marker(self, month: str) -> str:
        return os.path.join(self.markers, month.replace("/", "-"))

    def replace(
        self, months: list[str], state: str, compute: Callable[[list[str]], dict[str, DataFrame]]
    ) -> None:
        """Publish those of ``months`` that are not finished with the input of ``state``.

        ``compute`` gets these months and returns the rows of each table, with their month.
        """
        due = [month for month in months if read_note(self.spark, self._marker(month)) != state]
        if not due:
            return
        pointer = os.path.join(f"{self.markers}_staged", f"{state}.ready")
        staged, _, ready = read_note(self.spark, pointer).partition("\n")
        made_here = not set(ready.split(",")).issuperset(due)
        if made_here:
            staged = os.path.join(f"{self.markers}_staged", uuid.uuid4().hex)
            for name, rows in compute(due).items():
                rows.write.partitionBy(self.column).parquet(os.path.join(staged, name))
            write_note(self.spark, pointer, f"{staged}\n{','.join(due)}")
        for month in due:
            for name, (path, schema) in self.tables.items():
                rows = self.spark.read.schema(f"{schema}, {self.column} string").parquet(
                    os.path.join(staged, name)
                )
                rows = rows.where(F.col(self.column) == month).drop(self.column)
                replace_month(rows, month, path, self.column)
            write_note(self.spark, self._marker(month), state)
        if made_here:
            delete_own(self.spark, pointer)
            delete_own(self.spark, staged)

    def read(self, name: str, months: list[str]) -> DataFrame:
        """The rows of some months, read from the table."""
        path, schema = self.tables[name]
        if not months:  # the table may not exist yet
            return self.spark.createDataFrame([], f"{schema}, {self.column} string")
        table = self.spark.read.schema(f"{schema}, {self.column} string").parquet(path)
        return table.where(F.col(self.column).isin(months))
