"""Spark session settings the jobs are designed for, and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale:
# - AQE re-plans joins from runtime sizes (broadcast a small side, split skewed partitions)
#   and coalesces the many small shuffle partitions of small inputs.
# - Session time zone UTC: recorded_at is compared as a UTC date.
# - hugeMethodLimit 8000: the JVM does not JIT-compile methods over 8000 bytes of bytecode,
#   so a fused stage whose generated method is larger (calendar parsing plus clock reading
#   plus three joins) would run interpreted; at this limit Spark splits such a stage instead.
RECOMMENDED_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; extra ``conf`` keys use ``_`` for ``.``."""
    builder = SparkSession.builder.master(master).appName("roadledger")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("_", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, stream state or cut lineage keep them under this folder, which a
    cluster points at shared storage. It must be set; nothing falls back to a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root


def job_folder(spark: SparkSession, *parts: str) -> str:
    return os.path.join(checkpoint_root(spark), *parts)
