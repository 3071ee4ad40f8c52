"""Exact duplicate documents by sorting whole texts, with built-in Spark operations only.

Sampled splitters cut the texts' sort order into ranges (``repartitionByRange``), an external
sort brings equal texts together, and the window operator compares each text in full with its
neighbour to find where a run of equal texts ends. A text with very many copies would fill one
range, so its copies are first dealt to several slots, each small, and the slots' results are
combined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import stored

# A slot holds at most about this many copies of one text, or a 100,000th of all rows if that
# is more. So at most 100,000 texts need several slots, and their list (16 bytes each) is small
# enough to broadcast whatever the size of the table.
SLOT_ROWS = 64
MOST_SPLIT_TEXTS = 100_000
# Splitters are sampled from the texts' first characters and a hash of the rest, so that the sample
# stays small however long the texts are. Whole texts are compared after that.
HEAD_CHARACTERS = 16


def exact_copies(documents: DataFrame, keep: str = "max") -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) saying which equal text stays.

    Texts are equal when identical; null counts as the empty text. Of equal texts the row with
    the largest (``keep="max"``) or smallest (``"min"``) doc_id stays; a null id stays only if
    all are null, and of rows repeated with the same id exactly one stays. Other columns are
    ignored. Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    best, order = (F.max, F.desc_nulls_last) if keep == "max" else (F.min, F.asc_nulls_last)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    per_slot = max(SLOT_ROWS, rows.count() // MOST_SPLIT_TEXTS)
    frequent = (
        rows.groupBy(F.xxhash64("text").alias("digest")).count()
        .filter(F.col("count") > per_slot)
        .select("digest", F.ceil(F.col("count") / per_slot).alias("slots"))
    )
    dealt = (
        rows.withColumn("digest", F.xxhash64("text"))
        .join(F.broadcast(frequent), "digest", "left")
        .select(
            "doc_id", "text", "digest", F.substring("text", 1, HEAD_CHARACTERS).alias("head"),
            F.col("slots").isNotNull().alias("split"),
            F.pmod(F.xxhash64("doc_id"), F.coalesce("slots", F.lit(1))).alias("slot"),
        )
    )
    run = Window.partitionBy("head", "digest", "slot", "text")
    runs = (
        dealt.repartitionByRange("head", "digest", "slot")
        .select(
            "doc_id", "split",
            F.row_number().over(run.orderBy(order("doc_id"))).alias("place"),
            best("doc_id").over(run).alias("slot_keep"),
            F.count(F.lit(1)).over(run).alias("slot_size"),
            F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        )
    )
    runs = stored(runs, "text-runs")
    combined = (
        runs.filter("split AND place = 1").groupBy("text_sha256")
        .agg(best("slot_keep").alias("all_keep"), F.sum("slot_size").alias("all_size"))
    )
    keep_id = F.when(F.col("all_size").isNull(), F.col("slot_keep")).otherwise(F.col("all_keep"))
    return (
        runs.join(F.broadcast(combined), "text_sha256", "left")
        .withColumn("keep_id", keep_id)
        .select(
            "doc_id", "keep_id",
            F.coalesce("all_size", "slot_size").alias("group_size"),
            ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            "text_sha256",
        )
    )
