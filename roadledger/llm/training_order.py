"""Token sequences in their final, shuffled training order, written as fixed-size shards.

A keyed Feistel network is a permutation of the numbers below a power of four; walking along its
cycle until the value is small enough makes it a permutation of any range. So every sequence
finds its slot in the global order on its own, without a sort by random keys. Documents are joined
in the order of their ids, so the same key always gives the same sequences in the same order, however
the input is split into files. Shard ``s`` holds the slots from ``s * stride`` on, one after the
other: a reader that stopped at any slot can go on from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.llm.common import ship_package, stored
from roadledger.llm.words import mix

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
ROUNDS = 4


def global_slots(sequences: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..count-1, applied to some of these numbers.

    The network permutes a range of less than four times ``count``; values that fall outside
    0..count-1 go through it again until they are inside.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key << 8))
    slots = sequences.astype(np.uint64)
    todo = np.arange(len(slots))
    while len(todo):
        left, right = slots[todo] >> half, slots[todo] & mask
        for turn in keys:
            left, right = right, left ^ (mix(right ^ turn) & mask)
        slots[todo] = (left << half) | right
        todo = todo[slots[todo] >= count]
    return slots.astype(np.int64)


def token_stream(tokens: DataFrame) -> DataFrame:
    """Number the tokens of all documents in one stream: adds ``first``, a document's first.

    Documents come by doc_id, rows that repeat one by a hash of their tokens. Ranges of ids are
    stored, so that their totals and the running sums inside them belong to the same ranges.
    """
    ranges = stored(
        tokens.select("row", "n_tokens", "doc_id", F.xxhash64("ids").alias("content"))
        .repartitionByRange("doc_id", "content").withColumn("part", F.spark_partition_id()),
        "token-ranges",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranges.groupBy("part").agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    inside = Window.partitionBy("part").orderBy("doc_id", "content", "row")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.withColumn("within", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(parts, "part")
        .select("row", (F.col("base") + F.col("within")).alias("first"))
    )


def in_training_order(
    tokens: DataFrame, key: int, size: int = SEQUENCE_TOKENS, stride: int = SHARD_SEQUENCES
) -> DataFrame:
    """Cut the stored token rows into sequences of ``size`` tokens and put them in global order.

    Returns one row per sequence, sorted by slot within each shard: slot, shard, position
    in the shard, sequence (its number before the shuffle), n_tokens and tokens (``size`` ids of
    equal width; the one short sequence is filled with zeros). An empty table has no sequences.
    """
    ship_package(tokens.sparkSession)
    total = tokens.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    count = -(-total // size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sequence, offset, pieces = [], [], []
                for ids, n, first in zip(part.column("ids"), part.column("n_tokens").to_pylist(),
                                         part.column("first").to_pylist()):
                    ids = ids.as_py()
                    width, done = len(ids) // n, 0
                    while done < n:
                        place = (first + done) % size
                        take = min(size - place, n - done)
                        sequence.append((first + done) // size)
                        offset.append(place)
                        pieces.append(ids[done * width : (done + take) * width])
                        done += take
                yield pa.RecordBatch.from_arrays(
                    [pa.array(global_slots(np.array(sequence, np.int64), count, key)),
                     pa.array(sequence, pa.int64()), pa.array(offset, pa.int32()),
                     pa.array(pieces, pa.binary())],
                    ["slot", "sequence", "offset", "ids"],
                )

    pieces = tokens.join(token_stream(tokens), "row").select("n_tokens", "ids", "first").mapInArrow(
        cut, "slot long, sequence long, offset int, ids binary"
    )
    # A shard has all pieces of its sequences, at most ``size`` each as none is empty. Its slots are
    # known beforehand, so nothing is sampled to find ranges.
    shard = F.floor(F.col("slot") / stride)
    whole = pieces.withColumn("shard", shard).repartition("shard").groupBy(
        "shard", "slot", "sequence"
    ).agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    filled = F.least(F.lit(size), F.lit(total) - F.col("sequence") * size)
    joined = F.aggregate("pieces", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return (
        whole.select(
            "slot", "shard", F.pmod("slot", F.lit(stride)).alias("position"), "sequence",
            filled.alias("n_tokens"), joined.alias("tokens"),
        )
        .withColumn("tokens", F.expr(
            f"rpad(tokens, cast(octet_length(tokens) / n_tokens * {size} as int), X'00')"
        ))
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write the result of :func:`in_training_order` as one folder per shard, sorted by slot."""
    (
        ordered.repartition("shard").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )


def read_shards(
    spark: SparkSession, path: str, slot: int, stride: int = SHARD_SEQUENCES
) -> DataFrame:
    """The written sequences from ``slot`` on. Earlier shards are not opened, and row groups before
    the slot are skipped."""
    shards = spark.read.parquet(path)
    return shards.filter((F.col("shard") >= slot // stride) & (F.col("slot") >= slot))
