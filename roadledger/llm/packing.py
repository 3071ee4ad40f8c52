"""Packing documents into fixed-length training sequences with a steady mixture of sources.

Each source is a queue of documents. Deficit round-robin serves the queues: every sequence
credits each source with its share of the tokens, a source sends tokens while it has credit, and
what it sent too much or too little carries over to the next sequence. Documents are cut freely,
so sequences are full; only the very last one is short.

To run in parallel, the tokens of each source are dealt to blocks in equal fractions. So each block
has the mixture of the whole, and its queues run empty together, at its end. The tokens of all
earlier blocks fix where a block starts, inside a sequence begun by the block before.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import ship_package, stored

SEQUENCE_TOKENS = 4096
# Documents whose places one task works out at a time; only their lengths are needed for it.
BLOCK_DOCUMENTS = 4096
MOST_TASKS = 10_000
# A source sends at least this many tokens in a row, if its document has them.
RUN_TOKENS = 256

_PLACE = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]


def mix_sources(
    lengths: dict[str | None, deque], shares: dict[str | None, float],
    credit: dict[str | None, float], start: int, size: int = SEQUENCE_TOKENS,
) -> Iterator[tuple[int, int, int, int]]:
    """Deficit round-robin over queues of (row, tokens), from global token ``start`` on.

    Yields (row, first token of the piece, tokens, global token where it goes). ``credit`` is
    what each source is owed at ``start``; it is updated as sequences are filled.
    """
    sent = {source: 0 for source in lengths}
    waiting = sorted(lengths, key=lambda s: (s is None, s or ""))
    at = start
    credited = start
    while waiting:
        edge = (at // size + 1) * size
        if credited < edge:
            for source in waiting:
                credit[source] += shares[source] * (edge - credited)
            credited = edge
        source = max(waiting, key=credit.__getitem__)
        queue = lengths[source]
        budget = max(int(credit[source]), RUN_TOKENS)
        while budget > 0 and queue and at < edge:
            row, tokens = queue[0]
            done = sent[source]
            take = min(tokens - done, budget, edge - at)
            yield row, done, take, at
            at += take
            budget -= take
            credit[source] -= take
            if done + take == tokens:
                queue.popleft()
                sent[source] = 0
            else:
                sent[source] = done + take
        if not queue:
            waiting.remove(source)


def _dealt(tokens: DataFrame) -> DataFrame:
    """The part of each document that each block gets: block, source, row, start, n_tokens.

    A source's documents stand in one line, in the order of a hash. Block b of B gets the line's
    tokens from b / B to (b + 1) / B of its length, so a document may be cut.
    """
    blocks = max(1, -(-tokens.count() // BLOCK_DOCUMENTS))
    # Running sums inside small groups, from the sums of the groups before them.
    grouped = tokens.select(
        "row", "source", "n_tokens", F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("group")
    )
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(
        Window.unboundedPreceding, -1)
    sums = grouped.groupBy("source", "group").agg(F.sum("n_tokens").alias("n")).select(
        F.col("source").alias("s"), F.col("group").alias("g"),
        F.coalesce(F.sum("n").over(before("source", "group")), F.lit(0)).alias("base"),
        F.sum("n").over(Window.partitionBy("source")).alias("all"),
    )
    line = (
        grouped.withColumn(
            "within", F.coalesce(F.sum("n_tokens").over(before("source", "group", "row")), F.lit(0))
        )
        .join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("group") == F.col("g")))
        .withColumn("first", F.col("base") + F.col("within"))
        .withColumn("end", F.col("first") + F.col("n_tokens"))
    )
    # Products of tokens and blocks may exceed 64 bits.
    block_of = lambda token: F.expr(f"(CAST({token} AS DECIMAL(20, 0)) * {blocks}) DIV all")
    edge = lambda block: F.expr(f"(CAST({block} AS DECIMAL(20, 0)) * all + {blocks - 1}) DIV {blocks}")
    return (
        line.withColumn("block", F.explode(F.sequence(block_of("first"), block_of("end - 1"))))
        .withColumn("start", F.greatest("first", edge("block")))
        .select(
            "block", "source", "row", (F.col("start") - F.col("first")).alias("start"),
            (F.least("end", edge("(block + 1)")) - F.col("start")).alias("n_tokens"),
        )
    )


def sequence_places(tokens: DataFrame) -> DataFrame:
    """Where each document's tokens go: row and arrays start, length, sequence_id, offset.

    ``tokens`` has row, source and n_tokens (at least 1). A document that was dealt to several
    blocks has a row for each.
    """
    dealt = stored(_dealt(tokens), "dealt-tokens")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("block").agg(F.sum("n_tokens").alias("n")).select(
        "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("block_start")
    )

    def place(documents: pd.DataFrame) -> pd.DataFrame:
        documents = documents.sort_values(["row", "start"], ignore_index=True)
        queues: dict[str | None, deque] = {}
        for number, (source, n) in enumerate(zip(documents["source"], documents["n_tokens"])):
            source = source if isinstance(source, str) else None
            queues.setdefault(source, deque()).append((number, n))
        total = int(documents["n_tokens"].sum())
        shares = {source: sum(n for _, n in queue) / total for source, queue in queues.items()}
        pieces = pd.DataFrame(
            mix_sources(queues, shares, dict.fromkeys(shares, 0.0), int(documents["block_start"][0])),
            columns=["number", "start", "length", "at"],
        )
        own = documents.loc[pieces["number"]]
        pieces["row"] = own["row"].to_numpy()
        pieces["start"] += own["start"].to_numpy()
        pieces["sequence_id"] = pieces["at"] // SEQUENCE_TOKENS
        pieces["offset"] = pieces["at"] % SEQUENCE_TOKENS
        return pieces.groupby("row", as_index=False)[
            ["start", "length", "sequence_id", "offset"]
        ].agg(list)

    # Few bytes make much work here, so the number of tasks does not come from the bytes.
    tasks = max(1, min(dealt.agg(F.max("block")).first()[0] or 0, MOST_TASKS) + 1)
    return dealt.join(starts, "block").repartition(tasks, "block").groupBy("block").applyInPandas(
        place,
        "row long, start array<long>, length array<long>, sequence_id array<long>, "
        "offset array<long>",
    )


def pack(tokens: DataFrame) -> DataFrame:
    """Pack the documents of ``token_rows`` (a stored table) into sequences.

    One row per piece: doc_id, source, start (tokens of its document before it), length,
    doc_tokens, sequence_id, offset in the sequence, and ids (binary, as in the input). An empty
    document still has its end mark; an empty table gives no pieces.
    """
    ship_package(tokens.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                places = {c: part.column(c) for c in ("start", "length", "sequence_id", "offset")}
                counts = np.diff(places["start"].offsets.to_numpy())
                owner = pa.array(np.repeat(np.arange(part.num_rows), counts))
                flat = {c: x.flatten() for c, x in places.items()}
                n_tokens = part.column("n_tokens").to_numpy()
                ids = [x.as_py() for x in part.column("ids")]
                width = [len(x) // n for x, n in zip(ids, n_tokens)]
                pieces = [
                    ids[i][s * width[i] : (s + n) * width[i]]
                    for i, s, n in zip(owner.to_pylist(), flat["start"].to_pylist(),
                                       flat["length"].to_pylist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(owner), part.column("source").take(owner),
                     flat["start"], flat["length"], part.column("n_tokens").take(owner),
                     flat["sequence_id"], flat["offset"], pa.array(pieces, pa.binary())],
                    ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset",
                     "ids"],
                )

    return (
        tokens.join(sequence_places(tokens), "row")
        .select("doc_id", "source", "n_tokens", "ids", "start", "length", "sequence_id", "offset")
        .mapInArrow(
            cut,
            "doc_id long, source string, start long, length long, doc_tokens long, "
            "sequence_id long, offset long, ids binary",
        )
    )


def packed_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids: CRC-32 of the ids as little-endian
    unsigned 32-bit numbers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_pylist()
            sums = [
                zlib.crc32(np.frombuffer(ids.as_py(), f"<u{len(ids.as_py()) // n}").astype("<u4"))
                for ids, n in zip(batch.column("ids"), lengths)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in _PLACE[:3]] + [pa.array(sums, pa.int64())]
                + [batch.column(c) for c in _PLACE[3:]],
                [*_PLACE[:3], "ids_crc32", *_PLACE[3:]],
            )

    return pieces.mapInArrow(
        digest,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long",
    )
