"""Exact nearest vectors by inner product, from a bit-sliced index.

Components are quantised to whole numbers. The index keeps, for a block of vectors, one bitmap per
component and binary digit: bit ``i`` of it is that digit of vector ``i``. A query's scores for the
whole block at once are a sum of such bitmaps, each counted as often as the query's component
says, and the adding is done with AND, OR and XOR on bitmaps. The result is again a slice per
binary digit. Going through these from the most significant one down narrows the vectors to the
highest scores; if several share the last place, smaller ids win.

Vectors are dealt to blocks of bounded size, and queries to chunks, so no task holds a whole table.
Each pair of a chunk and a block gives a short list, and the lists of a query are merged. Where there
are fewer blocks than cores, several tasks search the same block, each for some of the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import ship_package, stored

SCALE = 64
BLOCK_VECTORS = 1 << 16
CHUNK_QUERIES = 256


def build_slices(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit slices of whole-number vectors (rows): the least value and the number of slices of each
    component, and all slices, those of the first component first, lowest digit first.

    Rows are padded with zeros to whole 64-bit words.
    """
    low = vectors.min(axis=0)
    above = (vectors - low).astype(np.uint64)
    widths = np.array([int(top).bit_length() for top in above.max(axis=0)], np.int64)
    words = -(-len(vectors) // 64)
    slices = np.zeros((int(widths.sum()), words * 8), np.uint8)
    at = 0
    for column, width in zip(above.T, widths):
        for digit in range(width):
            packed = np.packbits((column >> np.uint64(digit)) & np.uint64(1) == 1, bitorder="little")
            slices[at, : len(packed)] = packed
            at += 1
    return low, widths, slices.view(np.uint64)


def add_slices(query: np.ndarray, low: np.ndarray, widths: np.ndarray, slices: np.ndarray,
               inverse: np.ndarray) -> tuple[int, list[np.ndarray]]:
    """Inner products of one query with the whole block: a constant, and slices to add to it.

    A negative factor counts how far a component is below its greatest value, which is what the
    inverse bitmaps say.
    """
    constant, at = 0, 0
    columns: list[list[np.ndarray]] = [[] for _ in range(64)]
    for factor, least, width in zip(query.tolist(), low.tolist(), widths.tolist()):
        constant += factor * least
        source = slices
        if factor < 0:
            constant += factor * ((1 << width) - 1)
            source, factor = inverse, -factor
        shift = 0
        while factor:
            if factor & 1:
                for digit in range(width):
                    columns[shift + digit].append(source[at + digit])
            factor >>= 1
            shift += 1
        at += width
    total = []
    for place, column in enumerate(columns):
        # Three bitmaps of one place become one, and a carry to the next place.
        while len(column) > 1:
            a, b = column.pop(), column.pop()
            either = a ^ b
            if column:
                c = column.pop()
                carry = (a & b) | (either & c)
                either ^= c
            else:
                carry = a & b
            column.insert(0, either)
            columns[place + 1].append(carry)
        total.append(column[0] if column else None)
    while total and total[-1] is None:
        total.pop()
    return constant, total


def top_rows(total: list[np.ndarray | None], everyone: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest sums among the set bits of ``everyone``, the smallest places
    first among equals at the boundary; all set bits if there are fewer."""
    count = lambda bits: int(np.bitwise_count(bits).sum())
    sure, open_to = np.zeros_like(everyone), everyone
    for digits in reversed(total):
        if digits is None:
            continue
        upper = open_to & digits
        more = sure | upper
        n = count(more)
        if n > k:
            open_to = upper
        else:
            sure = more
            open_to = open_to & ~digits
            if n == k:
                return _places(sure)
    ties = _places(open_to)[: k - count(sure)]
    return np.concatenate([_places(sure), ties])


def _places(bits: np.ndarray) -> np.ndarray:
    words = np.flatnonzero(bits)
    inside = np.unpackbits(bits[words].view(np.uint8), bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(inside)
    return words[word] * 64 + bit


def quantised(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and ``whole``, the components as floor(64 * x). Vectors that are null, empty or hold
    a null or non-finite component are left out, as are rows without a vec_id."""
    values = F.transform(column, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & (F.size(column) > 0) & finite).select(
        F.col("vec_id").cast("long"),
        F.transform(values, lambda x: F.floor(x * SCALE).cast("long")).alias("whole"),
    )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both are results of :func:`quantised`. Returns query_id, rank (from 1), vec_id and score. Of
    equal scores the smaller vec_id comes first. Rows with the query's own vec_id are no answers;
    a query with fewer other vectors gets all of them. Only vectors of the query's length are
    compared. Scores are exact as long as they fit into 63 bits.
    """
    ship_package(vectors.sparkSession)
    size = F.size("whole")
    blocks = (
        vectors.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("n"))
        .select("size", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks"))
    )
    sizes = {r["size"]: r["blocks"] for r in blocks.collect()}
    chunks = -(-queries.count() // CHUNK_QUERIES)
    if not sizes or not chunks:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    block_total = sum(sizes.values())
    parts = min(chunks, -(-vectors.sparkSession.sparkContext.defaultParallelism // block_total))
    # Spark would merge these small partitions by their bytes; their work is what counts. With few
    # keys, spare partitions keep most of them apart.
    tasks = max(block_total * parts, min(4 * block_total * parts, 1000))

    def index(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("vec_id")
        rows = table.column("whole").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        low, widths, slices = build_slices(rows)
        return pa.table({
            "size": pa.array([rows.shape[1]], pa.int32()), "block": table.column("block")[:1],
            "vec_ids": pa.array([table.column("vec_id").to_numpy().tobytes()], pa.binary()),
            "low": pa.array([low.tolist()], pa.list_(pa.int64())),
            "widths": pa.array([widths.tolist()], pa.list_(pa.int64())),
            "slices": pa.array([slices.tobytes()], pa.binary()),
        })

    block_count = F.coalesce(*[F.when(size == s, n) for s, n in sizes.items()], F.lit(0))
    indexed = stored(
        vectors.withColumn("size", size)
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), block_count).cast("int"))
        .groupBy("size", "block").applyInArrow(
            index, "size int, block int, vec_ids binary, low array<long>, widths array<long>, "
                   "slices binary"), "bit-slices",
    )
    asked = (
        queries.withColumn("size", size).filter(block_count > 0)
        .groupBy("size", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(chunks)).alias("chunk"))
        .agg(F.collect_list(F.struct("vec_id", "whole")).alias("queries"))
        .withColumn("blocks", F.coalesce(*[F.when(F.col("size") == s, n) for s, n in sizes.items()]))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
        .withColumn("part", F.pmod("chunk", F.lit(parts)).cast("int"))
    )
    searched = indexed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {c: batch.column(c)[row] for c in batch.schema.names}
                ids = np.frombuffer(part["vec_ids"].as_py(), np.int64)
                low = part["low"].values.to_numpy()
                widths = part["widths"].values.to_numpy()
                words = -(-len(ids) // 64)
                slices = np.frombuffer(part["slices"].as_py(), np.uint64).reshape(-1, words)
                inverse = ~slices
                whole = np.zeros(words * 8, np.uint8)
                packed = np.packbits(np.ones(len(ids), bool), bitorder="little")
                whole[: len(packed)] = packed
                asked = part["queries"].values
                own_ids = asked.field("vec_id").to_numpy()
                own = asked.field("whole").flatten().to_numpy().reshape(len(own_ids), -1)
                found: list[tuple[int, np.ndarray, np.ndarray]] = []
                for query_id, query in zip(own_ids.tolist(), own):
                    constant, total = add_slices(query, low, widths, slices, inverse)
                    everyone = whole.view(np.uint64).copy()
                    same = np.arange(*np.searchsorted(ids, [query_id, query_id + 1]))
                    for place in same.tolist():
                        everyone[place // 64] &= ~np.uint64(1 << (place % 64))
                    places = top_rows(total, everyone, k)
                    scores = np.full(len(places), constant, np.int64)
                    for digit, bits in enumerate(total):
                        if bits is not None:
                            set_bits = bits[places // 64] >> (places % 64).astype(np.uint64)
                            scores += (set_bits & np.uint64(1)).astype(np.int64) << digit
                    found.append((query_id, ids[places], scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])),
                     pa.array(np.concatenate([i for _, i, _ in found])),
                     pa.array(np.concatenate([s for _, _, s in found]))],
                    ["query_id", "vec_id", "score"],
                )

    keys = ["size", "block", "part"]
    best = asked.repartition(tasks, *keys).join(searched.repartition(tasks, *keys), keys).select(
        "vec_ids", "low", "widths", "slices", "queries"
    ).mapInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place.cast("int")).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
