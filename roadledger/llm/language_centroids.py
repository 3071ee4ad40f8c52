"""The language of each document by its nearest centroid.

A text is a vector with one place for each hashed stretch of one to three bytes, weighted by how
often it occurs and by how few documents have it. Each language has several centroids, found by
clustering some of its documents, since prose, lists and short notes differ. A text gets the
language of the centroid at the smallest angle; it counts as rejected where that angle is larger
than for nearly all documents of that centroid.

Document frequencies come from all labelled rows. Only the clustering uses a sample, of
``SAMPLE_TEXTS`` documents a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import ship_package, slices, text_bytes
from roadledger.llm.words import odd_multipliers

BUCKETS = 1 << 14
LONGEST_STRETCH = 3
# Below 1, so that a phrase said over and over does not decide alone.
TERM_POWER = 0.75
SAMPLE_TEXTS = 1000
CENTROIDS = 4
LEAST_SHARE = 0.05
ROUNDS = 10
# The share of a centroid's own documents that lie beyond its limit.
REJECTED_SHARE = 0.005
UNDETERMINED = "und"

# Capital ASCII letters become small ones; digits, signs and white space become spaces.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = [ord(c.lower()) if c.isalpha() else 32 for c in map(chr, range(128))]


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of length 1 (a row each), their languages, and the smallest cosine of each."""

    rarity: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    limits: np.ndarray


def stretch_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, how often each hashed stretch of bytes occurs."""
    data, offsets = text_bytes(texts)
    letters = _FOLDED[data].astype(np.uint64)
    factors = odd_multipliers(LONGEST_STRETCH, seed=12)
    hashed, total = [], np.zeros(len(letters), np.uint64)
    for size in range(1, LONGEST_STRETCH + 1):
        total = total[: len(letters) - size + 1] + letters[size - 1 :] * factors[size - 1]
        mixed = (total + np.uint64(size)) * factors[0]
        hashed.append((mixed >> np.uint64(50)).astype(np.int64))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield sum(
            np.bincount(places[start : max(end - size, start)], minlength=BUCKETS)
            for size, places in enumerate(hashed)
        )


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The vector of length 1 of a text, or of several (a row each); without stretches, zeros."""
    vector = counts.astype(np.float32) ** TERM_POWER * rarity
    length = np.linalg.norm(vector, axis=-1, keepdims=True)
    return vector / np.where(length > 0, length, 1)


def cluster(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of up to ``CENTROIDS`` groups of vectors by their angles, and their limits.

    Groups with less than ``LEAST_SHARE`` of the vectors are given up: they gather odd documents
    and those with a wrong label, which would draw in other languages.
    """
    centroids = vectors[:: -(-len(vectors) // CENTROIDS)]
    for _ in range(ROUNDS):
        group = (vectors @ centroids.T).argmax(axis=1)
        sizes = np.bincount(group, minlength=len(centroids))
        kept = np.flatnonzero(sizes >= max(1, LEAST_SHARE * len(vectors)))
        sums = np.stack([vectors[group == k].sum(axis=0) for k in kept])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosines = vectors @ centroids.T
    group = cosines.argmax(axis=1)
    limits = [np.quantile(cosines[group == k, k], REJECTED_SHARE) if (group == k).any() else 0.0
              for k in range(len(centroids))]
    return centroids, np.array(limits)


def _mean_shares(known: DataFrame, sizes: dict[str, int]) -> np.ndarray:
    """The share of texts that have each stretch, as a mean of the shares in each language.

    So a language with many documents does not make its own stretches look common. One row for
    each language and stretch leaves each task.
    """
    languages = sorted(sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                for lang, counts in zip(part.column(1).to_pylist(), stretch_counts(part.column(0))):
                    total.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    total[lang] += counts > 0
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                ["lang", "stretch", "n"],
            )

    counted = known.select("text", "lang").mapInArrow(count, "lang string, stretch long, n long")
    weight = F.create_map(*[F.lit(x) for l in languages for x in (l, 1 / sizes[l] / len(sizes))])
    found = counted.groupBy("stretch").agg(F.sum(F.col("n") * weight[F.col("lang")]).alias("share"))
    shares = np.zeros(BUCKETS)
    for row in found.collect():
        shares[row.stretch] = row.share
    return shares


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learn from the rows of ``documents`` (doc_id, text, lang) with a text and a language.

    Rows without either are ignored. Without any row left, every text is undetermined.
    """
    ship_package(documents.sparkSession)
    known = documents.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND text != ''")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        nothing = np.zeros((0, BUCKETS), np.float32)
        return LanguageModel(np.zeros(BUCKETS, np.float32), (), nothing, np.zeros(0))
    shares = _mean_shares(known, sizes)
    # A stretch that every text has still counts a little.
    rarity = np.log(1.1 / (shares + 1 / sum(sizes.values()))).clip(0.05).astype(np.float32)

    # A first choice leaves about twice as many rows as needed, so that the exact cut is small.
    chance = F.pmod(F.xxhash64("doc_id", F.lit(12)), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.create_map(*[
        F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 2.0 * SAMPLE_TEXTS / n))
    ])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("chance", "doc_id"))
    sample = (
        known.withColumn("chance", chance).filter(F.col("chance") <= chosen[F.col("lang")])
        .withColumn("place", place).filter(F.col("place") <= SAMPLE_TEXTS).select("lang", "text")
    )

    def centroids(table: pa.Table) -> pa.Table:
        counts = np.zeros((len(table), BUCKETS), np.float32)
        row = 0
        for batch in table.select(["text"]).to_batches():
            for part in slices(batch):
                for own in stretch_counts(part.column(0)):
                    counts[row] = own
                    row += 1
        middles, limits = cluster(weighted(counts, rarity))
        return pa.table({
            "lang": pa.array([table.column("lang")[0].as_py()] * len(middles), pa.string()),
            "centroid": pa.array([m.astype(np.float32).tobytes() for m in middles], pa.binary()),
            "limit": pa.array(limits, pa.float64()),
        })

    rows = sorted(sample.groupBy("lang").applyInArrow(
        centroids, "lang string, centroid binary, limit double"
    ).collect())
    return LanguageModel(
        rarity, tuple(r["lang"] for r in rows),
        np.stack([np.frombuffer(r["centroid"], np.float32) for r in rows]),
        np.array([r["limit"] for r in rows]),
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_lang``, ``similarity`` (a cosine, 0 to 1) and ``lang_rejected`` to every row.

    A text that is null or has no letter, and every text under a model without languages, is
    ``und`` with similarity 0, and rejected. Of equally near centroids, that of the first language
    by name counts. All other columns stay; columns with these names are replaced.
    """
    ship_package(documents.sparkSession)
    documents = documents.drop("nearest_lang", "similarity", "lang_rejected")
    column = documents.columns.index("text")

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = np.ascontiguousarray(model.centroids.T)
        for batch in batches:
            for part in slices(batch):
                texts, found = part.column(column), []
                for text, counts in zip(texts, stretch_counts(texts)):
                    if not model.languages or not any(map(str.isalpha, text.as_py() or "")):
                        found.append((UNDETERMINED, 0.0, True))
                        continue
                    cosines = weighted(counts, model.rarity) @ centroids
                    best = int(cosines.argmax())
                    nearness = min(max(float(cosines[best]), 0.0), 1.0)
                    found.append((model.languages[best], nearness, nearness < model.limits[best]))
                langs, nearness, rejected = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(langs, pa.string()), pa.array(nearness, pa.float64()),
                     pa.array(map(bool, rejected), pa.bool_())],
                    [*part.schema.names, "nearest_lang", "similarity", "lang_rejected"],
                )

    schema = documents.selectExpr(
        "*", "'' AS nearest_lang", "0D AS similarity", "false AS lang_rejected"
    ).schema
    return documents.mapInArrow(classify, schema)
