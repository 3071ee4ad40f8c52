"""The highest-scoring documents for each of a set of texts, by terms they share.

Each document is a sparse vector of whole numbers, one for each term that some question text has;
a question is the vector of its terms' weights, and the score is their inner product. Tasks arrange
their documents in balls: a centroid, and the radius that reaches the ball's farthest document. No
document of a ball can score more than the centroid does plus the radius times the question's
length. A question opens balls from the highest such bound down, and stops when none can reach its
k-th best score so far. Scores at the leaves are exact 64-bit sums; bounds are rounded up.

Questions come in rounds with about ``ROUND_TERMS`` terms in all, so what each task must hold does
not grow with their number.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import ship_package, slices, stored, text_bytes
from roadledger.llm.words import word_hashes

ROUND_TERMS = 1 << 19
# Documents in one tree, and in a ball that is not divided further.
TREE_DOCUMENTS = 1 << 14
LEAF_DOCUMENTS = 128
# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[:128] = [b if chr(b).isalnum() else 32 for b in range(128)]
RESULT = "item_id long, doc_id long, score long"


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, A-Z made small, and the bounds of each text's."""
    data, offsets = text_bytes(texts)
    spaced = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_TERM_BYTES[data]),
    ])
    return word_hashes(spaced, lower=True)


def question_terms(questions: DataFrame) -> DataFrame:
    """One row per ``item_id`` and different term of its texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = term_hashes(part.column(1))
                items = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(items)), pa.array(hashes.view(np.int64))],
                    ["item_id", "term"],
                )

    rows = questions.select(F.col("item_id").cast("long"), "text").filter("item_id IS NOT NULL")
    return rows.mapInArrow(cut, "item_id long, term long").distinct()


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n (terms of the text, with repeats), and how often it has each of ``vocabulary``
    (sorted hashes): their numbers and uses. Texts without any term are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = term_hashes(part.column(1))
                place = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == hashes)
                text = np.searchsorted(bounds, known, side="right") - 1
                keys, uses = np.unique(text * len(vocabulary) + place[known], return_counts=True)
                ends = np.searchsorted(keys, np.arange(part.num_rows + 1) * len(vocabulary))
                ends = pa.array(ends, pa.int32())
                rows = pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.diff(bounds), pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(keys % len(vocabulary), pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(uses, pa.int64())),
                ], ["doc_id", "n", "terms", "uses"])
                yield rows.filter(pa.array(np.diff(bounds) > 0))

    rows = documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    return rows.mapInArrow(
        count, "doc_id long, n long, terms array<int>, uses array<long>"
    )


@dataclass(frozen=True)
class Questions:
    """The questions of a round: item i has the terms [bounds[i], bounds[i + 1]) with their weights.
    ``floors`` holds scores that the k-th best document of each item is known to reach."""

    item_ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    floors: np.ndarray


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the stretches between bounds, none of them empty."""
    return np.add.reduceat(values, bounds[:-1])


class BallTree:
    """Documents as sparse vectors (each with a term at least), arranged in balls."""

    def __init__(self, doc_ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray,
                 values: np.ndarray, n_terms: int, questions: Questions) -> None:
        self.doc_ids, self.bounds, self.terms, self.values = doc_ids, bounds, terms, values
        self.n_terms, self.questions = n_terms, questions
        self.lengths = np.sqrt(_row_sums(questions.weights.astype(np.float64) ** 2, questions.bounds))
        self.squares = _row_sums(values.astype(np.float64) ** 2, bounds)
        # For each ball: its two halves or, in a leaf, its documents; and a bound for each question.
        self.halves: list[tuple[int, int] | None] = []
        self.leaves: list[tuple | None] = []
        self.highest: list[np.ndarray] = []
        self._add(np.arange(len(doc_ids)))

    def _rows(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = self.bounds[members + 1] - self.bounds[members]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(bounds[-1]) + np.repeat(self.bounds[members] - bounds[:-1], sizes)
        return bounds, self.terms[places], self.values[places]

    def _add(self, members: np.ndarray) -> int:
        node = len(self.halves)
        bounds, terms, values = self._rows(members)
        centroid = np.bincount(terms, values, self.n_terms) / len(members)
        products = _row_sums(values * centroid[terms], bounds)
        size, squares = float(centroid @ centroid), self.squares[members]
        # Rounding errors are far below a billionth of the terms of this difference.
        distances = squares - 2 * products + size + 1e-9 * (squares + size)
        radius = np.sqrt(max(float(distances.max()), 0.0))
        asked = self.questions
        middle = _row_sums(asked.weights * centroid[asked.terms], asked.bounds)
        self.highest.append((middle + self.lengths * radius) * (1 + 1e-9) + 1)
        self.halves.append(None)
        self.leaves.append(None)
        if len(members) <= LEAF_DOCUMENTS:
            self.leaves[node] = (self.doc_ids[members], bounds, terms, values)
            return node
        # Divide along the line between two documents that lie far apart.
        one = int(distances.argmax())
        first = self._dense(bounds, terms, values, one)
        apart = squares - 2 * _row_sums(values * first[terms], bounds)
        line = self._dense(bounds, terms, values, int(apart.argmax())) - first
        order = np.argsort(_row_sums(values * line[terms], bounds), kind="stable")
        half = len(members) // 2
        self.halves[node] = (self._add(members[order[:half]]), self._add(members[order[half:]]))
        return node

    def _dense(self, bounds, terms, values, row: int) -> np.ndarray:
        own = slice(bounds[row], bounds[row + 1])
        return np.bincount(terms[own], values[own], self.n_terms)

    def best(self, item: int, k: int) -> list[tuple[int, int]]:
        """(score, doc_id) of the ``k`` best documents that reach the item's floor."""
        asked = self.questions
        own = slice(asked.bounds[item], asked.bounds[item + 1])
        weights = np.zeros(self.n_terms, np.int64)
        weights[asked.terms[own]] = asked.weights[own]
        scores, doc_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        least = max(int(asked.floors[item]), 1)
        balls = [(-self.highest[0][item], 0)]
        while balls and -balls[0][0] >= least:
            _, node = heapq.heappop(balls)
            if self.halves[node]:
                for half in self.halves[node]:
                    heapq.heappush(balls, (-self.highest[half][item], half))
                continue
            ids, bounds, terms, values = self.leaves[node]
            found = _row_sums(weights[terms] * values, bounds)
            good = found >= least
            if not good.any():
                continue
            scores = np.concatenate([scores, found[good]])
            doc_ids = np.concatenate([doc_ids, ids[good]])
            order = np.lexsort([doc_ids, -scores])[:k]
            scores, doc_ids = scores[order], doc_ids[order]
            if len(scores) == k:
                least = max(least, int(scores[-1]))
        return list(zip(scores.tolist(), doc_ids.tolist()))


def search(counts: DataFrame, questions: Questions, n_terms: int, documents: int, all_terms: int,
           k: int) -> DataFrame:
    """The ``k`` best documents of each tree for each question: item_id, doc_id, score."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[BallTree]:
        parts: list[pa.RecordBatch] = []
        waiting = 0
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_DOCUMENTS):
                parts.append(batch.slice(start, TREE_DOCUMENTS))
                waiting += parts[-1].num_rows
                if waiting >= TREE_DOCUMENTS:
                    yield tree(parts)
                    parts, waiting = [], 0
        if parts:
            yield tree(parts)

    def tree(parts: list[pa.RecordBatch]) -> BallTree:
        table = pa.Table.from_batches(parts).combine_chunks()
        terms, uses = (table.column(c).combine_chunks() for c in ("terms", "uses"))
        sizes = terms.value_lengths().to_numpy()
        length = np.repeat(table.column("n").to_numpy(), sizes)
        uses = uses.flatten().to_numpy()
        # A term counts less the longer the text is, and each further use counts less.
        damping = 10 + (90 * length * documents) // all_terms
        values = (1_000_000_000 * uses) // (1000 * uses + 8 * damping)
        return BallTree(table.column("doc_id").to_numpy(), np.concatenate([[0], np.cumsum(sizes)]),
                        terms.flatten().to_numpy(), values, n_terms, questions)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in trees(batches):
            rows = [(int(item_id), doc_id, score) for item, item_id in enumerate(questions.item_ids)
                    for score, doc_id in own.best(item, k)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)],
                ["item_id", "doc_id", "score"],
            )

    return counts.filter("size(terms) > 0").mapInArrow(find, RESULT)


def _search_round(documents: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Search the documents for the questions of one round (item_id, term)."""
    table = asked.toArrow()
    items, hashes = table.column("item_id").to_numpy(), table.column("term").to_numpy().view(np.uint64)
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    counts = stored(term_counts(documents, vocabulary), "term-counts")
    total = counts.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    if not total["documents"]:
        return documents.sparkSession.createDataFrame([], RESULT)
    having = np.zeros(len(vocabulary))
    used = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    for row in used.collect():
        having[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * total["documents"] + 2) / (2 * having + 1))).astype(np.int64)

    order = np.argsort(items, kind="stable")
    item_ids, starts = np.unique(items[order], return_index=True)
    questions = lambda floors: Questions(
        item_ids, np.append(starts, len(items)), terms[order], weights[terms[order]], floors
    )
    ask = lambda rows, floors: search(
        rows, questions(floors), len(vocabulary), total["documents"], total["terms"], k
    )
    # What one tree's worth of documents reaches, the best of all documents reach too.
    floors = np.zeros(len(item_ids), np.int64)
    first = ask(counts.limit(TREE_DOCUMENTS), floors)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score")))
    for row in first.withColumn("place", place).filter(F.col("place") == k).collect():
        floors[np.searchsorted(item_ids, row["item_id"])] = row["score"]
    # Few bytes make much work here, so the number of tasks comes from the number of documents.
    tasks = -(-total["documents"] // TREE_DOCUMENTS)
    return stored(ask(counts.repartition(tasks), floors), "best-documents")


def best_documents(documents: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores above 0 for each question
    (item_id, text): item_id, rank (from 1), doc_id, score.

    Of equal scores the smaller doc_id comes first. Texts that are null or have no term take no
    part, nor do rows without an id. Questions that repeat an item_id count as one text; documents
    that repeat a doc_id are ranked one by one. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    asked = stored(question_terms(questions), "question-terms")
    rounds = -(-asked.count() // ROUND_TERMS)
    if not rounds:
        return documents.sparkSession.createDataFrame(
            [], "item_id long, rank int, doc_id long, score long"
        )
    own_round = F.pmod(F.xxhash64("item_id"), F.lit(rounds))
    found = reduce(DataFrame.unionByName, [
        _search_round(documents, asked.filter(own_round == i), k) for i in range(rounds)
    ])
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score"
    )
