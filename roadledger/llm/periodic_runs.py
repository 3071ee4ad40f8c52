"""Stretches of words that repeat with a short period, such as a phrase said five times in a row.

A run is a stretch with smallest period q (words q apart are identical) that holds the period at
least ``LEAST_REPEATS`` times and has at least ``LEAST_LENGTH`` words, as long as it can be made.

Only documents in which some short stretch of words recurs can have one. Their suffixes (the words
from each position on) are sorted, and the edges between neighbours in that order are taken by
descending length of the common beginning, as Kruskal's algorithm takes edges. A union-find
structure joins the classes of suffixes at both ends; each class keeps its positions in order. Two
positions that become neighbours in a class, at a distance of no more than their common beginning,
repeat with that distance. No position of the class lies between them, so it is the smallest period.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadledger.llm.common import ship_package, slices, text_bytes
from roadledger.llm.words import mix, run_hashes, word_hashes

LEAST_LENGTH = 6
LEAST_REPEATS = 4
# The words of a run recur one period later; so many at least do so in a row.
LEAST_COMMON = min(
    max(LEAST_LENGTH, LEAST_REPEATS * period) - period for period in range(1, LEAST_LENGTH + 1)
)
RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def with_recurring_stretch(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The texts in which a stretch of ``LEAST_COMMON`` words occurs more than once."""
    stretches = run_hashes(words, LEAST_COMMON)
    text = np.searchsorted(bounds, np.arange(len(stretches)), side="right") - 1
    inside = np.arange(len(stretches)) + LEAST_COMMON <= bounds[text + 1]
    keys, text = stretches[inside] ^ mix(text[inside].astype(np.uint64) + np.uint64(1)), text[inside]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    return np.unique(text[order[1:]][same])


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in an order in which those with a common beginning lie together, and each one's
    place in it. Compares 1, 2, 4, ... words until no two are equal."""
    _, place = np.unique(words, return_inverse=True)
    compared, n = 1, len(words)
    while True:
        # The end of the text comes before any word.
        key = place.astype(np.int64) * (n + 1)
        key[: n - compared] += place[compared:] + 1
        different, place = np.unique(key, return_inverse=True)
        compared *= 2
        if len(different) == n:
            return np.argsort(place), place


def common_beginnings(words: list[int], order: list[int], place: list[int]) -> np.ndarray:
    """How many words each suffix shares with the one before it in the order."""
    shared, known, n = np.zeros(len(words), np.int64), 0, len(words)
    for start, at in enumerate(place):
        if not at:
            known = 0
            continue
        other = order[at - 1]
        most = n - max(start, other)
        while known < most and words[start + known] == words[other + known]:
            known += 1
        shared[at] = known
        # Without its first word, the next suffix shares at least one word less.
        known = max(known - 1, 0)
    return shared


def periodic_runs(hashes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a text, by start, then period."""
    if len(hashes) < LEAST_LENGTH:
        return []
    suffixes, places = sorted_suffixes(hashes)
    words, order = hashes.tolist(), suffixes.tolist()
    shared = common_beginnings(words, order, places.tolist())
    edges = np.flatnonzero(shared >= LEAST_COMMON)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent = list(range(len(words)))
    positions: dict[int, list[int]] = {}

    def root(at: int) -> int:
        while parent[at] != at:
            parent[at] = parent[parent[at]]
            at = parent[at]
        return at

    runs = []

    def meet(first: int, second: int, common: int) -> None:
        period = second - first
        if common + period < max(LEAST_LENGTH, LEAST_REPEATS * period):
            return
        if first and words[first - 1] == words[second - 1]:
            return  # The run starts earlier.
        runs.append((first, common + period, period))

    for at, common in zip(edges.tolist(), shared[edges].tolist()):
        one, two = root(at - 1), root(at)
        large = positions.pop(one, None) or [order[one]]
        small = positions.pop(two, None) or [order[two]]
        if len(large) < len(small):
            one, two, large, small = two, one, small, large
        parent[two] = one
        positions[one] = large
        # From the last to the first, so that what follows a position is already complete.
        after = -1
        for i in range(len(small) - 1, -1, -1):
            new = small[i]
            k = bisect_left(large, new)
            if k < len(large) and large[k] != after:
                meet(new, large[k], common)
            if k and (not i or small[i - 1] < large[k - 1]):
                meet(large[k - 1], new, common)
            large.insert(k, new)
            after = new
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: its first period stays."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def with_runs(documents: DataFrame) -> DataFrame:
    """Add ``n_words``, ``runs`` (word number of the start, length and period of each) and
    ``collapsed``: the words joined by single spaces, without those that only repeat.

    A null or empty text has no words, no runs and an empty ``collapsed``. All other columns stay,
    except that columns with these names are replaced. Rows are handled one by one, so repeated
    rows and ids do not matter.
    """
    ship_package(documents.sparkSession)
    documents = documents.drop("n_words", "runs", "collapsed")
    column = documents.columns.index("text")
    run_type = pa.list_(pa.struct(
        [pa.field(name, pa.int64()) for name in ("start", "length", "period")]
    ))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column(column)
                data, offsets = text_bytes(texts)
                hashes, bounds = word_hashes(texts)
                data, recurring = data.tobytes(), set(with_recurring_stretch(hashes, bounds).tolist())
                found, collapsed = [], []
                for i in range(part.num_rows):
                    words = data[offsets[i] : offsets[i + 1]].split()
                    runs = periodic_runs(hashes[bounds[i] : bounds[i + 1]]) if i in recurring else []
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    collapsed.append(b" ".join(collapse(words, runs) if runs else words))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.diff(bounds), pa.int64()), pa.array(found, run_type),
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    [*part.schema.names, "n_words", "runs", "collapsed"],
                )

    schema = documents.selectExpr(
        "*", "0L AS n_words", f"CAST(NULL AS {RUN_TYPE}) AS runs", "'' AS collapsed"
    ).schema
    return documents.mapInArrow(find, schema)
