"""Personal data in texts: strict patterns, and candidates that boosted trees accept.

Strict patterns find the plain forms: email and IP addresses, payment cards that pass their check
digit, and phone numbers with a country code. They miss numbers that run into each other, phone
numbers without a country code, and addresses written as "name at host dot org". Generators with
high recall propose such spans, overlapping and mostly wrong. Trees boosted on the form and the
surroundings of each candidate score them, and a threshold calibrated for each kind selects.

Labels come from the corpus itself: what a strict pattern finds is personal data, also without the
country code that gives it away, and other candidates are taken as clean.
Every text counts in fitting: each level of a tree is chosen from sums over all candidates, which
Spark adds up where the candidates are, and only these sums reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import ship_package, stored

KINDS = ("email", "ip", "card", "phone")
TREES = 40
TREE_DEPTH = 3
LEARNING_RATE = 0.3
# Accepted candidates of a kind must be right this often among those kept aside for calibration,
# and so many of them must be there to tell.
LEAST_PRECISION = 0.98
LEAST_ACCEPTED = 10
# Greater values of a feature are told apart no further, so the sums of a level stay few.
MOST_VALUE = 63
# Slopes and scores are added up and compared in such fractions, exactly and in any order.
SLOPE_UNIT, SCORE_UNIT = 2.0**-20, 2.0**-8
# A candidate joins up to this many neighbouring groups of digits.
MOST_GROUPS = 5

Span = tuple[int, int, int]  # start, end (exclusive), number of the kind

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# An at sign, also as a word; " at " alone is too common, so a " dot " must follow it.
_AT = re.compile(r"@|[\[(]at[\])]| at (?=[\w-]{1,63} dot )")
_NAME = re.compile(r"[\w.%+-]+ ?$")
_NAMED_HOST = re.compile(r" ?([\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63})+)")
_DIGITS = re.compile(r"[0-9]+")
_JOINED = re.compile(r"[ ().-]{1,3}")


def passes_check_digit(digits: str) -> bool:
    """The Luhn sum: every second digit from the right counts double, cross-summed."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        else:
            done = max(done, at)
        at = text.find("@", max(done, at + 1))


def strict_spans(text: str) -> list[Span]:
    """What the strict patterns find, each kind leftmost first and without overlaps."""
    found = [(start, end, 0) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_check_digit(digits):
                found.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda span: (span[0], span[2]))


def candidates(text: str) -> Iterator[tuple[Span, list[int]]]:
    """Every span that might be personal data, with its features."""
    for m in _AT.finditer(text):
        before = text[max(0, m.start() - 70) : m.start()]
        name, host = _NAME.search(before), _NAMED_HOST.match(text, m.end())
        if name and host:
            start, end = m.start() - len(name[0]), host.end()
            labels = re.split(r"[^\w-]+(?:dot[^\w-]+)?", host[1])
            yield (start, end, 0), [
                0, len(name[0].strip()), len(host[1]), len(labels), len(labels[-1]),
                sum(map(str.isdigit, name[0])), name[0].count("."), 0, 0, 0,
                *_surroundings(text, start, end),
            ]
    groups = [m.span() for m in _DIGITS.finditer(text)]
    for first in range(len(groups)):
        digits = ""
        joints = ""
        for last in range(first, min(first + MOST_GROUPS, len(groups))):
            if last > first:
                joint = text[groups[last - 1][1] : groups[last][0]]
                if not _JOINED.fullmatch(joint):
                    break
                joints += joint
            digits += text[slice(*groups[last])]
            if len(digits) > 19:
                break
            start, end = groups[first][0], groups[last][1]
            if start and text[start - 1] == "(" and ")" in joints:
                start -= 1
            sizes = [b - a for a, b in groups[first : last + 1]]
            if len(digits) < 4:
                continue
            form = [len(digits), len(sizes), sizes[0], sizes[-1], max(sizes), joints.count("."),
                    joints.count("-"), joints.count(" "), joints.count(")")]
            around = _surroundings(text, start, end)
            if len(sizes) == 4 and joints == "...":
                yield (start, end, 1), [1, *form, *around]
            if 14 <= len(digits) and passes_check_digit(digits):
                yield (start, end, 2), [2, *form, *around]
            if 7 <= len(digits) <= 15:
                yield (start, end, 3), [3, *form, *around]


def _surroundings(text: str, start: int, end: int) -> list[int]:
    """The kinds of characters next to a span, and whether digits stand close by."""
    def kind(c: str) -> int:
        return 0 if not c or c.isspace() else 1 if c.isdigit() else 2 if c.isalpha() else 3

    before, after = text[max(0, start - 3) : start], text[end : end + 3]
    return [kind(before[-1:]), kind(after[:1]), int(any(map(str.isdigit, before))),
            int(any(map(str.isdigit, after))), int("=" in before or ":" in before)]


def labelled_candidates(text: str) -> Iterator[tuple[list[int], bool]]:
    """Candidates with whether a strict pattern confirms them, country codes blanked out."""
    known, masked = set(), text
    for start, end, kind in strict_spans(text):
        if kind == 3:
            code = re.match(r"\+(?:[0-9]{1,3}[ .-])?", text[start:end]).end()
            masked = masked[:start] + " " * code + masked[start + code :]
            start += code
        known.add((start, end, kind))
    for span, features in candidates(masked):
        yield features, span in known


@dataclass(frozen=True)
class Trees:
    """Boosted trees of equal depth, stored level by level, and the threshold of each kind."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float
    thresholds: tuple[float, ...] = (np.inf,) * len(KINDS)

    def nodes(self, rows: np.ndarray, tree: int, level: int = TREE_DEPTH) -> np.ndarray:
        """The node of ``level`` that each row reaches in a tree."""
        node, at = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(level):
            node = 2 * node + 1 + (rows[at, self.feature[tree][node]] > self.limit[tree][node])
        return node

    def scores(self, rows: np.ndarray, trees: int = TREES) -> np.ndarray:
        """The summed values of the first ``trees`` trees."""
        total = np.full(len(rows), self.base)
        for tree in range(trees):
            total += self.value[tree][self.nodes(rows, tree) - (2**TREE_DEPTH - 1)]
        return total


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features, confirmed candidates and all candidates of each row."""
    features = batch.column("features")
    rows = features.flatten().to_numpy().reshape(len(features), -1)
    return rows, batch.column("hits").to_numpy(), batch.column("n").to_numpy()


def _level_sums(examples: DataFrame, trees: Trees, tree: int, level: int, width: int) -> np.ndarray:
    """Slope and curve of the logistic loss (last axis) summed by node of ``level``, feature and value,
    under the trees before ``tree``."""
    shape = (2**level, width, MOST_VALUE + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, np.prod(shape)))
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, hits, counts = _columns(batch)
            chance = 1 / (1 + np.exp(-trees.scores(rows, tree)))
            node = trees.nodes(rows, tree, level) - (2**level - 1)
            cells = (node[:, None] * width + np.arange(width)) * (MOST_VALUE + 1) + rows
            for total, part in zip(sums, (hits - counts * chance, counts * chance * (1 - chance))):
                total += np.bincount(cells.ravel(), np.repeat(np.rint(part / SLOPE_UNIT), width), len(total))
        full = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(full), *(pa.array(total[full].astype(np.int64)) for total in sums)],
            ["cell", "slope", "curve"],
        )

    found = examples.mapInArrow(add, "cell long, slope long, curve long").groupBy("cell").agg(
        F.sum("slope").alias("slope"), F.sum("curve").alias("curve")
    )
    sums = np.zeros((np.prod(shape), 2))
    for cell, slope, curve in found.collect():
        sums[cell] = slope * SLOPE_UNIT, curve * SLOPE_UNIT
    return sums.reshape(*shape, 2)


def boost(examples: DataFrame, hits: int, count: int, width: int) -> Trees:
    """Fit trees to the gradient of the logistic loss, one after the other. Each row of ``examples``
    stands for ``n`` equal candidates with ``width`` features, ``hits`` of them confirmed."""
    inner, leaves = 2**TREE_DEPTH - 1, 2**TREE_DEPTH
    share = np.clip(hits / count, 0.001, 0.999)
    trees = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf),
                  np.zeros((TREES, leaves)), float(np.log(share / (1 - share))))
    for tree in range(TREES):
        for level in range(TREE_DEPTH):
            for k, sums in enumerate(_level_sums(examples, trees, tree, level, width)):
                whole = sums[0].sum(axis=0)
                left = sums.cumsum(axis=1)
                right = whole - left
                gain = (left[..., 0]**2 / (left[..., 1] + 1) + right[..., 0]**2 / (right[..., 1] + 1)
                        - whole[0]**2 / (whole[1] + 1))
                feature, value = np.unravel_index(gain[:, :-1].argmax(), gain[:, :-1].shape)
                spot, sides = 2**level - 1 + k, (whole, np.zeros(2))
                if gain[feature, value] > 0:
                    trees.feature[tree, spot], trees.limit[tree, spot] = feature, value
                    sides = left[feature, value], right[feature, value]
                if level == TREE_DEPTH - 1:
                    trees.value[tree, 2 * k : 2 * k + 2] = [
                        LEARNING_RATE * slope / (curve + 1) for slope, curve in sides]
    return trees


def _threshold(scores: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> float:
    """The lowest score from which on accepted candidates are right often enough."""
    order = np.argsort(-scores, kind="stable")
    accepted = np.cumsum(counts[order])
    right = np.cumsum(hits[order]) >= LEAST_PRECISION * accepted
    # Equal scores are accepted together.
    last = np.append(np.diff(scores[order]) != 0, True)[: len(order)]
    good = np.flatnonzero(last & right & (accepted >= LEAST_ACCEPTED))
    return float(scores[order][good[-1]]) if len(good) else np.inf


def fit_private_data(documents: DataFrame) -> Trees | None:
    """Fit the trees on the candidates in all texts; equal texts count once.

    None if the texts have no strict span or nothing else to tell it from.
    """
    ship_package(documents.sparkSession)
    texts = documents.filter("text IS NOT NULL").select("text", F.xxhash64("text").alias("order"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (order, place, np.minimum(features, MOST_VALUE), int(known))
                for order, text in zip(batch.column("order").to_pylist(), batch.column("text"))
                for place, (features, known) in enumerate(labelled_candidates(text.as_py()))
            ]
            order, place, features, known = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(order, pa.int64()), pa.array(place, pa.int64()),
                 pa.array(features, pa.list_(pa.int32())), pa.array(known, pa.int64())],
                ["order", "place", "features", "known"],
            )

    # A third of the texts is kept aside to calibrate the thresholds.
    found = stored(
        texts.mapInArrow(examples, "order long, place long, features array<int>, known long").distinct()
        .groupBy((F.col("order") % 3 == 0).alias("kept"), "features")
        .agg(F.sum("known").alias("hits"), F.count(F.lit(1)).alias("n")),
        "private-data-candidates",
    )
    fitted = found.filter("NOT kept")
    hits, count, width = fitted.agg(F.sum("hits"), F.sum("n"), F.max(F.size("features"))).first()
    if not count or not 0 < hits < count:
        return None
    trees = boost(fitted, hits, count, width)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, hits, counts = _columns(batch)
                steps = np.floor(trees.scores(rows) / SCORE_UNIT).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rows[:, 0].astype(np.int64), steps, hits, counts)],
                    ["kind", "step", "hits", "n"],
                )

    steps = found.filter("kept").mapInArrow(scored, "kind long, step long, hits long, n long")
    steps = steps.groupBy("kind", "step").agg(F.sum("hits"), F.sum("n")).collect()
    table = np.array(steps, np.float64).reshape(-1, 4)
    thresholds = []
    for kind in range(len(KINDS)):
        _, step, right, every = table[table[:, 0] == kind].T
        thresholds.append(_threshold(step * SCORE_UNIT, right, every))
    return Trees(trees.feature, trees.limit, trees.value, trees.base, tuple(thresholds))


def accepted_spans(text: str, strict: list[Span], trees: Trees | None) -> list[Span]:
    """The strict spans and, where they leave room, the accepted candidates, best score first."""
    if trees is None:
        return strict
    taken = bytearray(len(text))
    for start, end, _ in strict:
        taken[start:end] = b"\1" * (end - start)
    open_to = [(span, f) for span, f in candidates(text) if 1 not in taken[span[0] : span[1]]]
    if not open_to:
        return strict
    scores = trees.scores(np.array([f for _, f in open_to], np.float64))
    chosen: list[Span] = []
    for i in np.argsort(-scores, kind="stable"):
        start, end, kind = open_to[i][0]
        if scores[i] >= trees.thresholds[kind] and 1 not in taken[start:end]:
            taken[start:end] = b"\1" * (end - start)
            chosen.append((start, end, kind))
    return sorted(strict + chosen, key=lambda span: (span[0], span[2]))


def private_spans(documents: DataFrame, trees: Trees | None) -> DataFrame:
    """Add ``strict_spans`` and ``spans`` to every row: arrays of (start, end, kind).

    Places are in code points, the end exclusive; a null text has no spans. All other columns
    stay; columns of these names are replaced.
    """
    ship_package(documents.sparkSession)
    documents = documents.drop("strict_spans", "spans")
    column = documents.columns.index("text")
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown = lambda spans: [{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in spans]
        for batch in batches:
            strict, every = [], []
            for text in batch.column(column):
                text = text.as_py() or ""
                found = strict_spans(text)
                strict.append(shown(found))
                every.append(shown(accepted_spans(text, found, trees)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(strict, span_type), pa.array(every, span_type)],
                [*batch.schema.names, "strict_spans", "spans"],
            )

    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,kind:string>>")
    schema = documents.select("*", none.alias("strict_spans"), none.alias("spans")).schema
    return documents.mapInArrow(find, schema)


def redacted(documents: DataFrame, trees: Trees | None) -> DataFrame:
    """Replace each span of personal data by its kind in square brackets; overlapping spans become
    one, named after the first. Rows and other columns stay as they are."""
    ship_package(documents.sparkSession)
    column = documents.columns.index("text")

    def cover(text: str | None) -> str | None:
        if not text:
            return text
        out, done = [], 0
        for start, end, kind in accepted_spans(text, strict_spans(text), trees):
            if start >= done:
                out += [text[done:start], f"[{KINDS[kind]}]"]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            texts = columns[column]
            columns[column] = pa.array([cover(text.as_py()) for text in texts], texts.type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return documents.mapInArrow(clean, documents.schema)
