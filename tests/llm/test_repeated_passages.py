"""Passages that an earlier document has, against a dictionary of all spans. Texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from roadledger.llm import repeated_passages
from roadledger.llm.repeated_passages import without_repeats


@pytest.mark.parametrize("frequent_from", [200_000, 5])
def test_against_all_spans(spark, monkeypatch, frequent_from):
    monkeypatch.setattr(repeated_passages, "FREQUENT_DOCUMENTS", frequent_from)
    monkeypatch.setattr(repeated_passages, "LEAST_SAMPLED", 2)
    rng = random.Random(4)
    words = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(n)]
    shared = [words(n) for n in (13, 14, 60, 300)]
    rows = []
    for i in range(60):
        parts = words(rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            parts += rng.choice(shared)[rng.randint(0, 3):] + words(rng.randint(0, 5))
        rows.append((i * 3, rng.choice([" ", "\n", "\t "]).join(parts)))
    rows += [(500, None), (501, ""), (502, "q " * 20_000)]
    first: dict[tuple, int] = {}
    split = {i: (text or "").split() for i, text in rows}
    for i in sorted(split):
        for k in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][k : k + 13]), i)
    wanted = set()
    for i, own in split.items():
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i
                for j in range(k, k + 13)}
        kept = [w for j, w in enumerate(own) if j not in gone]
        wanted.add((i, len(own), len(gone), " ".join(kept)))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS place")
    assert {tuple(r) for r in without_repeats(table).collect()} == wanted
    assert (len(repeated_passages.frequent_anchors(table)) > 0) == (frequent_from == 5)
    assert without_repeats(table.limit(0)).count() == 0


def test_all_bytes_of_a_hash_count(monkeypatch):
    """Two spans under one anchor whose hashes differ in the highest byte only are not equal."""
    def blocks(words, bounds):
        one = np.ones(3, np.int64)
        spans = np.array([5, 5 | 1 << 63, 5], np.uint64)
        return np.arange(3), 0 * one, one, one.astype(np.uint64), spans

    monkeypatch.setattr(repeated_passages, "anchored_blocks", blocks)
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["a", "b", "c"]})
    found = list(repeated_passages._repeats(repeated_passages._blocks(iter([texts]))))
    assert [row for batch in found for row in batch.to_pylist()] == [
        {"doc_id": 3, "place": 0, "spans": 1}
    ]
