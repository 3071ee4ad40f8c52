"""Nearest vectors by bit slices against a plain sort of all inner products."""

from __future__ import annotations

import math
import random

import pytest

from roadledger.llm import bit_slices
from roadledger.llm.bit_slices import nearest_vectors, quantised


def _expected(vectors, queries, k):
    out = set()
    for q, own in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(own, other)), v) for v, other in vectors
            if v != q and len(other) == len(own)
        )
        out |= {(q, rank, v, -score) for rank, (score, v) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("block", [64, 1 << 16])
def test_against_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(bit_slices, "BLOCK_VECTORS", block)
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-2, 2) for _ in range(5)]) for i in range(300)]
    rows += [(i, [0.5, 0.5, -0.5, 0.0, 0.25]) for i in range(300, 360)]  # many ties
    rows += [(i, [float(i), -1.0]) for i in range(400, 403)]  # another length, few rows
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = quantised(table)
    exact = [(r.vec_id, r.whole) for r in whole.collect()]
    found = nearest_vectors(whole, whole.filter("vec_id % 20 = 0"), 20).collect()
    wanted = _expected(exact, [r for r in exact if r[0] % 20 == 0], 20)
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]),
            (5, []), (6, [-0.01, 1.0]), (None, [1.0, 1.0])]
    table = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {(r.vec_id, tuple(r.whole)) for r in table.collect()} == {(0, (64, 128)), (6, (-1, 64))}
    found = nearest_vectors(table, table).collect()
    assert {tuple(r) for r in found} == {(0, 1, 6, 128 * 64 - 64), (6, 1, 0, 128 * 64 - 64)}
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
