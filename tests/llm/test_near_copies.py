"""Groups of near-duplicates against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

import pytest

from roadledger.llm import near_copies
from roadledger.llm.near_copies import near_copy_groups


def _shingles(text):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                 "abcdefghijklmnopqrstuvwxyz")).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = {i: _shingles(text) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j]:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    a, b = sorted((find(i), find(j)))
                    root[b] = a
    return {(i, len(sets[i]), find(i), find(i) == i) for i in ids}


@pytest.mark.parametrize("dense_region", [1, 20, 64])
def test_against_all_pairs(spark, monkeypatch, dense_region):
    monkeypatch.setattr(near_copies, "DENSE_REGION", dense_region)
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for group, (size, edits) in enumerate([(150, 3), (40, 2), (3, 1), (2, 4), (30, 0)]):
        base = [word() for _ in range(150)]
        for k in range(size):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = word()
            rows.append((1000 * group + k * 7, " ".join(words)))
    rows += [(9000 + i, " ".join(word() for _ in range(60))) for i in range(50)]
    rows += [(9100, None), (9101, ""), (9102, "one two"), (9103, "One\ttwo"), (9104, " \n"),
             (9105, "word " * 50_000), (9106, "word " * 5)]
    rng.shuffle(rows)
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == _expected(rows) and len(found) == len(rows)


def test_large_group_near_the_threshold(spark, monkeypatch):
    """Many documents around one text: some too far from all others, some linked only with those
    that share their changes."""
    monkeypatch.setattr(near_copies, "DENSE_REGION", 10)
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base = [word() for _ in range(150)]
    versions = []
    for _ in range(6):
        own = list(base)
        for at in rng.sample(range(150), 6):
            own[at] = word()
        versions.append(own)
    rows = []
    for i in range(400):
        words = list(versions[i % 6] if i % 4 == 0 else base)
        for at in rng.sample(range(150), rng.randrange(1, 8)):
            words[at] = word()
        rows.append((i, " ".join(words)))
    found = {tuple(r) for r in near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == _expected(rows)
    assert 10 < len({r[2] for r in found}) < 390


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string, component string")
    assert near_copy_groups(table).count() == 0
