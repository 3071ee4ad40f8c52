"""Toxicity scores on held-out texts. The "toxic" words are made up for the test."""

from __future__ import annotations

import random

from roadledger.llm import toxicity
from roadledger.llm.toxicity import WindowGains, calibrate, fit, fit_toxicity, with_toxicity

import numpy as np

PARTS = ["ra", "to", "mi", "len", "sor", "ka", "vu", "est", "ino", "dal"]
TOXIC = ["grobzak", "fnerdwick", "blutzhog"]


def _text(rng: random.Random, toxic: bool) -> str:
    words = ["".join(rng.choices(PARTS, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC).upper())
    return " ".join(words)


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    return [(i, _text(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(n)]


def test_held_out_accuracy(spark):
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = table(_rows(1, 500))
    model = fit_toxicity(known.drop("toxic"), known.select("doc_id", "toxic"))
    scored = with_toxicity(table(_rows(2, 300)), model).collect()
    right = sum((r.toxicity >= 0.3) == bool(r.toxic) for r in scored)
    assert right >= 0.97 * len(scored)
    assert all(0 <= r.toxicity <= 1 for r in scored)


def test_long_texts_do_not_empty_the_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LONGEST_SAMPLED", 10_000)
    monkeypatch.setattr(toxicity, "SAMPLE_BYTES", 1_000_000)
    known = _rows(1, 300) + [(1000 + i, "word " * 300_000, i % 2) for i in range(10)]
    table = spark.createDataFrame(known, "doc_id long, text string, toxic int")
    texts, marks, _ = toxicity.labelled_sample(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert sorted(texts) == sorted(text for _, text, _ in _rows(1, 300)) and sum(marks) == 60


def test_stray_uses_in_ordinary_texts():
    def texts(seed):
        rng = random.Random(seed)
        for _ in range(600):
            words = " ".join(_text(rng, False) for _ in range(4)).split()
            # Several made-up toxic words in a fifth of the texts, a single one in another tenth.
            uses = rng.choice([4, 4, 1, 0, 0, 0, 0, 0, 0, 0])
            for _ in range(uses):
                words.insert(rng.randrange(len(words)), rng.choice(TOXIC) + rng.choice(PARTS))
            yield " ".join(words), int(uses > 1)

    model = fit(*map(list, zip(*texts(5))), 0.2)
    gains = WindowGains(model)
    score = lambda text: np.interp(gains.largest(text), model.values, model.chances)
    found = [(score(text) >= 0.3, bool(toxic)) for text, toxic in texts(6)]
    assert np.mean([hit for hit, toxic in found if toxic]) >= 0.95
    assert np.mean([hit for hit, toxic in found if not toxic]) <= 0.05


def test_odd_rows(spark):
    known = _rows(3, 200) + [(900, None, 1), (901, "", 0), (902, "x", None), (None, "y", 1)]
    table = spark.createDataFrame(known, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.select("doc_id", "toxic"))
    rows = [(1, None), (2, ""), (3, "word" * 100_000), (3, "word" * 100_000), (None, "a")]
    odd = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS toxicity")
    found = with_toxicity(odd, model).collect()
    assert len(found) == len(rows) and all(0 <= r.toxicity < 0.3 for r in found)
    nothing = fit_toxicity(table.limit(0), table.limit(0).select("doc_id", "toxic"))
    assert {r.toxicity for r in with_toxicity(odd, nothing).collect()} == {0.0}


def test_the_curve_never_falls():
    gains, toxic = np.array([0, 0, 1, 2, 3, 3]), np.array([0, 0, 1, 0, 1, 1])
    values, chances = calibrate(gains, toxic, np.ones(6))
    assert list(chances) == sorted(chances) and chances[0] == 0 and chances[-1] == 1
    assert list(values) == sorted(values)
