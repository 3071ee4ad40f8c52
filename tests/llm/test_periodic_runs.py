"""Periodic runs against a search of every period at every position."""

from __future__ import annotations

import random

from roadledger.llm.periodic_runs import LEAST_LENGTH, LEAST_REPEATS, with_runs


def _expected(words):
    """Every longest stretch with its smallest period, found by trying all periods."""
    found = {}
    for period in range(1, len(words) // LEAST_REPEATS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(LEAST_LENGTH, LEAST_REPEATS * period):
                # The same stretch with a multiple of its period is no other run.
                found.setdefault((start, end + period - start), period)
            start = end + 1
    runs = sorted((start, length, period) for (start, length), period in found.items())
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def _check(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in with_runs(table).collect()}
    assert len(rows) == len(texts)
    total = 0
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs, collapsed = _expected(words)
        assert [tuple(r) for r in rows[i].runs] == runs, text
        assert rows[i].collapsed == collapsed and rows[i].n_words == len(words)
        total += len(runs)
    return total


def test_random_texts_of_few_words(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(300)]
    for _ in range(300):  # phrases repeated, with changes, inside other words
        parts = []
        for _ in range(rng.randrange(1, 4)):
            phrase = rng.choices("abcde", k=rng.randrange(1, 9))
            parts += phrase * rng.randrange(1, 7) + phrase[: rng.randrange(len(phrase))]
            parts += rng.choices("abcde", k=rng.randrange(3))
        texts.append(" ".join(parts))
    assert _check(spark, texts) > 300


def test_odd_texts(spark):
    texts = [None, "", " \n\t ", "word", "a a a a a", "a a a a a a", "\na\x0ba\x0ca\ra  a a a ",
             "a a " * 6, "été A a " * 4, "same " * 30_000,
             " ".join(str(i % 3_000) for i in range(13_000))]
    _check(spark, texts)


def test_other_columns_and_an_empty_table(spark):
    table = spark.createDataFrame([("x x x x x x", 5, None), ("x x x x x x", 5, None)],
                                  "text string, runs int, doc_id long")
    rows = with_runs(table).collect()
    assert [(r.collapsed, r.doc_id, len(r.runs)) for r in rows] == [("x", None, 1)] * 2
    assert with_runs(table.limit(0)).count() == 0
