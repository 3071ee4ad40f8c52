"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from roadledger.llm import ball_trees
from roadledger.llm.ball_trees import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _expected(documents, questions, k):
    counted = [(i, Counter(_terms(text))) for i, text in documents]
    counted = [(i, c) for i, c in counted if c]
    n_docs, all_terms = len(counted), sum(c.total() for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in questions:
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // all_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(_terms(text)) if t in c
            )
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("tree, leaf, round_terms", [(1 << 14, 128, 1 << 19), (64, 4, 40)])
def test_against_all_scores(spark, monkeypatch, tree, leaf, round_terms):
    monkeypatch.setattr(ball_trees, "TREE_DOCUMENTS", tree)
    monkeypatch.setattr(ball_trees, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(ball_trees, "ROUND_TERMS", round_terms)
    rng = random.Random(8)
    words = ["word%d" % i for i in range(60)] + ["Été", "été", "A", "a", "x-y", "naïve", "一二"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda most: " ".join(rng.choices(words, weights, k=rng.randrange(most)))
    documents = [(i, text(40)) for i in range(500)] + [(1000 + i, "word3 word50, A") for i in range(30)]
    documents += [(2000, None), (2001, "?!"), (2002, text(3000)), (2003, "")]
    questions = [(i, text(12)) for i in range(25)] + [(90, None), (91, "..."), (92, "unseen"),
                                                      (93, "word50 WORD3 word3")]
    found = best_documents(spark.createDataFrame(documents, "doc_id long, text string"),
                           spark.createDataFrame(questions, "item_id long, text string")).collect()
    wanted = _expected(documents, questions, 10)
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_odd_tables(spark):
    documents = spark.createDataFrame(
        [("b a", None, 1), ("b", 7, 1), ("b", 7, 1), ("c", 8, 1)], "text string, doc_id int, rank int"
    )
    questions = spark.createDataFrame([(1, "b"), (1, "zz"), (None, "b")], "item_id int, text string")
    found = best_documents(documents, questions).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in found] == [(1, 1, 7), (1, 2, 7)]
    assert best_documents(documents.limit(0), questions).count() == 0
    assert best_documents(documents, questions.limit(0)).count() == 0
