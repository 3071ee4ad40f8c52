"""Identical texts against a dictionary of all texts."""

from __future__ import annotations

import hashlib

import pytest

from roadledger.llm.exact_copies import exact_copies


@pytest.mark.parametrize("keep, best", [("max", max), ("min", min)])
def test_groups_of_equal_texts(spark, keep, best):
    rows = [(i, "a very common text") for i in range(500)]
    rows += [(1000 + i, f"the same sixteen characters and then {i % 40}") for i in range(100)]
    rows += [(2000, None), (2001, ""), (2002, " "), (2003, "é"), (2004, "é"),
             (2005, "x" * 300_000), (2006, "x" * 300_000), (2007, "A"), (2008, "a")]
    groups: dict[str, list[int]] = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    wanted = {
        (i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS slot")
    found = exact_copies(table, keep).collect()
    assert {tuple(r) for r in found} == wanted and len(found) == len(rows)


def test_null_and_repeated_ids(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (None, "b")]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
