"""Personal data: strict patterns against plain regular expressions, and learned additions.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm.private_data import (
    KINDS, fit_private_data, passes_check_digit, private_spans, redacted, strict_spans,
)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _expected(text: str) -> list[tuple[int, int, int]]:
    out = []
    for number, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                    or kind == "card" and 14 <= len(digits) <= 19 and passes_check_digit(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((*m.span(), number))
    return sorted(out, key=lambda span: (span[0], span[2]))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(
    ["a", "é", "@", ".", "-", " ", "+", "(", ")", "1", "25", "256", "0255", "a.b@c.de", "10.0.0.1",
     "4111111111111111", "+1 (503) 555-0100", "\n", "_", "٣"]), max_size=14).map("".join))
def test_strict_patterns(text):
    assert strict_spans(text) == _expected(text)


def test_check_digit():
    assert passes_check_digit("4111111111111111") and not passes_check_digit("4111111111111112")


def _corpus(spark):
    rows = []
    for i in range(600):
        rows.append((i, f"ring {'abc'[i % 3]} +1 ({200 + i}) 555-{1000 + i} or item {i * 7919} "
                        f"of {i % 28 + 1}.{i % 12 + 1}.2020 in row {i}"))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_numbers_without_country_code_are_learned(spark):
    trees = fit_private_data(_corpus(spark))
    rows = [(1, "ring me (503) 555-0100 today"), (2, "item 7654321 of 3.4.2020"), (3, None), (4, ""),
            (5, "x" * 200_000 + " a@b.cd"), (1, "ring me (503) 555-0100 today")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS spans")
    found = private_spans(table, trees).collect()
    shown = sorted((r.doc_id, [(s.start, s.end, s.kind) for s in r.spans]) for r in found)
    phone = [(8, 22, "phone")]
    assert shown == [(1, phone), (1, phone), (2, []), (3, []), (4, []),
                     (5, [(200_001, 200_007, "email")])]
    clean = {r.doc_id: r.text for r in redacted(table, trees).collect()}
    assert clean[1] == "ring me [phone] today" and clean[2] == rows[1][1]
    assert clean[3] is None and clean[4] == "" and clean[5].endswith("x [email]")


def test_every_text_counts_in_fitting(spark):
    """Only the last of many texts hold numbers; leaving any part of the texts out could miss them."""
    plain = spark.range(60_000).selectExpr("id + 1000 AS doc_id", "concat('no number here ', uuid()) AS text")
    plain = plain.selectExpr("doc_id", "translate(text, '0123456789', 'ghijklmnop') AS text")
    corpus = _corpus(spark)
    alone, among = fit_private_data(corpus), fit_private_data(plain.unionByName(corpus))
    assert (alone.value == among.value).all() and alone.thresholds == among.thresholds


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "no numbers"), (None, None)], "doc_id long, text string")
    assert fit_private_data(table) is None and fit_private_data(table.limit(0)) is None
    assert [r.spans for r in private_spans(table, None).collect()] == [[], []]
