"""Boilerplate lines: which are dropped, and that everything else stays."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa

from roadledger.llm.line_templates import FAMILY_RUN, without_boilerplate
from roadledger.llm.words import run_hashes, word_hashes

NOTICE = "Published by the city office of {} in spring"


def _own(i: int) -> str:
    return " ".join(f"word{chr(97 + i % 26)}{chr(97 + j)}x{chr(97 + i // 26)}" for j in range(12))


def _letters(text: str) -> str:
    return text.translate(str.maketrans("0123456789", "abcdefghij"))


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, n_lines string")


def test_templates_with_a_variable_stretch_go(spark):
    towns = [_letters(f"town{i}") for i in range(12)]
    rows = [(i, _own(i) + "\n" + NOTICE.format(town), "x") for i, town in enumerate(towns)]
    found = {r.doc_id: r for r in without_boilerplate(_table(spark, rows)).collect()}
    assert found[0].text == rows[0][1] and found[0].n_dropped == 0
    for i in range(1, 12):
        assert found[i].text == _own(i)
        assert (found[i].n_lines, found[i].n_dropped) == (2, 1)


def test_rare_lines_and_copies_stay(spark):
    rows = [(i, _own(i) + "\nseen in few texts only\nOh no", None) for i in range(5)]
    rows += [(i, "one text that was copied many times over\nwith a second line here", None)
             for i in range(100, 140)]
    found = without_boilerplate(_table(spark, rows)).collect()
    assert {(r.doc_id, r.text) for r in found} == {r[:2] for r in rows}
    assert not any(r.n_dropped for r in found)


def test_short_lines_go_as_well(spark):
    rows = [(i, f"{_own(i)}\nOh yes\n\nShare\nPage {i}\n{i}\n2024", None) for i in range(30)]
    found = {r.doc_id: r for r in without_boilerplate(_table(spark, rows)).collect()}
    assert found[0].text == rows[0][1]
    for i in range(1, 30):
        assert found[i].text == f"{_own(i)}\n\n{i}" and found[i].n_dropped == 4


def test_odd_rows(spark):
    notice = NOTICE.format("here")
    rows = [(i, _own(i) + "\n" + notice, None) for i in range(12)]
    rows += [(3, _own(3) + "\n" + notice, None), (20, None, None), (21, "", None),
             (None, _own(40) + "\n" + notice, None), (22, "\n\n", None),
             (23, "long " * 50_000 + "\n" + notice, None)]
    found = without_boilerplate(_table(spark, rows)).collect()
    assert len(found) == len(rows)
    of = lambda i: [r for r in found if r.doc_id == i]
    assert [r.text for r in of(3)] == [_own(3)] * 2
    assert of(20)[0].text is None and of(20)[0].n_lines == 0
    assert of(21)[0].text == "" and of(22)[0].text == "\n\n"
    assert of(None)[0].text == _own(40)
    assert of(23)[0].text == "long " * 50_000
    empty = without_boilerplate(_table(spark, []))
    assert empty.columns == ["doc_id", "text", "n_lines", "n_dropped"] and empty.count() == 0


def test_ordinary_short_lines_stay_in_a_large_corpus(spark):
    lines = lambda i: "\nWith.\nAnd so.\nAll rights reserved." if i % 250 == 0 else ""
    rows = [(i, _own(i) + f" w{i}" + lines(i) + ("\nShare" if i % 50 == 0 else ""), None)
            for i in range(5000)]
    found = {r.doc_id: r.text.split("\n")[1:] for r in without_boilerplate(_table(spark, rows)).collect()}
    assert found[0] == ["With.", "And so.", "All rights reserved.", "Share"]
    assert all(found[i] == ["With."] for i in range(250, 5000, 250))
    assert not any(found[i] for i in range(1, 5000) if i % 250)


def _plain_templates(line):
    words = line.split()
    if len(words) < 6:
        return [tuple(words)] if words else []
    field = lambda i: None if i < 2 else (i - 2) * 4 // (len(words) - 2)
    return [(k, *[None if field(i) == k else w for i, w in enumerate(words)]) for k in range(4)]


def _family(text):
    runs = run_hashes(word_hashes(pa.array([text]))[0], FAMILY_RUN)
    return int(runs[: len(text.split()) - FAMILY_RUN + 1].min())


def test_against_plain_templates(spark):
    rng = random.Random(3)
    texts = {}
    for i in range(150):
        made = [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 11))) for _ in range(8)]
        texts[i] = "\n".join([_own(i) + " " + _own(i + 200), *made])
    families, first = defaultdict(set), {}
    for i, text in texts.items():
        for line in text.split("\n"):
            for template in _plain_templates(line):
                families[template].add(_family(text))
                first.setdefault(template, i)
    gone = lambda i, line: any(
        len(families[t]) >= 10 and first[t] < i for t in _plain_templates(line)
    )
    wanted = {i: "\n".join(x for x in text.split("\n") if not gone(i, x)) for i, text in texts.items()}
    found = without_boilerplate(_table(spark, [(i, text, None) for i, text in texts.items()]))
    assert {r.doc_id: r.text for r in found.collect()} == wanted != texts
