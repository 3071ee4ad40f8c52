"""Language prediction on texts kept aside, made of invented words of three kinds."""

from __future__ import annotations

import random

from roadledger.llm.language_centroids import fit_languages, with_language

PARTS = {
    "aa": ["the", "ing", "wh", "tion", "er", "sh"],
    "bb": ["ung", "sch", "ä", "keit", "er", "ß"],
    "cc": ["да", "ние", "ст", "ть", "о", "ши"],
}


def _text(rng, lang, words=30):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_texts_kept_aside(spark):
    rng = random.Random(1)
    sizes = {"aa": 400, "bb": 30, "cc": 5}
    known = [(i, _text(rng, lang), lang) for lang, n in sizes.items() for i in range(n)]
    # Some labels are wrong, as in any collection.
    known += [(i, _text(rng, "aa"), "bb") for i in range(1)] + [(0, None, "dd"), (1, "x", None)]
    model = fit_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert set(model.languages) == set(sizes)
    asked = [(_text(rng, lang, rng.randrange(5, 60)), lang) for lang in sizes for _ in range(100)]
    # Two thirds of a text decide, not its rarer language.
    asked += [(_text(rng, "aa", 60) + " " + _text(rng, "bb", 20), "aa") for _ in range(20)]
    found = with_language(spark.createDataFrame(asked, "text string, lang string"), model).collect()
    right = sum(r.nearest_lang == r.lang for r in found)
    assert len(found) == len(asked) and right >= 0.98 * len(asked)
    assert all(0 < r.similarity <= 1 for r in found)


def test_far_and_odd_texts(spark):
    rng = random.Random(2)
    known = [(i, _text(rng, lang), lang) for lang in ("aa", "bb") for i in range(50)]
    known = spark.createDataFrame(known, "doc_id long, text string, lang string")
    texts = [None, "", "12 34 !?", "ωψξ ζφ ωωψ", _text(rng, "bb", 60_000), "e"]
    asked = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, similarity int")
    found = with_language(asked, fit_languages(known)).collect()
    assert [r.nearest_lang for r in found][:3] == ["und"] * 3
    assert [r.lang_rejected for r in found][:5] == [True, True, True, True, False]
    assert found[4].nearest_lang == "bb" and found[5].nearest_lang in ("aa", "bb")
    # Nothing to learn from, and nothing to classify.
    found = with_language(asked, fit_languages(known.limit(0))).collect()
    assert {(r.nearest_lang, r.similarity) for r in found} == {("und", 0.0)}
    assert with_language(asked.limit(0), fit_languages(known)).count() == 0
