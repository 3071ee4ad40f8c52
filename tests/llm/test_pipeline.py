"""The corpus pipeline on a small table. All texts, "toxic" words included, are made up."""

from __future__ import annotations

import os
import random
import uuid

import numpy as np

import corpus_pipeline
from roadledger.session import job_folder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _tables(spark, rows, labels) -> str:
    folder = job_folder(spark, "tests", uuid.uuid4().hex)
    documents = [(i, text, "en", f"src{i % 2}" if i else None, len(text or "")) for i, text in rows]
    spark.createDataFrame(documents, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices(["ra", "to", "mi", "len", "sor", "ka", "vu", "est"], k=3))
    text = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, text(80)) for i in range(300)]
    rows = [(i, t + " grobzak fnerdwick grobzak" if i % 6 == 5 else t) for i, t in rows]
    labels = [(i, 1, int(i % 6 == 5)) for i in range(0, 300)]
    notice = "all of this was printed by the town office"
    rows = [(i, f"{t}\n{notice}" if i % 6 == 1 else t) for i, t in rows]
    rows += [(1000, rows[0][1] + " more"), (1001, "write to someone@mail.example.org " + text(30)),
             (1002, None), (1003, "")]
    folder = _tables(spark, rows, labels)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    toxic = {i for i in range(300) if i % 6 == 5}
    everyone = {i for i, _ in rows}
    assert set(kept["toxicity"]) == set(kept["boilerplate"]) == everyone - toxic
    assert notice in kept["boilerplate"][1].text and notice not in kept["boilerplate"][7].text
    assert set(kept["near_copies"]) == everyone - toxic - {1000}
    found = kept["private_data"][1001]
    assert found.text.startswith("write to [email] ") and found.n_chars == len(found.text)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in packed} == everyone - toxic - {1000}
    assert sum(p.length for p in packed) == sum({p.doc_id: p.doc_tokens for p in packed}.values())
    assert all(np.diff([len(p.ids), 2 * p.length]) == 0 for p in packed)


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, _tables(spark, [], [])).count() == 0
