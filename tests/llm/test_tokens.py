"""Encoding, packing and training order, against the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import random
import uuid
from collections import Counter

import numpy as np
import pytest

from roadledger.llm import packing
from roadledger.llm.byte_pairs import encode_documents
from roadledger.llm.packing import pack
from roadledger.llm.training_order import (
    global_slots, in_training_order, read_shards, write_shards,
)
from roadledger.llm.common import stored
from roadledger.llm.word_tokens import token_rows
from roadledger.session import job_folder

TEXTS = ["Hello, world! It's 2024.", None, "", " ", "  two  spaces \n\n", "naïve café ΑΣ", "日本語 text",
         "á <|endoftext|> b", "x" * 5000, "I'll we've\tTABS\r\n", "🙂🙂 ok", "\x00\x1f", "word " * 9000]


def _library(name: str):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.no_truncation()
    found.no_padding()
    return found


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, f"src{i % 3}" if i % 5 else None) for i, text in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_like_the_library(documents):
    library = _library("byte_bpe_50k.json")
    for row in encode_documents(documents, _path("byte_bpe_50k.json")).collect():
        ids = library.encode(TEXTS[row.doc_id % len(TEXTS)] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packed_pieces_hold_every_token_once(documents):
    library = _library("word_bpe_49k.json")
    tokens = stored(token_rows(documents, _path("word_bpe_49k.json")), "test-tokens")
    pieces = pack(tokens).collect()
    by_document: dict[int, list] = {}
    by_sequence: dict[int, list] = {}
    for p in pieces:
        by_document.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert len(by_document) == len(TEXTS) * 3
    for i, own in by_document.items():
        own.sort(key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u2").tolist()
        text = TEXTS[i % len(TEXTS)] or ""
        assert ids == library.encode(text, add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    for number, own in by_sequence.items():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own])
        assert [p.offset for p in own] == [0, *ends[:-1].tolist()]
        assert ends[-1] == 4096 or number == max(by_sequence)
    assert pack(tokens.limit(0)).count() == 0


def test_training_order_is_a_permutation(documents):
    for count in (1, 2, 3, 1000, 4097):
        slots = global_slots(np.arange(count), count, 7)
        assert sorted(slots.tolist()) == list(range(count))
    tokens = stored(token_rows(documents, _path("word_bpe_49k.json")), "test-tokens")
    total = sum(r.n_tokens for r in tokens.collect())
    found = sorted(in_training_order(tokens, 7, 256, 16).collect(), key=lambda r: r.slot)
    assert [r.slot for r in found] == list(range(-(-total // 256)))
    assert all((r.shard, r.position) == divmod(r.slot, 16) for r in found)
    assert {len(r.tokens) for r in found} == {512} and sum(r.n_tokens for r in found) == total
    stream = b"".join(r.tokens[: 2 * r.n_tokens] for r in sorted(found, key=lambda r: r.sequence))
    whole = b"".join(r.ids for r in sorted(tokens.collect(), key=lambda r: r.row))
    assert stream == bytes(whole)


def test_order_does_not_depend_on_the_files(spark, documents):
    """One key gives the same sequences, and a reader can go on from any slot."""
    found = []
    for parts in (1, 7):
        rows = documents.repartition(parts, "source").unionByName(documents.limit(4))
        tokens = stored(token_rows(rows, _path("word_bpe_49k.json")), "test-tokens")
        found.append(in_training_order(tokens, 7, 256, 16))
    one, other = ({r.slot: bytes(r.tokens) for r in order.collect()} for order in found)
    assert one == other and len(one) > 40
    path = job_folder(spark, "tests", "shards", uuid.uuid4().hex)
    write_shards(found[0], path)
    for slot in (0, 16, 21, len(one) - 1, len(one)):
        rest = read_shards(spark, path, slot, 16).collect()
        assert {r.slot: bytes(r.tokens) for r in rest} == {k: v for k, v in one.items() if k >= slot}
    assert in_training_order(tokens.limit(0), 7).count() == 0


def test_every_sequence_has_the_mixture_of_the_whole(spark, monkeypatch):
    """Also where one block of documents ends and the next begins."""
    monkeypatch.setattr(packing, "BLOCK_DOCUMENTS", 100)
    rng = random.Random(6)
    source = lambda: rng.choices(["a", "b", "c", None], [60, 25, 10, 5])[0]
    lengths = [(i, source(), min(int(rng.paretovariate(1.1) * 100), 60_000)) for i in range(1500)]
    tokens = spark.createDataFrame(lengths, "row long, source string, n_tokens long")
    places = packing.sequence_places(tokens).collect()
    filled, covered = {}, {}
    for p in places:
        for start, length, sequence in zip(p.start, p.length, p.sequence_id):
            own = filled.setdefault(sequence, Counter())
            own[lengths[p.row][1]] += length
            covered.setdefault(p.row, []).append((start, length))
    for row, _, n in lengths:
        ends = np.cumsum([0] + [length for _, length in sorted(covered[row])])
        assert [start for start, _ in sorted(covered[row])] == ends[:-1].tolist() and ends[-1] == n
    whole = Counter()
    for own in filled.values():
        whole += own
    full = [own for own in filled.values() if own.total() == 4096]
    assert len(full) >= len(filled) - 1 > 50
    for own in full:
        assert all(abs(own[s] / 4096 - n / whole.total()) < 0.15 for s, n in whole.items())
