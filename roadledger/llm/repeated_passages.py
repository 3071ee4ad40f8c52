"""Passages that occur in an earlier document, found by looking up every span of 13 words.

A span that a document with a smaller id has as well is a duplicate; words in no such span are new.
Longer passages are covered by their overlapping spans.

Spans are exchanged in blocks. A span of 13 words belongs to the block of its anchor, the 4-word group
in it with the smallest hash; consecutive spans mostly share an anchor, so a block covers about
five of them. Equal spans have equal anchors wherever they stand. So one exchange by anchor
brings all equal spans together, and a passage that runs over the border of two blocks is still
checked span by span.

A phrase that very many documents have would gather all spans around it in one task. Such anchors
are found in a sample of documents; each of their spans is a block of its own, under its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import ship_package, slices, stored, text_bytes
from roadledger.llm.words import mix, run_hashes, word_hashes

SPAN_WORDS = 13
ANCHOR_WORDS = 4
# Bytes that are kept of a span's hash. Only spans with the same anchor are compared by it, and
# frequent anchors have none in common, so two of a million different ones are equal with odds of
# about one in 100,000.
SPAN_BYTES = 7
# Anchors are frequent from so many documents on, as far as a sample of documents shows: the sample
# is about so large, and an anchor must be in so many documents of it.
FREQUENT_DOCUMENTS = 200_000
SAMPLE_DOCUMENTS = 100_000
LEAST_SAMPLED = 20
_LAST_ID = (1 << 63) - 1


def anchored_blocks(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut every text's spans into blocks.

    Returns, for each block, its text's number, its first span's place in the text, its number
    of spans and its anchor's hash, then the hashes of all spans in a row.
    """
    spans = run_hashes(words, SPAN_WORDS)
    if not len(spans):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, spans, spans
    anchors = run_hashes(words, ANCHOR_WORDS)
    width = SPAN_WORDS - ANCHOR_WORDS + 1
    least, reach = anchors, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    least = np.minimum(least[: len(least) - rest], least[rest:])[: len(spans)]
    counts = np.maximum(np.diff(bounds) - SPAN_WORDS + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = bounds[:-1][text] + place
    least, spans = least[at], spans[at]
    new = np.ones(len(text), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    return text[heads], place[heads], np.diff(heads, append=len(text)), least[heads], spans


def _spread(frequent: np.ndarray, text, place, counts, anchors, spans) -> tuple[np.ndarray, ...]:
    """Make each span under one of the ``frequent`` anchors (sorted) a block of its own, whose anchor
    is a hash of anchor and span."""
    if not len(frequent) or not len(anchors):
        return text, place, counts, anchors, spans
    found = frequent[np.searchsorted(frequent, anchors).clip(max=len(frequent) - 1)] == anchors
    sizes = np.where(found, counts, 1)
    block = np.repeat(np.arange(len(counts)), sizes)
    inside = np.arange(len(block)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = (np.cumsum(counts) - counts)[block] + inside
    own = mix(anchors[block] ^ mix(spans[first]))
    return (text[block], place[block] + inside, np.where(found[block], 1, counts[block]),
            np.where(found[block], own, anchors[block]), spans)


def _blocks(
    batches: Iterator[pa.RecordBatch], frequent: np.ndarray = np.zeros(0, np.uint64)
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        done = 0
        for part in slices(batch):
            own = ids[done : done + part.num_rows]
            done += part.num_rows
            text, place, counts, anchors, spans = _spread(
                frequent, *anchored_blocks(*word_hashes(part.column("text")))
            )
            offsets = np.concatenate([[0], np.cumsum(counts)]) * SPAN_BYTES
            kept = np.ascontiguousarray(spans.view(np.uint8).reshape(-1, 8)[:, -SPAN_BYTES:])
            hashes = pa.BinaryArray.from_buffers(
                pa.binary(), len(text),
                [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(kept)],
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(own[text]),
                 pa.array(place.astype(np.int32)), hashes],
                ["anchor", "doc_id", "place", "spans"],
            )


def frequent_anchors(documents: DataFrame) -> np.ndarray:
    """The sorted anchors of phrases that very many documents have, by a sample of documents.

    At most so many anchors are returned as a text has, times ``SAMPLE_DOCUMENTS`` and divided by
    ``LEAST_SAMPLED``. Any choice gives the same repeats; this one keeps tasks small.
    """
    total = documents.count()
    if total < FREQUENT_DOCUMENTS:
        return np.zeros(0, np.uint64)
    share = min(1.0, SAMPLE_DOCUMENTS / total)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, _, _, found, _ = anchored_blocks(*word_hashes(part.column("text")))
                # Each text counts once.
                order = np.lexsort((found, text))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(text[order]) != 0) | (found[order][1:] != found[order][:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[order][new].view(np.int64))], ["anchor"]
                )

    rows = (
        documents.select("doc_id", "text").filter(chance <= share).mapInArrow(anchors, "anchor long")
        .groupBy("anchor").count()
        .filter(F.col("count") >= max(LEAST_SAMPLED, share * FREQUENT_DOCUMENTS)).select("anchor")
    )
    return np.sort(rows.toArrow().column("anchor").to_numpy().view(np.uint64))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From blocks sorted by anchor and doc_id, the spans that a smaller doc_id has as well.

    Only the current anchor's spans are remembered from one batch to the next, each with the
    first document that has it.
    """
    open_anchor, first_of = None, {}
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        ids = batch.column("doc_id").to_numpy()
        packed, offsets = text_bytes(batch.column("spans").cast(pa.binary()).view(pa.string()))
        # An anchor that stands alone has nothing to compare.
        same = anchors[1:] == anchors[:-1]
        several = np.concatenate([[anchors[0] == open_anchor], same])
        several |= np.concatenate([same, [True]])
        rows = np.flatnonzero(several)
        counts = (np.diff(offsets) // SPAN_BYTES)[rows]
        owner = np.repeat(rows, counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = offsets[owner] + inside * SPAN_BYTES
        spans = np.zeros(len(owner), np.int64)
        for byte in range(SPAN_BYTES):
            spans |= packed[at + byte].astype(np.int64) << (8 * byte)
        # Group equal (anchor, span); within a group rows keep their order, smallest id first.
        group = np.cumsum(np.concatenate([[0], ~same]))[owner]
        order = np.lexsort((spans, group))
        sorted_group, sorted_spans, sorted_ids = group[order], spans[order], ids[owner][order]
        new = np.ones(len(order), bool)
        new[1:] = (sorted_group[1:] != sorted_group[:-1]) | (sorted_spans[1:] != sorted_spans[:-1])
        heads = np.flatnonzero(new)
        earliest = sorted_ids[heads]
        if anchors[0] == open_anchor:
            for k in np.flatnonzero(sorted_group[heads] == 0):
                earliest[k] = first_of.get(int(sorted_spans[heads[k]]), earliest[k])
        if anchors[-1] != open_anchor:
            open_anchor, first_of = anchors[-1], {}
        for k in np.flatnonzero(sorted_group[heads] == group[-1]) if len(group) else ():
            first_of.setdefault(int(sorted_spans[heads[k]]), earliest[k])
        repeated = np.zeros(len(order), bool)
        repeated[order] = np.repeat(earliest, np.diff(heads, append=len(order))) < sorted_ids
        found = np.flatnonzero(repeated)
        if len(found):
            # Neighbouring spans of one block leave the task as one run.
            owners, places = owner[found], inside[found]
            starts = np.ones(len(found), bool)
            starts[1:] = (owners[1:] != owners[:-1]) | (places[1:] != places[:-1] + 1)
            heads = np.flatnonzero(starts)
            place = batch.column("place").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owners[heads]]),
                 pa.array((place[owners[heads]] + places[heads]).astype(np.int32)),
                 pa.array(np.diff(heads, append=len(found)).astype(np.int32))],
                ["doc_id", "place", "spans"],
            )


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Runs of spans that start in a document with a smaller doc_id as well: doc_id, place (the
    first span's first word) and spans (how many consecutive ones)."""
    ship_package(documents.sparkSession)
    frequent = frequent_anchors(documents)
    blocks = documents.select("doc_id", "text").mapInArrow(
        lambda batches: _blocks(batches, frequent), "anchor long, doc_id long, place int, spans binary"
    )
    return (
        blocks.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(_repeats, "doc_id long, place int, spans int")
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """Take the duplicate spans out of each document.

    Returns doc_id, n_words, n_removed and kept (the words left, joined by one space). Words are
    runs of characters other than ASCII white space; a null text has none, and a text shorter
    than a span keeps all. A null doc_id counts as the largest. If rows repeat a doc_id, they
    are parts of one document to each other: what is found at a place in one goes from all.
    """
    known = documents.select(F.coalesce("doc_id", F.lit(_LAST_ID)).cast("long").alias("doc_id"),
                             "text")
    runs = stored(repeated_runs(known), "repeated-runs")
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("place", "spans")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts, removed, kept = [], [], []
                for text, runs in zip(part.column("text"), part.column("runs")):
                    words = (text.as_py() or "").encode().split()
                    counts.append(len(words))
                    gone = np.zeros(len(words) + 1, np.int32)
                    if runs.is_valid:
                        place = runs.values.field("place").to_numpy()
                        end = place + runs.values.field("spans").to_numpy() + SPAN_WORDS - 1
                        np.add.at(gone, np.minimum(place, len(words)), 1)
                        np.add.at(gone, np.minimum(end, len(words)), -1)
                        stay = np.cumsum(gone[:-1]) == 0
                        words = [word for word, keep in zip(words, stay.tolist()) if keep]
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return (
        known.join(runs, "doc_id", "left").select("doc_id", "text", "runs")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST_ID)))
    )
