"""Boilerplate lines, found as recurring templates in a tree of fixed depth.

A line goes down the tree by its number of words, then by its leading words, to a leaf that
stands for a template: the rest of its words with one stretch left open, as names, titles and
numbers change from document to document. The rest is cut into ``FIELDS`` stretches and the line
has a template for each one left open, so two lines meet if they differ in one stretch only.
Words with a digit always count as variable, except in a line of one or two words that all have
one, as nothing fixed would be left. Such short lines have a template like all others.

A template recurs if enough unrelated documents have it. Copies of a document are not unrelated:
they share the smallest hash of their word runs, and count once. Long lines never recur by chance, so
a fixed number of documents is enough for them. Short ones do, and the more often the larger the corpus
is, so they must recur in a share of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import ship_package, slices, stored, text_bytes
from roadledger.llm.words import mix, odd_multipliers, run_hashes, word_hashes, word_starts

LEADING_WORDS = 2
FIELDS = 4
LEAST_DOCUMENTS = 10
# The share of documents in which a line of one, two, or three to five words must recur as well. Ordinary
# sentences as short as these stay below it.
SHORT_SHARES = (0.005, 0.002, 0.0001)
FAMILY_RUN = 5
# The last bits of a template's key, which tell its place in ``SHORT_SHARES``.
_LENGTH_BITS = 0b11


def line_templates(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The template keys of each line and the line each belongs to.

    Line i has the word hashes ``words[bounds[i]:bounds[i + 1]]``. Lines without words
    have no template, and those with no room for fields have one. The last two bits of a key are the
    place of the line's length in ``SHORT_SHARES``, from 1, and 0 for longer lines.
    """
    counts = np.diff(bounds)
    lines = np.flatnonzero(counts)
    if not len(lines):
        return np.zeros(0, np.uint64), lines
    sizes = counts[lines]
    owner = np.repeat(np.arange(len(lines)), sizes)
    heads = np.cumsum(sizes) - sizes
    place = np.arange(len(owner)) - heads[owner]
    terms = mix(words[bounds[lines][owner] + place]
                * odd_multipliers(int(sizes.max()), seed=3)[place])
    total = np.add.reduceat(terms, heads)
    open_to = sizes - LEADING_WORDS >= FIELDS
    field = np.where(place < LEADING_WORDS, FIELDS,
                     (place - LEADING_WORDS) * FIELDS // np.maximum(sizes - LEADING_WORDS, 1)[owner])
    left_out = np.zeros((len(lines), FIELDS + 1), np.uint64)
    np.add.at(left_out, (owner, field), terms)
    salt = mix(sizes.astype(np.uint64) * np.uint64(FIELDS + 1))
    last_bits = np.uint64(_LENGTH_BITS)
    short = np.minimum(sizes[~open_to], len(SHORT_SHARES)).astype(np.uint64)
    keys = [mix(total[~open_to] ^ salt[~open_to]) & ~last_bits | short]
    owners = [lines[~open_to]]
    for k in range(FIELDS):
        left = (total - left_out[:, k])[open_to]
        keys.append(mix(left ^ (salt[open_to] + np.uint64(k + 1))) & ~last_bits)
        owners.append(lines[open_to])
    return np.concatenate(keys), np.concatenate(owners)


def _masked(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of lines, all words with a digit made equal unless a short line has no others."""
    words, bounds = word_hashes(lines)
    data, offsets = text_bytes(lines)
    digits = np.flatnonzero((data >= 48) & (data <= 57))
    if len(digits):
        starts = np.flatnonzero(word_starts(data, offsets))
        masked = np.zeros(len(words), bool)
        masked[np.searchsorted(starts, digits, side="right") - 1] = True
        counts, before = np.diff(bounds), np.concatenate([[0], np.cumsum(masked)])
        bare = (counts <= LEADING_WORDS) & (before[bounds[1:]] - before[bounds[:-1]] == counts)
        words[masked & ~np.repeat(bare, counts)] = 0
    return words, bounds


def _document_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            texts = part.column("text").fill_null("")
            whole, ends = word_hashes(texts)
            runs = run_hashes(whole, FAMILY_RUN)
            family = [
                int(runs[a : b - FAMILY_RUN + 1].min()) if b - a >= FAMILY_RUN
                else int(whole[a:b].sum()) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())
            ]
            split = pc.split_pattern(texts, "\n")
            words, bounds = _masked(split.flatten())
            keys, lines = line_templates(words, bounds)
            first = split.offsets.to_numpy() - split.offsets[0].as_py()
            text = np.searchsorted(first, lines, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [part.column("row").take(pa.array(text)), part.column("doc_id").take(pa.array(text)),
                 pa.array(np.array(family, np.uint64)[text].view(np.int64)),
                 pa.array((lines - first[text]).astype(np.int32)), pa.array(keys.view(np.int64))],
                ["row", "doc_id", "family", "line", "template"],
            )


def without_boilerplate(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Drop lines whose template recurs in at least ``least_documents`` unrelated documents, and if
    they have fewer than six words, also in a share of all documents (``SHORT_SHARES``).

    The document with the smallest doc_id keeps them (a null doc_id counts as the largest), so
    nothing is lost from the corpus as a whole. ``text`` becomes the remaining lines, and
    ``n_lines`` and ``n_dropped`` are added; all other columns and all rows stay. A null text
    stays null and has no lines.
    """
    ship_package(documents.sparkSession)
    documents = documents.drop("n_lines", "n_dropped")
    last = F.lit((1 << 63) - 1)
    keyed = documents.withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("long"), last), "_row": F.xxhash64("text"),
    })
    lines = stored(
        keyed.select(F.col("_row").alias("row"), F.col("_id").alias("doc_id"), "text")
        .mapInArrow(_document_lines,
                    "row long, doc_id long, family long, line int, template long"),
        "line-templates",
    )
    unrelated = lines.agg(F.approx_count_distinct("family", 0.01)).first()[0]
    length = F.col("template").bitwiseAND(F.lit(_LENGTH_BITS))
    least = F.lit(least_documents)
    for place, share in enumerate(SHORT_SHARES, 1):
        least = F.when(length == place, max(least_documents, share * unrelated)).otherwise(least)
    recurring = (
        lines.groupBy("template", "family").agg(F.min("doc_id").alias("first_id"))
        .groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.min("first_id").alias("first_id"))
        .filter(F.col("n") >= least).select("template", "first_id")
    )
    dropped = (
        lines.join(recurring, "template").filter("doc_id > first_id")
        .groupBy(F.col("doc_id").alias("_id"), F.col("row").alias("_row"))
        .agg(F.collect_set("line").alias("_dropped"))
    )
    joined = keyed.join(dropped, ["_id", "_row"], "left").select(*documents.columns, "_dropped")
    names = [*documents.columns, "n_lines", "n_dropped"]
    column = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = batch.column(column), [], []
            kept = []
            for text, lines in zip(texts, batch.column(batch.num_columns - 1)):
                text = text.as_py()
                every = text.split("\n") if text is not None else []
                counts.append(len(every))
                gone.append(len(lines) if lines.is_valid else 0)
                if lines.is_valid:
                    out = set(lines.as_py())
                    text = "\n".join(line for i, line in enumerate(every) if i not in out)
                kept.append(text)
            columns = batch.columns[:-1]
            columns[column] = pa.array(kept, texts.type)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
                names,
            )

    schema = documents.select("*", F.lit(0).cast("long").alias("n_lines"),
                              F.lit(0).cast("long").alias("n_dropped")).schema
    return joined.mapInArrow(cut, schema)
