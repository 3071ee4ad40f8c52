"""Toxic documents by compression distance: which of two zstandard dictionaries fits better.

One dictionary is trained on ordinary text. The other starts from the same bytes and adds the
stretches of words that are much more frequent in toxic texts than in ordinary ones. Every text is
cut into short windows, and each window is compressed with both. Where the second length is smaller,
the window holds toxic wording; a curve fitted on labelled texts turns the largest gains of a text
into a probability, so that one stray use counts less than several.

Only fitting uses a sample of the labelled rows, bounded by ``SAMPLE_TEXTS`` texts of each label
and ``SAMPLE_BYTES`` in all; texts above ``LONGEST_SAMPLED`` bytes are not learned from. Scoring reads every window of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import ship_package, stored

SAMPLE_TEXTS = 4000
SAMPLE_BYTES = 64 << 20
LONGEST_SAMPLED = 1 << 18
# Windows start at the first white space after each multiple of this many bytes.
WINDOW_BYTES = 64
# Length of the shortest stretch that counts as wording; the compressor ignores shorter matches.
STRETCH = 6
LONGEST_STRETCH = 9
# Toxic wording is so many times as frequent in toxic texts as in ordinary ones, and the likelihood
# ratio statistic of the two frequencies is so large, which chance reaches once in 100,000 times.
LEAST_RATIO = 3
LEAST_EVIDENCE = 20
ORDINARY_BYTES = 15_000
TOXIC_BYTES = 4_000
# A document's value is the sum of its largest gains.
LARGEST_GAINS = 3
REJECT_FROM = 0.3

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries of equal size, and the probability at each value of a text's gain."""

    ordinary: bytes
    toxic: bytes
    values: tuple[float, ...] = (0.0,)
    chances: tuple[float, ...] = (0.0,)


def _word_uses(texts: list[str]) -> dict[str, int]:
    """How often each word is used. After the same word it counts once, so copies of one text do
    not make its words look frequent."""
    ids: dict[str, int] = {}
    pairs = [np.zeros(0, np.uint64)]
    for text in texts:
        own = [ids.setdefault(word, len(ids) + 1) for word in _WORD.findall(text)]
        words = np.array([0, *own], np.uint64)
        pairs.append(np.unique(words[:-1] << np.uint64(32) | words[1:]))
    used = np.unique(np.concatenate(pairs)) & np.uint64(0xFFFFFFFF)
    return dict(zip(ids, np.bincount(used.astype(np.int64), minlength=len(ids) + 1)[1:].tolist()))


def _stretches(word: str, known: dict[str, int]) -> set[str]:
    """The known stretches of a word. Each has its own beginnings among the known ones."""
    framed, found = f" {word} ", set()
    for start in range(len(framed) - STRETCH + 1):
        for end in range(start + STRETCH, min(start + LONGEST_STRETCH, len(framed)) + 1):
            if framed[start:end] not in known:
                break
            found.add(framed[start:end])
    return found


def _frequent_stretches(uses: dict[str, int], least: float) -> dict[str, int]:
    """Stretches of words with at least ``least`` uses, numbered, longest first."""
    frequent: dict[str, int] = {}
    for size in range(STRETCH, LONGEST_STRETCH + 1):
        counts: dict[str, int] = {}
        for word, n in uses.items():
            framed = f" {word} "
            for part in {framed[i : i + size] for i in range(len(framed) - size + 1)}:
                if size == STRETCH or part[:-1] in frequent:
                    counts[part] = counts.get(part, 0) + n
        frequent |= {part: n for part, n in counts.items() if n >= least}
    return {part: i for i, part in enumerate(sorted(frequent, key=lambda s: (-len(s), s)))}


def toxic_wording(toxic: list[str], ordinary: list[str]) -> bytes:
    """Stretches of words that are much more frequent in toxic texts than in ordinary ones, best
    last.

    The stretch with the strongest evidence (a likelihood ratio test of its two frequencies) comes
    first; the words that have it are then left out, so that the next one explains other words.
    """
    in_toxic, in_ordinary = _word_uses(toxic), _word_uses(ordinary)
    totals = np.array([sum(in_toxic.values()) + 1, sum(in_ordinary.values()) + 1], np.float64)
    share = totals / totals.sum()
    # With fewer uses, not even a stretch that ordinary texts never have is evidence enough.
    known = _frequent_stretches(in_toxic, LEAST_EVIDENCE / (-2 * np.log(share[0])))
    stretches = list(known)
    parts, uses = [], []
    for word in sorted(in_toxic.keys() | in_ordinary.keys()):
        if own := _stretches(word, known):
            parts.append(np.array([known[s] for s in own]))
            uses.append((in_toxic.get(word, 0), in_ordinary.get(word, 0)))
    words_with: list[list[int]] = [[] for _ in stretches]
    counts = np.zeros((len(stretches), 2))
    for word, own in enumerate(parts):
        counts[own] += uses[word]
        for k in own:
            words_with[k].append(word)
    left, chosen, size = set(range(len(parts))), [], 0
    while stretches:
        expected = counts.sum(axis=1, keepdims=True) * share
        terms = counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))
        rates = counts / totals
        evidence = np.where(rates[:, 0] > LEAST_RATIO * rates[:, 1], 2 * terms.sum(axis=1), 0)
        best = int(evidence.argmax())
        entry = stretches[best].encode()
        size += len(entry) + 1
        if evidence[best] < LEAST_EVIDENCE or size > TOXIC_BYTES:
            break
        chosen.append(entry)
        for word in left.intersection(words_with[best]):
            counts[parts[word]] -= uses[word]
            left.remove(word)
    # The compressor does not look up matches in the last few bytes of a dictionary.
    return b"\0".join([b"", *reversed(chosen)]) + bytes(16)


def fit_dictionaries(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    samples = [text.encode() for text in ordinary]
    try:
        base = zstandard.train_dictionary(ORDINARY_BYTES, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it fits
        base = b" ".join(samples)
    base = base[-ORDINARY_BYTES:].rjust(8, b"\0")
    wording = toxic_wording(toxic, ordinary)
    return ToxicityModel(base + bytes(len(wording)), base + wording)


class WindowGains:
    """Bytes that the toxic dictionary saves in each window of a text."""

    def __init__(self, model: ToxicityModel) -> None:
        self.compressors = [self._compressor(d) for d in (model.ordinary, model.toxic)]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(
            6, source_size=2 * WINDOW_BYTES, dict_size=len(content), window_log=17, hash_log=17,
            chain_log=17, search_log=6, min_match=STRETCH, write_content_size=False,
            write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)

    def largest(self, text: str) -> int:
        """The sum of the largest gains over all windows."""
        data = text.lower().encode()
        if not data:
            return 0
        letters = np.frombuffer(data, np.uint8)
        spaces = np.flatnonzero((letters == 32) | ((letters >= 9) & (letters <= 13)))
        next_space = np.searchsorted(spaces, np.arange(0, len(data), WINDOW_BYTES))
        starts = np.unique(np.append(spaces[next_space[next_space < len(spaces)]], 0))
        # Too short to compress alone, the end of a text belongs to the window before.
        starts = starts[(starts == 0) | (len(data) - starts >= WINDOW_BYTES // 2)]
        segments = np.stack([starts, np.diff(starts, append=len(data))], axis=1)
        windows = zstandard.BufferWithSegments(data, segments.astype("<u8").tobytes())
        plain, toxic = (
            np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1)), np.int64)
            for c in self.compressors
        )
        return int(np.sort(np.maximum(plain - toxic, 0))[-LARGEST_GAINS:].sum())


def calibrate(gains: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[tuple, tuple]:
    """A rising curve from gain to probability: neighbouring values are pooled until none falls.

    All values of a pool have its probability; between two pools the curve is a straight line.
    """
    pools: list[list[float]] = []
    for value in np.unique(gains):
        at = gains == value
        hits, all_of = float((weights * toxic)[at].sum()), float(weights[at].sum())
        pools.append([float(value), float(value), hits, all_of])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, end, hits, all_of = pools.pop()
            pools[-1] = [pools[-1][0], end, pools[-1][2] + hits, pools[-1][3] + all_of]
    curve = {value: hits / n for start, end, hits, n in pools for value in (start, end)}
    return tuple(curve), tuple(curve.values())


def fit(texts: list[str], toxic: list[int], toxic_share: float) -> ToxicityModel:
    """Fit both dictionaries and the curve. ``toxic_share`` is the share among all labelled rows,
    as the sample may hold another."""
    texts = [text.lower() for text in texts]
    marks = np.array(toxic, bool)
    if marks.all() or not marks.any():
        return ToxicityModel(bytes(8), bytes(8), (0.0,), (float(marks.any()),))
    pick = lambda keep: (
        [t for t, m, k in zip(texts, marks, keep) if m and k],
        [t for t, m, k in zip(texts, marks, keep) if not m and k],
    )
    # The curve comes from texts that the dictionaries have not seen: each half judges the other.
    half = np.zeros(len(texts), bool)
    for mark in (True, False):
        half[np.flatnonzero(marks == mark)[::2]] = True
    gains = np.zeros(len(texts), np.int64)
    for seen in (half, ~half):
        judge = WindowGains(fit_dictionaries(*pick(seen)))
        for i in np.flatnonzero(~seen):
            gains[i] = judge.largest(texts[i])
    weights = np.where(marks, toxic_share / marks.mean(), (1 - toxic_share) / (1 - marks.mean()))
    values, chances = calibrate(gains, marks, weights)
    model = fit_dictionaries(*pick(np.ones(len(texts), bool)))
    return ToxicityModel(model.ordinary, model.toxic, values, chances)


def labelled_sample(documents: DataFrame, labels: DataFrame) -> tuple[list[str], list[int], float]:
    """Whole texts of up to ``SAMPLE_TEXTS`` documents of each label, chosen by a hash of their id,
    their labels, and the share of toxic ones among all labels."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    known = stored(known, "toxicity-labels")
    share = known.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    order = F.xxhash64("doc_id", F.lit(11))
    chosen = known.filter("toxic = 1").orderBy(order, "doc_id").limit(SAMPLE_TEXTS).unionByName(
        known.filter("toxic = 0").orderBy(order, "doc_id").limit(SAMPLE_TEXTS)
    )
    sample = stored(
        documents.select("doc_id", "text").filter("text IS NOT NULL")
        .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "toxicity-sample"
    )
    sizes = sample.select("doc_id", F.octet_length("text").alias("size"), order.alias("order"))
    so_far = F.sum("size").over(Window.orderBy("order", "doc_id"))
    within = sizes.filter(F.col("size") <= LONGEST_SAMPLED).withColumn("bytes", so_far)
    rows = (
        sample.join(within.filter(F.col("bytes") <= SAMPLE_BYTES), "doc_id")
        .orderBy("order", "doc_id").select("text", "toxic").collect()
    )
    return [r.text for r in rows], [r.toxic for r in rows], share


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic; other values than 0 and 1 are ignored) of the texts in
    ``documents``. Without labels of both kinds every score is the same, 0 or 1."""
    texts, toxic, share = labelled_sample(documents, labels)
    if not texts:
        return ToxicityModel(bytes(8), bytes(8))
    return fit(texts, toxic, share)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row; a null text counts as empty.

    All other columns stay as they are; a column of that name is replaced.
    """
    ship_package(documents.sparkSession)
    documents = documents.drop("toxicity")
    column = documents.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = WindowGains(model)
        for batch in batches:
            values = [gains.largest(text.as_py() or "") for text in batch.column(column)]
            chances = np.interp(np.array(values, np.float64), model.values, model.chances)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chances, pa.float64())],
                [*batch.schema.names, "toxicity"],
            )

    schema = documents.select("*", F.lit(0.0).alias("toxicity")).schema
    return documents.mapInArrow(score, schema)
