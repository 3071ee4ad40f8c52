"""Byte-pair encoding and decoding of whole texts with a published vocabulary file.

The encoder does not replay merges. It walks over a piece of text taking the longest vocabulary
entry that an Aho-Corasick automaton finds, keeps it only if it may stand next to the entry
before it (merging would not have joined or split them), and otherwise goes back to a shorter
entry. Each place is given up at most once, so the time is linear in the text. Decoding looks up
each id's bytes through a table of offsets into one string of bytes.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import ship_package

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The pieces that the vocabulary's tokenizer merges within, as its documentation gives them.
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+"
    rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
_BEFORE_WORD = regex.compile(r" (?=\S)")
_ODD_SPACE = regex.compile(r" (?:\s|$)")

# Entries kept in each of a worker's two caches before it starts anew.
CACHE_ENTRIES = 400_000


def printable_bytes() -> dict[str, int]:
    """The vocabulary file writes each byte as one printable character: itself if it is a
    printable Latin-1 character, else the next unused one from code point 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder for one byte-level vocabulary file of the ``tokenizers`` format."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte = printable_bytes()
        as_bytes = lambda entry: bytes(map(to_byte.__getitem__, entry))
        vocabulary = {as_bytes(k): v for k, v in spec["model"]["vocab"].items()
                      if all(c in to_byte for c in k)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, number in self.special.items():
            vocabulary.pop(content.encode(), None)
        self.bytes_of = {v: k for k, v in vocabulary.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for order, merge in enumerate(spec["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = order
            self.parts.setdefault(vocabulary[left + right], (order, *pair))
        self.longest = ahocorasick.Automaton()
        for entry, number in vocabulary.items():
            self.longest.add_word(entry.decode("latin-1"), (len(entry), number))
        self.longest.make_automaton()
        self.shorter = {
            number: next((vocabulary[entry[:n]] for n in range(len(entry) - 1, 0, -1)
                          if entry[:n] in vocabulary), -1)
            for entry, number in vocabulary.items()
        }
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, str] = {}
        self.chunks: dict[str, str] = {}
        table = self.bytes_of | {v: k.encode() for k, v in self.special.items()}
        size = max(table) + 1
        self.length = np.array([len(table.get(i, b"")) for i in range(size)], np.int64)
        self.offset = np.cumsum(self.length) - self.length
        self.blob = np.frombuffer(b"".join(table.get(i, b"") for i in range(size)), np.uint8)

    def may_meet(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two entries gives back exactly these two.

        Undo the merges on both sides of the seam, latest first: the pair that then faces the
        seam existed during merging until the later of its two sides was built. If that pair
        could itself merge before then, the seam would have been closed.
        """
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        a, b, until, fits = left, right, len(self.rank), True
        while True:
            if self.rank.get((a, b), until) < until:
                fits = False
                break
            built_a = self.parts[a][0] if a in self.parts else -1
            built_b = self.parts[b][0] if b in self.parts else -1
            if built_a < 0 and built_b < 0:
                break
            if built_a > built_b:
                a, until = self.parts[a][2], built_a
            else:
                # Of two merges with equal rank the left one happens first, so a pair of the
                # same rank as the one that built the right side still closes the seam.
                b, until = self.parts[b][1], built_b + 1
        if len(self.compatible) >= CACHE_ENTRIES:
            self.compatible.clear()
        self.compatible[left, right] = fits
        return fits

    def encode_piece(self, piece: bytes) -> list[int]:
        size = len(piece)
        best = [-1] * size
        for end, (length, number) in self.longest.iter(piece.decode("latin-1")):
            start = end - length + 1
            if best[start] < 0 or length > len(self.bytes_of[best[start]]):
                best[start] = number
        found: list[int] = []
        open_at = [True] * (size + 1)
        at, entry = 0, best[0] if size else -1
        while at < size:
            end = at + len(self.bytes_of[entry])
            if open_at[end] and (not found or self.may_meet(found[-1], entry)):
                found.append(entry)
                at = end
                entry = best[at] if at < size else -1
            elif self.shorter[entry] >= 0:
                entry = self.shorter[entry]
            else:
                open_at[at] = False
                entry = found.pop()
                at -= len(self.bytes_of[entry])
        return found

    def _piece_ids(self, piece: str) -> str:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= CACHE_ENTRIES:
                self.pieces.clear()
            ids = ",".join(map(str, self.encode_piece(piece.encode())))
            if len(piece) < 64:
                self.pieces[piece] = ids
        return ids

    def _chunk_ids(self, chunk: str) -> str:
        ids = self.chunks.get(chunk)
        if ids is None:
            if len(self.chunks) >= CACHE_ENTRIES:
                self.chunks.clear()
            ids = ",".join(map(self._piece_ids, _PIECES.findall(" " + chunk)))
            if len(chunk) < 64:
                self.chunks[chunk] = ids
        return ids

    def _plain_ids(self, text: str) -> list[str]:
        """Ids of text without special entries, joined by commas within each chunk.

        Pieces never reach over a space that a visible character follows, so the text is cut
        there and each chunk, with its space, is looked up or encoded alone.
        """
        chunks = _BEFORE_WORD.split(text) if _ODD_SPACE.search(text) else text.split(" ")
        head = [",".join(map(self._piece_ids, _PIECES.findall(chunks[0])))] if chunks[0] else []
        known = self.chunks.get
        return head + [known(chunk) or self._chunk_ids(chunk) for chunk in chunks[1:]]

    def encode_text(self, text: str) -> str:
        """The ids of a text in decimal, joined by commas; empty for the empty text."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return ",".join(self._plain_ids(text))
        out: list[str] = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                out.append(str(self.special[part]))
            elif part:
                out += self._plain_ids(part)
        return ",".join(out)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids in a row, gathered through the offset table."""
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return b""
        shift = np.repeat(self.offset[ids] - (ends - lengths), lengths)
        shift += np.arange(len(shift))
        return self.blob[shift].tobytes()


_loaded: dict[str, BytePairs] = {}


def vocabulary(path: str) -> BytePairs:
    """The vocabulary at ``path``, loaded once per worker."""
    if path not in _loaded:
        _loaded[path] = BytePairs(path)
    return _loaded[path]


def encode_documents(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every text (null: empty) and decode the ids again.

    Returns doc_id, ids (array of int) and decoded (string). Rows repeated in the input are
    repeated in the result; other columns are ignored.
    """
    ship_package(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(vocabulary_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [np.fromstring(pairs.encode_text(text or ""), np.int32, sep=",")
                       for text in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                    pa.array([pairs.decode(x).decode("utf-8", "replace") for x in ids]),
                ], ["doc_id", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string"
    )


def encoding_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """For comparing encoders: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the decoded text), without moving the ids out of the task."""
    ship_package(documents.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(vocabulary_path)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column(1):
                joined = pairs.encode_text(text.as_py() or "")
                ids = np.fromstring(joined, np.int32, sep=",")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(joined.encode()).hexdigest())
                text = pairs.decode(ids).decode("utf-8", "replace")
                decoded.append(hashlib.sha256(text.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
