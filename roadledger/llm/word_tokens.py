"""Token ids of documents by a published word-level BPE file of the ``tokenizers`` library.

That tokenizer drops white space and never merges across it, so a text's ids are its words' ids
in a row. Words repeat, so each worker remembers the ids of words it has met; the library's own
model gives the ids of new ones.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.byte_pairs import printable_bytes
from roadledger.llm.common import ship_package, slices

END_OF_DOCUMENT = 2
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The word pieces that the tokenizer file names in its "Split" step.
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_WHITE}\p{{L}}\p{{N}}]+")
_MARKS = (".", ",")
# Letters below this one are in Unicode's normal form C and stay single when made lower case.
_FIRST_UNSTABLE = "\u0130"
# Words kept in each of a worker's two generations of remembered words.
CACHE_ENTRIES = 300_000
# Words whose ids are copied to their places at a time.
RUN_WORDS = 1 << 18
# Text cut into words at a time.
RUN_BYTES = 4 << 20


class WordTokens:
    """Ids of whole texts as little-endian unsigned bytes, 2 each if the vocabulary allows."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.model = self.library.model
        self.printable = {byte: shown for shown, byte in printable_bytes().items()}
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.dtype.itemsize == 2 else 'I'}", *ids)

    def _piece(self, piece: str) -> bytes:
        ids = self.recent.get(piece) or self.earlier.get(piece)
        if ids is None:
            plain = piece.isascii() and piece.isalpha()
            shown = piece if plain else piece.encode().decode("latin-1").translate(self.printable)
            ids = self._keep(piece, self._pack([t.id for t in self.model.tokenize(shown)]))
        return ids

    def _keep(self, word: str, ids: bytes) -> bytes:
        """Remember a word; of the words met before the latest ``CACHE_ENTRIES`` new ones, only
        those seen again meanwhile are still known."""
        if len(word) < 64:
            if len(self.recent) >= CACHE_ENTRIES:
                self.earlier, self.recent = self.recent, {}
            self.recent[word] = ids
        return ids

    def _word(self, word: str) -> bytes:
        ids = self.recent.get(word)
        if ids is not None:
            return ids
        ids = self.earlier.get(word)
        if ids is not None:
            return self._keep(word, ids)
        # Most words are letters that normalisation leaves alone, with or without a full stop or
        # comma; the rest goes through all steps of the tokenizer.
        stem, mark = (word[:-1], word[-1]) if word[-1:] in _MARKS else (word, "")
        if stem.isalpha() and max(stem) < _FIRST_UNSTABLE:
            lower = stem.lower()
            if lower == word:
                return self._piece(word)
            ids = self._piece(lower) + (self._piece(mark) if mark else b"")
        elif "Σ" in word or any(s in word for s in self.special):
            # Its lower case depends on the place, and special entries are cut out first.
            ids = self._pack(self.library.encode(word, add_special_tokens=False).ids)
        else:
            plain = unicodedata.normalize("NFC", word)
            ids = b"".join(map(self._piece, _PIECES.findall(plain.lower())))
        return self._keep(word, ids)

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids start and how many they are.

        A full stop or comma after letters is a token of its own, and case makes no difference:
        such words share the ids of their letters.
        """
        lower = pc.ascii_lower(words)
        stop, comma = pc.ends_with(lower, _MARKS[0]), pc.ends_with(lower, _MARKS[1])
        marked = pc.or_(stop, comma)
        stem = pc.if_else(marked, pc.utf8_slice_codeunits(lower, 0, -1), lower)
        letters = pc.utf8_is_alpha(stem)
        units = pc.if_else(letters, stem, words).dictionary_encode()
        entries = [self._word(mark) for mark in ("", *_MARKS)]
        first = len(entries)
        entries += map(self._word, units.dictionary.to_pylist())
        size = self.dtype.itemsize
        counts = np.fromiter(map(len, entries), np.int64, len(entries)) // size
        mark = stop.to_numpy(zero_copy_only=False) + 2 * comma.to_numpy(zero_copy_only=False)
        mark = np.where(letters.to_numpy(zero_copy_only=False), mark, 0)
        parts = np.stack([units.indices.to_numpy() + first, mark], axis=1).ravel()
        source, ends = ranges((np.cumsum(counts) - counts)[parts], counts[parts])
        lengths = counts[parts].reshape(-1, 2).sum(axis=1)
        return np.frombuffer(b"".join(entries), self.dtype)[source], ends[1::2] - lengths, lengths

    def encode(self, texts: pa.Array) -> Iterator[pa.BinaryArray]:
        """Ids of each text with its end mark, in runs of rows.

        Arrow cuts the texts into words and numbers the distinct ones, so that each is looked up
        or encoded once a batch; NumPy then copies the ids to their places.
        """
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        numbered = words.flatten().dictionary_encode()
        size = self.dtype.itemsize
        ids, starts, lengths = self._distinct(numbered.dictionary)
        numbers = numbered.indices.to_numpy()
        bounds = words.offsets.to_numpy().astype(np.int64)
        row = 0
        while row < len(texts):
            last = int(np.searchsorted(bounds, bounds[row] + RUN_WORDS, side="right")) - 1
            last = min(max(last, row + 1), len(texts))
            run = numbers[bounds[row] - bounds[0] : bounds[last] - bounds[0]]
            source, ends = ranges(starts[run], lengths[run])
            after = np.concatenate([[0], ends])[bounds[row + 1 : last + 1] - bounds[row]]
            run_ids = np.insert(ids[source], after, END_OF_DOCUMENT)
            offsets = np.concatenate([[0], after + np.arange(1, last - row + 1)]) * size
            yield pa.BinaryArray.from_buffers(
                pa.binary(), last - row,
                [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(run_ids)],
            )
            row = last


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers start..start+length-1 of each pair in a row, and where each run ends there."""
    ends = np.cumsum(lengths)
    places = np.repeat(starts - (ends - lengths), lengths)
    places += np.arange(len(places))
    return places, ends


_loaded: dict[str, WordTokens] = {}


def tokenizer(path: str) -> WordTokens:
    if path not in _loaded:
        _loaded[path] = WordTokens(path)
    return _loaded[path]


def token_rows(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Ids of every whole text (null: empty), each document ended by ``END_OF_DOCUMENT``.

    Returns row (unique, also where doc_id repeats), doc_id, source, n_tokens and ids (binary,
    little-endian, 2 bytes an id for vocabularies of up to 65,536 entries, else 4). A table
    without a source column has one null source; other columns are ignored.
    """
    ship_package(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(tokenizer_path)
        for run in (run for batch in batches for run in slices(batch, size=RUN_BYTES)):
            done = 0
            for ids in words.encode(run.column("text")):
                part = run.slice(done, len(ids))
                done += len(ids)
                counts = pc.divide(pc.binary_length(ids), words.dtype.itemsize)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), part.column("source"),
                     counts.cast(pa.int64()), ids],
                    ["row", "doc_id", "source", "n_tokens", "ids"],
                )

    source = F.col("source").cast("string") if "source" in documents.columns else F.lit(None)
    return documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
        source.cast("string").alias("source"), "text",
    ).mapInArrow(encode, "row long, doc_id long, source string, n_tokens long, ids binary")
