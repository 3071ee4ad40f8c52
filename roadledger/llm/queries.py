"""The corpus jobs applied to whole tables: each takes (spark, tables_dir).

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names; it
must be the same path on all machines.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.ball_trees import best_documents
from roadledger.llm.bit_slices import nearest_vectors, quantised
from roadledger.llm.byte_pairs import encoding_digests
from roadledger.llm.common import stored
from roadledger.llm.exact_copies import exact_copies
from roadledger.llm.language_centroids import fit_languages, with_language
from roadledger.llm.line_templates import without_boilerplate
from roadledger.llm.near_copies import near_copy_groups
from roadledger.llm.packing import pack, packed_digests
from roadledger.llm.private_data import KINDS, fit_private_data, private_spans
from roadledger.llm.repeated_passages import without_repeats
from roadledger.llm.toxicity import REJECT_FROM, fit_toxicity, with_toxicity
from roadledger.llm.training_order import in_training_order
from roadledger.llm.word_tokens import token_rows

ORDER_KEY = 20240229


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document are recurring boilerplate, and a digest of the others."""
    kept = without_boilerplate(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays (the one with the largest id)."""
    return exact_copies(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 13 or more words of an earlier one, and the rest."""
    kept = without_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       _sha256(F.col("kept")).alias("kept_sha256"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document: what strict patterns find, and all."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = private_spans(documents, fit_private_data(documents))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ), ",")

    def count(kind: str) -> Column:
        own = F.filter("strict_spans", lambda s: s["kind"] == kind)
        return F.size(own).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), _sha256(joined("strict_spans")).alias("base_sha256"),
                        joined("spans").alias("spans"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and the one that stays of each."""
    return near_copy_groups(_table(spark, tables_dir, "documents"))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as fixed-length token sequences in their shuffled training order."""
    documents = _table(spark, tables_dir, "documents")
    tokens = stored(token_rows(documents, _tokenizer("word_bpe_49k.json")), "tokens")
    return in_training_order(tokens, ORDER_KEY)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    documents = _table(spark, tables_dir, "documents")
    tokens = stored(token_rows(documents, _tokenizer("word_bpe_49k.json")), "tokens")
    return packed_digests(pack(tokens))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    return encoding_digests(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is a multiple of
    20."""
    vectors = quantised(_table(spark, tables_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic. A quarter of all documents, chosen by a checksum of the
    id, is held out: their labels are not used, so that they can measure the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, _table(spark, tables_dir, "labels").filter(~held_out))
    return with_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_FROM).cast("int").alias("predicted"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return best_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document. A fifth of all documents, chosen by a checksum of the id, is
    held out: their languages are not used, so that they can measure the predictions.

    A text whose nearest centroid is unusually far keeps that language, marked ``rejected``."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents.filter(~held_out))
    return with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("nearest_lang").alias("lang_pred"),
        F.col("similarity").alias("score"), F.col("lang_rejected").alias("rejected"),
    )
