"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, tables_dir): toxic documents go, recurring
boilerplate lines go, one document of each group of near-duplicates stays, personal data is
replaced by its kind, and what is left is tokenized and packed. Every stage's result is written as
Parquet and read again, so a lost executor repeats part of one stage only. All stages but the last
return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.common import stored
from roadledger.llm.line_templates import without_boilerplate
from roadledger.llm.near_copies import near_copy_groups
from roadledger.llm.packing import pack
from roadledger.llm.private_data import fit_private_data, redacted
from roadledger.llm.toxicity import REJECT_FROM, fit_toxicity, with_toxicity
from roadledger.llm.word_tokens import token_rows


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is one, follows the changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose toxicity stays below the threshold."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_toxicity(docs, model).filter(F.col("toxicity") < REJECT_FROM).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines whose template recurs in unrelated documents; all documents stay."""
    return _with_length(without_boilerplate(docs).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and those without an id."""
    copies = near_copy_groups(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return _with_length(redacted(docs, fit_private_data(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_rows(docs, tokenizer), "tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("boilerplate", drop_boilerplate),
    ("near_copies", drop_near_copies),
    ("private_data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
