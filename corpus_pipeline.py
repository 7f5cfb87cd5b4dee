"""Prepares a corpus of documents for training, from raw texts to tokens.

Every stage takes the documents that the one before kept, and its result is
written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsieve.llm import credentials, decontamination, language, simhash, tokens
from recordsieve.llm.queries import RANK_FILE
from recordsieve.llm.tables import stored

#: A document goes if no language holds this share of its words.
LANGUAGE_SHARE = 0.35


def _packed(docs: DataFrame, *added: Column) -> DataFrame:
    """The texts with all other columns in one, so that whatever a stage adds
    can't clash with them."""
    return docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("_document"), *added)


def _unpacked(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    given = {c: F.col("text") if c == "text" else F.col("_document")[c] for c in columns}
    return docs.select(*((changed.get(c, column)).alias(c) for c, column in given.items()))


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without words or in no language that is known here."""
    found = language.identify(_packed(docs), language.fit_on(docs))
    return _unpacked(found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LANGUAGE_SHARE)), docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: those whose fingerprints
    of three-word shingles are linked by two different bits or fewer."""
    return simhash.deduplicate(docs, width=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace live-looking credentials in the texts, and keep every document."""
    owned = _packed(docs, F.concat_ws("/", "source", "lang").alias("_repository"), F.col("source").alias("_owner"))
    return _unpacked(credentials.redact(owned, "_repository", "_owner"), docs.columns, n_chars=F.char_length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the token ids of each text and their number, in place of any columns
    called ``token_ids`` and ``n_tokens``."""
    encoded = tokens.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("tokenization", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
