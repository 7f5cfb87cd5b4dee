"""Ready-made queries over a folder of text tables.

Each takes ``(spark, source_dir)``, reads ``<source_dir>/<table>.parquet``
whole and returns one row for each of its rows, unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsieve.llm import credentials, decontamination, filter_audit, language, licences, main_text, search, simhash, tokens, toxicity, vectors, warc
from recordsieve.llm import shards as sharding
from recordsieve.sources.workspace import new_run_dir

RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in documents, one row for each, with the share of the
    notice that is there and the characters that hold it."""
    return licences.find(_table(spark, source_dir, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of each web page and its length in characters."""
    found = main_text.extract(_table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language and the share of its words in it. The model is
    fitted on documents that are not held out."""
    docs = _table(spark, source_dir, "documents")
    found = language.identify(docs.select("doc_id", "text"), language.fit_on(docs))
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, source_dir: str, rank_file: str | None = None) -> DataFrame:
    """The number of tokens in each document, with digests of their ids and of
    the bytes they decode to. The rank file is by default the one in the folder
    that TOKENIZER_DIR names."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = tokens.encode(_table(spark, source_dir, "documents").select("doc_id", "text"), rank_file).drop("text")
    return tokens.decode(encoded, rank_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic. The model is fitted on labelled
    documents that are not held out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = toxicity.score(docs, toxicity.fit_on(docs, _table(spark, source_dir, "labels")))
    return found.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of credentials in each document, and how many of them look live.
    A source counts as an owner and its texts in one language as a repository."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "source", F.concat_ws("/", "source", "lang").alias("repository"))
    spans = F.coalesce("spans", F.array())
    found = credentials.scan(docs, "repository", "source").select("doc_id", spans.alias("spans"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in credentials.BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(*credentials.BASE))
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long")
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), live.alias("n_live"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared work folder and read them
    back: size and digest of each payload, and the page that a copy revisits."""
    path = new_run_dir(spark, "warc")
    warc.write(warc.with_revisits(_table(spark, source_dir, "pages")), path)
    page = lambda uri: F.expr(f"try_cast(substring_index({uri}, ':', -1) as bigint)")
    # What was read back is measured again; a revisit has only its headers.
    has = F.col("payload").isNotNull()
    return warc.read(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(has, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(has, warc.base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row for each pair, with the
    share of the item's shingles that are in the document."""
    docs, items = (_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contained(docs, items).drop("doc_key")


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links of each embedding to near copies with its label, and its group."""
    return vectors.near_duplicates(_table(spark, source_dir, "embeddings"))


def shuffled_shards(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """Where a uniform shuffle puts each document: its shard, all of which have
    equally many documents, and its slot there."""
    text = F.col("text")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    docs = _table(spark, source_dir, "documents").select("doc_id", size.alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"))
    placed = sharding.shuffle(docs, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each quality filter removes from each language at each place of each
    order of the filters, and how many good and toxic documents that hits."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", F.col("lang").alias("part"))
    marks = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels = _table(spark, source_dir, "labels").groupBy("doc_id").agg(*(F.max(mark).alias(name) for name, mark in marks.items()))
    words = filter_audit.survival_words(docs, "part").join(labels, "doc_id", "left")
    survivors = filter_audit.subset_survivors(words, "part", list(marks))
    return filter_audit.order_report(survivors, "part", {"good": "good_lost", "toxic": "toxic_lost"})


def benchmark_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.rank(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
