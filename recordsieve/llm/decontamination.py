"""Benchmark items inside documents, by containment search.

Each item is sketched by the smallest hashes of its word shingles. Items are
partitioned by size, and each partition takes as many minima as an item needs
for one of them to be in every document that holds enough of the item. So a
short item is found in a document of any length, and none is missed. What the
search finds is verified by counting the item's shingles in the document.
Items of fewer words than a shingle are looked up whole among the documents'
runs of as many words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsieve.llm.tables import stored

WIDTH = 5
THRESHOLD = 0.8


def _words() -> Column:
    return F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")


def shingles(texts: DataFrame, *keys: str, width: int = WIDTH) -> DataFrame:
    """The ``keys`` and the hash of each run of ``width`` words of ``text``, in
    lower case and without punctuation, as ``shingle``; repeats included. A
    text of fewer words has one shingle, one without words or a null text
    none."""
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0))))
    each = texts.select(*keys, _words().alias("words")).select(*keys, "words", F.explode(starts).alias("at"))
    return each.select(*keys, F.xxhash64(*(F.get("words", F.col("at") + i) for i in range(width))).alias("shingle"))


def document_key(*columns: str) -> Column:
    """A key by which rows with the same id and text are one document."""
    return F.xxhash64(*columns)


def contained(docs: DataFrame, items: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least
    ``threshold``: ``doc_key`` (see :func:`document_key`), ``doc_id``,
    ``item_id``, ``shared`` and ``containment``.

    Rows that repeat a document or an item count once. Null and empty texts
    contain nothing and are contained in nothing. An item shorter than a shingle
    counts as one shingle, and has to be in the document word for word."""
    items = items.select("item_id", "text", F.xxhash64("item_id", "text").alias("item")).dropDuplicates(["item"])
    short = items.select("item_id", "item", _words().alias("words")).where(F.size("words").between(1, width - 1))
    short = stored(short.select("item_id", "item", F.size("words").alias("length"), F.array_join("words", " ").alias("run")), "short-items")
    items = items.where(F.size(_words()) >= width)
    parts = stored(shingles(items, "item", width=width).distinct(), "item-shingles")
    size = Window.partitionBy("item")
    order = Window.partitionBy("item").orderBy(F.xxhash64("shingle"), "shingle")
    ranked = parts.select("item", "shingle", F.count(F.lit(1)).over(size).alias("size"), F.row_number().over(order).alias("rank"))
    # The largest size in the partition of sizes up to a power of two.
    upto = F.pow(F.lit(2), F.ceil(F.log2("size")))
    minima = stored(ranked.where(F.col("rank") <= F.floor(upto * (1 - threshold) + 1e-9) + 1).select("item", "shingle"), "item-minima")
    sizes = stored(ranked.where("rank = 1").select("item", "size").join(items.select("item", "item_id"), "item"), "item-sizes")

    docs = docs.select("doc_id", "text", document_key("doc_id", "text").alias("doc_key"))
    candidates = stored(shingles(docs, "doc_key", width=width).join(minima, "shingle").select("doc_key", "item").distinct(), "candidates")
    held = docs.join(candidates.select("doc_key").distinct(), "doc_key", "left_semi")
    found = shingles(held, "doc_key", "doc_id", width=width).join(parts, "shingle").distinct()
    found = found.groupBy("doc_key", "doc_id", "item").agg(F.count(F.lit(1)).alias("shared"))
    exact = found.join(candidates, ["doc_key", "item"], "left_semi").join(sizes, "item").withColumn("containment", F.col("shared") / F.col("size"))
    exact = exact.where(F.col("containment") >= threshold - 1e-9).select("doc_key", "doc_id", "item_id", "shared", "containment")
    lengths = [row.length for row in short.select("length").distinct().collect()]
    return exact.unionByName(_whole(docs, short, lengths)) if lengths else exact


def _whole(docs: DataFrame, short: DataFrame, lengths: list[int]) -> DataFrame:
    """Pairs of a document and a short item that it holds word for word."""
    each = docs.select("doc_key", "doc_id", _words().alias("words")).where(F.size("words") > 0)
    each = each.select("doc_key", "doc_id", "words", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("at"))
    each = each.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("length")).where(F.col("at") + F.col("length") <= F.size("words") + 1)
    runs = each.select("doc_key", "doc_id", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("run"))
    found = runs.join(short, "run").select("doc_key", "doc_id", "item_id", "item").distinct()
    return found.select("doc_key", "doc_id", "item_id", F.lit(1).cast("long").alias("shared"), F.lit(1.0).alias("containment"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = stored(contained(docs, items).select("doc_key").distinct(), "contaminated")
    return docs.join(found, document_key(docs["doc_id"], docs["text"]) == found["doc_key"], "left_anti")
