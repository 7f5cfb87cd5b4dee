"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are searched by multi-index hashing: a table holds each one under
its segments, lookups go through a small Hamming ball around a segment, and
what they fetch is kept if the whole fingerprints are close.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsieve.llm.components import connected_components
from recordsieve.llm.tables import hand_over_texts, stored

BITS = 64
SEED = 42
#: Segments shared by more distinct fingerprints are searched another way.
CROWD = 50
_PART = 1 << 18


def fingerprint(text: str | None, width: int) -> int:
    """64-bit SimHash of the text's word shingles as a signed number: a bit is
    set if it is set in over half of their hashes. A text of fewer words has
    one shingle, a null text or one without words the fingerprint zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends[:-1]]
    ends = ends[min(width, len(words)) - 1 :]
    votes = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), _PART):
        hashes = np.array([digest(joined[s : e - 1], SEED) for s, e in zip(starts[at : at + _PART], ends[at : at + _PART])], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    packed = np.packbits(votes * 2 > len(ends), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, width: int, text: str = "text", to: str = "fingerprint") -> DataFrame:
    hand_over_texts(docs)
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return docs.withColumn(to, simhash(F.col(text)))


def _bits(n: int) -> Column:
    return F.array(*(F.lit((1 << bit) - (1 << 64) * (bit == 63)).cast("long") for bit in range(n)))


def _links(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints that join all those with at most two
    different bits, though not each pair of them directly.

    With two segments, two different bits leave the second one equal or change
    one bit at most in the first. So a fingerprint looks up both of its
    segments, and the first with one more bit set (of two values that differ
    in a bit, one has it clear)."""
    mine = F.col("fingerprint")
    first, second = mine.bitwiseAND((1 << 32) - 1), F.shiftrightunsigned(mine, 32) + (1 << 32)
    table = stored(prints.select("fingerprint", F.explode(F.array(first, second)).alias("segment")), "segments")
    crowded = stored(table.groupBy("segment").count().where(F.col("count") > CROWD).select("segment"), "crowded")
    ball = F.array_distinct(F.concat(F.array(first, second), F.transform(_bits(32), lambda bit: first.bitwiseOR(bit))))
    lookups = prints.select(mine.alias("other"), F.explode(ball).alias("segment"))
    near = F.bit_count(F.col("other").bitwiseXOR(mine)).between(1, 2)
    found = lookups.join(crowded, "segment", "left_anti").join(table, "segment").where(near).select("fingerprint", "other")
    # Near copies by the thousand share segments. Any two of them with two
    # different bits meet in the value between them, which has 65 neighbours at
    # most, and all that meet there are near each other.
    dense = lookups.join(crowded, "segment", "left_semi").select(F.col("other").alias("fingerprint")).distinct()
    met = dense.select(mine, F.explode(F.concat(F.array(mine), F.transform(_bits(64), lambda bit: mine.bitwiseXOR(bit)))).alias("between"))
    met = met.withColumn("other", F.min("fingerprint").over(Window.partitionBy("between")))
    return found.union(met.where(near).select("fingerprint", "other"))


def groups(prints: DataFrame) -> DataFrame:
    """For each distinct ``fingerprint``, the smallest fingerprint and the
    smallest ``doc_id`` reachable over fingerprints that differ in at most two
    bits, as ``root`` and ``component_id``."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = connected_components(_links(distinct)).withColumnRenamed("node", "fingerprint")
    named = stored(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    first = stored(named.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    return named.join(first, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document: the
    smallest ``doc_id`` of its group of near copies, itself included. Rows with
    the same text are always in one group; a null ``doc_id`` counts only where
    a group has no other."""
    prints = stored(fingerprints(docs.select("doc_id", "text"), width).select("doc_id", "fingerprint"), "prints")
    return prints.join(stored(groups(prints), "groups"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def deduplicate(docs: DataFrame, width: int = 3) -> DataFrame:
    """One document of each group of near copies, the one with the smallest
    ``doc_id``, with all its columns. Of repeated rows one stays; documents
    with a null ``doc_id`` stay only where a group has no other."""
    names = [F.col(f"`{c}`") for c in docs.columns]
    marked = stored(fingerprints(docs, width, to="_fingerprint").withColumn("_row", F.monotonically_increasing_id()), "marked-documents")
    rows = marked.select("_row", "doc_id", F.col("_fingerprint").alias("fingerprint"))
    kept = rows.join(stored(groups(rows), "groups"), "fingerprint").groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first"))
    # Most documents stay, so their list is never small beside the texts.
    return marked.join(stored(kept.select("first._row"), "kept-documents").hint("merge"), "_row", "left_semi").select(*names)
