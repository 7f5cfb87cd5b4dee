"""How quality filters interact, for every order in which they can run.

Five filters have 32 subsets, so what becomes of a document under each of them
fits into one 32-bit word: bit S is set if the document survives all filters
of S. How many documents have each bit set is all there is to count. Whatever
a filter removes at some place in some order is the difference between the
survivors of two subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsieve.llm.tables import stored

#: The filters by letter, in the order of their bits.
FILTERS = {
    "A": "too few words",
    "B": "too many repeated words",
    "C": "too many capitals",
    "D": "holds markup or code signs",
    "E": "repeats the text of a document with a smaller id",
}
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
_SUBSETS = 1 << len(FILTERS)
_WORDS = [sum(1 << subset for subset in range(_SUBSETS) if not subset & failed) for failed in range(_SUBSETS)]


def _bits(*failures: Column) -> Column:
    """A number with one bit for each filter that fails a document."""
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures)), F.lit(0))


def survival_words(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns to ``keep`` and ``word``, the filter subsets that
    each document survives.

    A null text counts as empty, and an empty one fails the first filter only.
    Of equal texts that with the smallest ``doc_id`` is no repeat, and neither
    are further rows with that id or rows without one."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.char_length("text") - F.char_length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    words = docs.select("doc_id", *keep, text.alias("text")).withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    alone = _bits(
        F.size("words") < LEAST_WORDS,
        100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT_PERCENT * F.size("words"),
        100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.char_length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    )
    judged = stored(words.select("doc_id", *keep, alone.alias("_alone"), F.unhex(F.sha2("text", 256)).alias("_digest")), "judged-documents")
    # Each text's first document is looked up by its id, so that a text with very many copies is no hot key.
    first = judged.groupBy("_digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    repeats = F.col("_first").isNull() & F.col("doc_id").isNotNull()
    failed = F.col("_alone") + F.when(repeats, 1 << 4).otherwise(0)
    word = F.get(F.array(*(F.lit(word).cast("long") for word in _WORDS)), failed)
    return judged.join(first, ["doc_id", "_digest"], "left").select("doc_id", *keep, word.alias("word"))


def positional_popcounts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words of equal weight into one of that weight
    and one of twice the weight, for all 32 positions at once, until at most
    two words of each weight are left to be counted bit by bit."""
    counts, weight = np.zeros(32, dtype=np.int64), 1
    words = words.astype(np.uint32)
    while len(words):
        carries = [words[:0]]
        while (third := len(words) // 3):
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(words: DataFrame, part: str, marks: list[str]) -> DataFrame:
    """For each ``part``, how many documents survive each subset of filters, as
    the array ``survivors``, and as one more array for each boolean column of
    ``marks`` how many of those that have the mark."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            groups = frame.groupby([part, *marks], sort=False)["word"]
            yield pd.DataFrame([(*key, positional_popcounts(group.to_numpy())) for key, group in groups], columns=[part, *marks, "found"])

    schema = ", ".join([f"`{part}` string", *(f"`{mark}` boolean" for mark in marks), "found array<bigint>"])
    found = words.select(F.coalesce(F.col(part), F.lit("")).alias(part), *(F.coalesce(F.col(m), F.lit(False)).alias(m) for m in marks), "word")
    total = lambda of: F.array(*(F.sum(F.when(of, F.get("found", F.lit(i))).otherwise(0)) for i in range(_SUBSETS)))
    sums = [total(F.lit(True)).alias("survivors"), *(total(F.col(mark)).alias(mark) for mark in marks)]
    return found.mapInPandas(count, schema).groupBy(part).agg(*sums)


def order_report(survivors: DataFrame, part: str, marks: dict[str, str]) -> DataFrame:
    """One row for each ``part``, ``filter_order`` and ``step``: documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (its filter fails
    them, but they were gone already), ``unique_fails`` (no other filter fails
    them) and ``shapley`` (removed by the filter in all orders together).
    ``marks`` names a further column for each mark: those removed that have it."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        for step, bit in enumerate(order):
            before = sum(1 << earlier for earlier in order[:step])
            steps.append(("".join(list(FILTERS)[b] for b in order), step + 1, bit, before, before | 1 << bit))
    names, numbers, bit, before, after = (np.array(column) for column in zip(*steps))
    every = _SUBSETS - 1

    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                left = np.asarray(row["survivors"])
                removed = left[before] - left[after]
                yield pd.DataFrame({
                    part: row[part], "filter_order": names, "step": numbers, "kept": left[after], "removed": removed,
                    "redundant": left[0] - left[1 << bit] - removed, "unique_fails": left[every ^ 1 << bit] - left[every],
                    **{name: np.asarray(row[mark])[before] - np.asarray(row[mark])[after] for mark, name in marks.items()},
                    "shapley": np.bincount(bit, removed).astype(np.int64)[bit],
                })

    counts = ["kept", "removed", "redundant", "unique_fails", *marks.values(), "shapley"]
    return survivors.mapInPandas(report, f"`{part}` string, filter_order string, step int, " + ", ".join(f"`{name}` bigint" for name in counts))
