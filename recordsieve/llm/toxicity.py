"""Toxicity scores from a sparse logistic regression.

A text is described by the hashed words, pairs of neighbouring words and
pairs with one word skipped that occur in it. FTRL-proximal learning gives
each of these its own learning rate and an L1 penalty, which leaves a few
hundred weights: small enough to send to every executor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsieve.llm.tables import hand_over_texts
from recordsieve.llm.words import mixed, text_ranges, word_hashes

BUCKETS = 1 << 20
#: The model is fitted on so many labelled texts at most, none of them longer
#: than FIT_CHARS, as the driver holds them.
FIT_TEXTS = 8000
FIT_CHARS = 200_000
PASSES = 4


@dataclass
class ToxicityModel:
    bias: float
    buckets: np.ndarray  # sorted buckets with a weight
    weights: np.ndarray


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all word n-grams and skip-grams, and the index of each one's
    text. A bucket can occur several times in a text."""
    one, text = word_hashes(texts)
    pair = mixed(one[:-1] * np.uint64(3) ^ one[1:])[text[:-1] == text[1:]], text[:-1][text[:-1] == text[1:]]
    skip = mixed(one[:-2] * np.uint64(5) ^ one[2:])[text[:-2] == text[2:]], text[:-2][text[:-2] == text[2:]]
    hashes = np.concatenate([one, pair[0], skip[0]])
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate([text, pair[1], skip[1]])


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[str], labels: list[int], rate: float = 2.0, smooth: float = 1.0, l1: float = 6.0, l2: float = 0.0, seed: int = 1) -> ToxicityModel:
    """FTRL-proximal over the texts in random order, several times."""
    examples: list[np.ndarray] = []
    for begin in range(0, len(texts), 200):
        some = texts[begin : begin + 200]
        bucket, owner = features(some)
        distinct = np.unique(owner * BUCKETS + bucket)
        examples += np.split((distinct % BUCKETS).astype(np.int32), np.searchsorted(distinct // BUCKETS, np.arange(1, len(some))))
    # The last place is the bias, which has no penalty.
    pull, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == BUCKETS, 0.0, l1)
        over = np.maximum(np.abs(pull[at]) - penalty, 0.0)
        return -np.sign(pull[at]) * over / ((smooth + np.sqrt(squares[at])) / rate + l2)

    rng = np.random.default_rng(seed)
    for i in np.concatenate([rng.permutation(len(texts)) for _ in range(PASSES)]) if texts else ():
        at = np.append(examples[i], np.int32(BUCKETS))
        now = weights(at)
        slope = _sigmoid(now.sum()) - labels[i]
        pull[at] += slope - (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate * now
        squares[at] += slope**2
    final = weights(np.arange(BUCKETS + 1))
    used = np.flatnonzero(final[:-1])
    return ToxicityModel(float(final[-1]), used, final[used])


def predict(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic; a text with no words gets the
    one that the bias alone gives."""
    table, total = np.zeros(BUCKETS), np.full(len(texts), model.bias)
    table[model.buckets] = model.weights
    for begin, end in text_ranges(texts):
        bucket, owner = features(texts[begin:end])
        known = table[bucket] != 0
        distinct = np.unique(owner[known] * BUCKETS + bucket[known])
        total[begin:end] += np.bincount(distinct // BUCKETS, table[distinct % BUCKETS], end - begin)
    return _sigmoid(total)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a fifth of them, by id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded random sample of the labelled documents that are not
    held out."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = known.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(FIT_TEXTS)
    texts = docs.where(F.char_length("text") <= FIT_CHARS).select("doc_id", "text")
    rows = texts.join(F.broadcast(sample), "doc_id").select("text", "toxic", "doc_id").limit(2 * FIT_TEXTS).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text, r.toxic))
    return fit([r.text for r in rows], [r.toxic for r in rows])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and
    ``predicted``, 1 from a score of 0.5 on. Null and empty texts are scored
    too. Existing columns of these names are replaced."""
    hand_over_texts(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxic(texts: pd.Series) -> pd.Series:
        return pd.Series(predict(texts.tolist(), shared.value))

    kept = docs.drop("score", "predicted")
    names = [F.col(f"`{c}`") for c in kept.columns]
    scored = kept.select(*names, toxic(F.col(text)).alias("score"))
    return scored.select(*names, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
