"""Language identification with a linear-chain conditional random field.

Every word is labelled in its context, so that a text which switches between
languages is scored by how much of it each language holds. A word speaks for
a language through its affixes, its letter trigrams and a lexicon of whole
words; learned transitions say how often neighbours change language. The
forward-backward pass gives each word's probabilities, and a text takes the
language with the largest share of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsieve.llm.tables import hand_over_texts
from recordsieve.llm.words import Words, mixed, words

BUCKETS = 1 << 16
UNKNOWN = "und"
#: The model is fitted on about so many texts of each language, and on a
#: stretch of so many characters from each, starting at a random place.
FIT_TEXTS = 500
FIT_CHARS = 1000
FIT_STEPS = 60
#: Words whose chains are worked on together, unless one text has more.
CHAIN_WORDS = 1_000_000


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # feature bucket x language
    moves: np.ndarray  # language of a word x language of the next, as log weights


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _features(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the letter trigrams of all words laid end to end (the edge
    of a word counts as a letter), where each word's begin, and for each word
    the buckets of its prefix, its suffix and the whole word."""
    inside = np.flatnonzero(w.codes)
    before, here, after = w.codes[inside - 1], w.codes[inside], w.codes[inside + 1]
    grams = mixed((before << np.uint64(42)) ^ (here << np.uint64(21)) ^ after)
    length = w.end - w.start
    prefix = w.parts(w.start, np.minimum(w.start + 3, w.end)) * np.uint64(3)
    suffix = w.parts(np.maximum(w.end - 3, w.start), w.end) * np.uint64(5)
    whole = np.stack([_bucket(mixed(prefix)), _bucket(mixed(suffix)), _bucket(w.hashes())], axis=1)
    return _bucket(grams), np.cumsum(length) - length, whole


def _scores(w: Words, weights: np.ndarray) -> np.ndarray:
    if not len(w.start):
        return np.zeros((0, weights.shape[1]), dtype=np.float32)
    grams, first, whole = _features(w)
    return np.add.reduceat(weights[grams], first, axis=0) + weights[whole].sum(axis=1)


def forward_backward(scores: np.ndarray, length: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected number of each move,
    for chains of the given lengths laid end to end. All chains advance
    together, longest first, so that one step is a few array operations."""
    order = np.argsort(-length, kind="stable")
    sizes = length[order]
    first = (np.cumsum(length) - length)[order]
    last = first + sizes - 1
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else np.zeros(0, int)
    local = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32) + np.float32(1e-12)
    step = np.exp(moves).astype(np.float32)
    ahead, found, expected = np.empty_like(local), np.empty_like(local), np.zeros(moves.shape)
    for t, n in enumerate(active):
        at = first[:n] + t
        now = local[at] * (now[:n] @ step) if t else local[at]
        now /= now.sum(axis=1, keepdims=True)
        ahead[at] = now
    for t, n in enumerate(active):
        at = last[:n] - t
        here = ahead[at]
        if t:
            rest = local[at + 1] * back[:n]
            back = rest @ step.T
            total = (here * back).sum(axis=1, keepdims=True)
            expected += step * ((here / total).T @ rest)
            back /= back.sum(axis=1, keepdims=True)
        else:
            back = np.ones_like(here)
        both = here * back
        found[at] = both / both.sum(axis=1, keepdims=True)
        if t + 1 < len(active) and active[t + 1] < n:
            back = back[: active[t + 1]]
    return found, expected


def fit(samples: list[tuple[str, str]], seed: int = 1) -> LanguageModel:
    """Fit on (text, language) pairs. Chains are made of runs of words from
    up to three texts, so that changes of language occur in them."""
    rng = np.random.default_rng(seed)
    labels = sorted({lang for _, lang in samples})
    if not labels:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)))
    runs, langs = [], []
    for at in rng.permutation(len(samples) * 4) % len(samples):
        text, lang = samples[at]
        parts = text.split()
        begin = int(rng.integers(0, max(1, len(parts) - 8)))
        runs.append(" ".join(parts[begin : begin + int(rng.integers(4, 25))]))
        langs.append(labels.index(lang))
    found = list(words(runs, digits=False))
    owner = np.concatenate([w.text for w in found]) if found else np.zeros(0, int)
    k, n = len(labels), len(owner)
    weights, moves = np.zeros((BUCKETS, k), np.float32), np.zeros((k, k))
    if not n:
        return LanguageModel(labels, weights, moves)
    parts = [_features(w) for w in found]
    truth = np.eye(k, dtype=np.float32)[np.array(langs)[owner]]
    chain = owner // 3
    length = np.diff(np.flatnonzero(np.concatenate([[True], chain[1:] != chain[:-1], [True]])))
    inner = chain[1:] == chain[:-1]
    seen = truth[:-1][inner].T @ truth[1:][inner]
    features = np.concatenate([np.concatenate([grams, whole.ravel()]) for grams, _, whole in parts])
    of, begin = [], 0
    for w, (_, _, whole) in zip(found, parts):
        of += [begin + np.repeat(np.arange(len(whole)), w.end - w.start), begin + np.repeat(np.arange(len(whole)), 3)]
        begin += len(whole)
    of = np.concatenate(of)
    squares, move_squares = np.full((BUCKETS, k), 1e-6), np.full((k, k), 1e-6)
    for _ in range(FIT_STEPS):
        scores = np.stack([np.bincount(of, weights[features, j], n) for j in range(k)], axis=1)
        guess, expected = forward_backward(scores, length, moves)
        wrong = (truth - guess) / n
        slope = np.stack([np.bincount(features, wrong[of, j], BUCKETS) for j in range(k)], axis=1) - 1e-6 * weights
        squares += slope**2
        weights += (0.1 * slope / np.sqrt(squares)).astype(np.float32)
        slope = (seen - expected) / n
        move_squares += slope**2
        moves += 0.1 * slope / np.sqrt(move_squares)
    return LanguageModel(labels, weights, moves)


def predict(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The language of each text and the share of its words in it."""
    shares = np.zeros((len(texts), max(1, len(model.labels))))
    counts = np.zeros(len(texts), dtype=np.int64)

    def finish(scores: list[np.ndarray], owners: list[np.ndarray]) -> None:
        owner = np.concatenate(owners)
        size = np.bincount(owner, minlength=len(texts))
        has = np.flatnonzero(size)
        found, _ = forward_backward(np.concatenate(scores), size[has], model.moves)
        shares[has] += np.add.reduceat(found, np.cumsum(size[has]) - size[has], axis=0, dtype=np.float64)
        counts[has] += size[has]

    scores, owners, held = [], [], 0
    for w in words(texts, digits=False) if model.labels else ():
        if not len(w.start):
            continue
        if held >= CHAIN_WORDS and w.text[0] != owners[-1][-1]:
            finish(scores, owners)
            scores, owners, held = [], [], 0
        scores.append(_scores(w, model.weights))
        owners.append(w.text)
        held += len(w.start)
    if scores:
        finish(scores, owners)
    best = shares.argmax(axis=1)
    names = np.array([*model.labels, UNKNOWN], dtype=object)
    return names[np.where(counts > 0, best, -1)], np.where(counts > 0, shares.max(axis=1) / np.maximum(counts, 1), 0.0).clip(0, 1)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a quarter of them, by id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def fit_on(docs: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of the labelled documents that are not held
    out. Only the sample's stretches of text reach the driver."""
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    key = F.xxhash64("doc_id")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit([])
    # A random share of each language's documents, by id.
    parts = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, FIT_TEXTS / n))))
    chosen = F.pmod(key, F.lit(1_000_003)) < F.element_at(parts, F.col("lang")) * 1_000_003
    begin = F.pmod(key, F.greatest(F.char_length("text") - FIT_CHARS, F.lit(1))).cast("int") + 1
    sample = known.where(chosen).select(F.substring(F.col("text"), begin, F.lit(FIT_CHARS)).alias("text"), "lang")
    rows = sample.limit(2 * FIT_TEXTS * len(counts)).collect()
    return fit(sorted((r.text, r.lang) for r in rows))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` (``und`` for a text that is null or has no letter)
    and ``score``, the share of words in that language, from 0 to 1. Existing
    columns of these names are replaced, all others are kept."""
    hand_over_texts(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        lang, score = predict(texts.tolist(), shared.value)
        return pd.DataFrame({"lang": lang, "score": score})

    kept = docs.drop("lang_pred", "score")
    names = [F.col(f"`{c}`") for c in kept.columns]
    found = kept.select(*names, label(F.col(text)).alias("_language"))
    return found.select(*names, F.col("_language.lang").alias("lang_pred"), F.col("_language.score").alias("score"))
