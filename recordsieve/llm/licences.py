"""Licence notices in documents, found by fingerprints and checked by alignment.

Templates are fingerprinted by winnowing: of the hashes of each few
neighbouring runs of words, the smallest is kept. An inverted index of these
picks the places in a document that may hold a template. There, the words of
both are aligned within a band around the diagonal, which allows for changed,
added and missing words, and tells how much of the template is present and
where it begins and ends. Related licences differ in a few words only: those
have to agree, and of the templates that fit a place the closest one counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsieve.llm.licence_texts import NAMES, NOTICES, VARIANTS
from recordsieve.llm.tables import hand_over_texts
from recordsieve.llm.words import mixed, text_ranges, words

RUN = 3
WINDOW = 4
BAND = 8
COVERAGE = 0.8
#: What an alignment gains by a matched word and loses by one that the text has
#: in between. The last 20 bits of a sum count the matched words.
MATCHED = (4 << 20) + 1
ADDED = 1 << 20


@dataclass
class LicenceIndex:
    names: list[str]
    words: list[np.ndarray]  # word hashes of each template
    needed: list[np.ndarray]  # those of them that a notice must have
    barred: list[np.ndarray]  # words that only notices of its relatives have
    hashes: np.ndarray  # sorted fingerprints
    template: np.ndarray  # template and place of each fingerprint
    place: np.ndarray


def _runs(hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes[:-2] * np.uint64(7) ^ mixed(hashes[1:-1] * np.uint64(3) ^ hashes[2:])) if len(hashes) >= RUN else hashes[:0]


def _hashes(text: str) -> np.ndarray:
    return np.concatenate([w.hashes() for w in words([text])] or [np.zeros(0, np.uint64)])


def index(notices: Iterable[tuple[str, str]]) -> LicenceIndex:
    """Winnowed fingerprints of all templates of three words or more."""
    names, texts, needed, barred, found = [], [], [], [], []
    variants = _hashes(" ".join(sorted(VARIANTS)))
    for name, text in notices:
        hashes = _hashes(text)
        runs = _runs(hashes)
        if not len(runs):
            continue
        kept = {i + int(runs[i : i + WINDOW].argmin()) for i in range(max(1, len(runs) - WINDOW + 1))}
        found += [(int(runs[i]), len(names), i) for i in kept]
        names.append(name)
        texts.append(hashes)
        needed.append(_hashes(" ".join(w for w in re.findall(r"[^\W_]+", text.lower()) if w in VARIANTS or w in NAMES or w.isdigit())))
        barred.append(np.setdiff1d(variants, hashes))
    found.sort()
    columns = [np.array([f[k] for f in found], dtype=kind) for k, kind in enumerate((np.uint64, np.int64, np.int64))]
    return LicenceIndex(names, texts, needed, barred, *columns)


def align(template: np.ndarray, text: np.ndarray, begin: int) -> tuple[int, int]:
    """Align the template with the text's words from ``begin`` on, at most BAND
    words off the diagonal. Returns the number of matched words and where in
    the text the best alignment ends, the shortest if several are as good."""
    width = 2 * BAND + 1
    padded = np.zeros(len(template) + width, dtype=np.uint64)
    low, high = max(0, begin - BAND), min(len(text), begin - BAND + len(padded))
    padded[low - begin + BAND : high - begin + BAND] = text[low:high]
    best = np.zeros(width + 1, dtype=np.int64)
    passed = np.arange(width) * ADDED
    for i, word in enumerate(template):
        equal = padded[i : i + width] == word
        best[:width] = np.maximum.accumulate(np.maximum(best[1:], best[:width] + equal * MATCHED) + passed) - passed
        best[width] = best[width - 1]
    end = int(best.argmax())
    return int(best[end]) & (ADDED - 1), begin - BAND + len(template) + end


def _matches(text: np.ndarray, hits: np.ndarray, places: np.ndarray, known: LicenceIndex) -> list[tuple[int, float, int, int]]:
    """Matches in one text as (template, coverage, first word, end word), in
    text order: for each place the template that is closest to it."""
    found = []
    start = hits - known.place[places]
    there = set(text.tolist())
    for template in np.unique(known.template[places]):
        if not there.issuperset(known.needed[template].tolist()):
            continue
        own = np.unique(start[known.template[places] == template])
        # Hits near one diagonal are mostly of one notice.
        for group in np.split(own, np.flatnonzero(np.diff(own) > BAND) + 1):
            found += _copies(text, group, int(template), known)
    return _closest(found)


def _copies(text: np.ndarray, starts: np.ndarray, template: int, known: LicenceIndex) -> list[tuple[int, int, float, int, int]]:
    """All notices that begin near the ``starts``, as (score, template,
    coverage, first word, end word). The middle start is aligned first, then
    those on both sides of it with the words that are left there."""
    wanted, needed, barred = known.words[template], known.needed[template], known.barred[template]
    found, left = [], [(starts, 0, len(text))]
    while left:
        starts, low, high = left.pop()
        if not len(starts) or high - low < COVERAGE * len(wanted):
            continue
        middle = len(starts) // 2
        begin = int(starts[middle])
        near = text[max(low, begin - BAND) : max(low, min(high, begin + len(wanted) + BAND))]
        count = 0
        if np.isin(needed, near).all():
            count, end = align(wanted, text[low:high], begin - low)
        if count < COVERAGE * len(wanted):
            left += [(starts[:middle], low, high), (starts[middle + 1 :], low, high)]
            continue
        _, back = align(wanted[::-1], text[low : low + end][::-1], end - min(end, begin - low + len(wanted)))
        first, end = low + max(0, end - back), low + end
        if np.isin(needed, text[first:end]).all() and not np.isin(text[first:end], barred).any():
            # Words that agree, less those missing and those added.
            found.append((3 * count - len(wanted) - (end - first), template, count / len(wanted), first, end))
        left += [(starts[starts < first], low, first), (starts[starts > end - BAND], end, high)]
    return found


def _closest(found: list[tuple[int, int, float, int, int]]) -> list[tuple[int, float, int, int]]:
    """Of matches that share more than half of the shorter one's words, the one
    with the highest score."""
    out: list[tuple[int, float, int, int]] = []
    together: list[tuple[int, int, float, int, int]] = []
    reach = 0
    for match in [*sorted(found, key=lambda m: m[3]), None]:
        if match is None or match[3] >= reach:
            kept: list[tuple[int, float, int, int]] = []
            for _, template, coverage, first, end in sorted(together, key=lambda m: (-m[0], m[1], m[3])):
                if all(2 * (min(end, e) - max(first, f)) <= min(end - first, e - f) for _, _, f, e in kept):
                    kept.append((template, coverage, first, end))
            out += sorted(kept, key=lambda m: m[2])
            together = []
        if match:
            together.append(match)
            reach = max(reach, match[4])
    return out


def search(texts: list[str | None], known: LicenceIndex) -> list[list[dict]]:
    """For each text its matches: licence, coverage, start and end in
    characters."""
    out: list[list[dict]] = [[] for _ in texts]
    for begin, end in text_ranges(texts):
        parts = list(words(texts[begin:end]))
        if not parts or not len(known.hashes):
            continue
        hashes, owner, at, size = (np.concatenate(x) for x in zip(*((w.hashes(), w.text, w.at, w.end - w.start) for w in parts)))
        runs = _runs(hashes)
        where = np.flatnonzero(_maybe(runs, known))
        first = np.searchsorted(known.hashes, runs[where])
        last = np.searchsorted(known.hashes, runs[where], side="right")
        hit = np.repeat(where, last - first)
        place = np.arange(len(hit)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + np.repeat(first, last - first)
        for text in np.unique(owner[hit]):
            low, high = np.searchsorted(owner, [text, text + 1])
            mine = owner[hit] == text
            for template, coverage, i, j in _matches(hashes[low:high], hit[mine] - low, place[mine], known):
                span = int(at[low + i]), int(at[low + j - 1] + size[low + j - 1])
                out[begin + text].append({"licence": known.names[template], "coverage": coverage, "start": span[0], "end": span[1]})
    return out


def _maybe(runs: np.ndarray, known: LicenceIndex) -> np.ndarray:
    """Which runs can be in the index, by their last bits."""
    table = np.zeros(1 << 16, dtype=bool)
    table[(known.hashes & np.uint64(0xFFFF)).astype(np.int64)] = True
    return table[(runs & np.uint64(0xFFFF)).astype(np.int64)]


def find(docs: DataFrame, notices: Iterable[tuple[str, str]] = NOTICES, text: str = "text") -> DataFrame:
    """One row for each notice found in a document: all of its columns but the
    text, with ``licence``, ``coverage`` (share of the notice's words) and the
    characters from ``start`` to ``end`` that hold it. Documents without one,
    null and empty texts give no row. A document can hold several notices; one
    that contains a shorter one gives only the longer."""
    hand_over_texts(docs)
    known = docs.sparkSession.sparkContext.broadcast(index(notices))

    @F.pandas_udf("array<struct<licence:string,coverage:double,start:bigint,end:bigint>>")
    def matches(texts: pd.Series) -> pd.Series:
        return pd.Series(search(texts.tolist(), known.value), dtype=object)

    added = ("licence", "coverage", "start", "end")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in added]
    return docs.select(*kept, F.explode(matches(F.col(text))).alias("_match")).select(*kept, *(F.col(f"_match.{c}") for c in added))
