"""The best documents for each text of a query set, by a BM25 score in whole
numbers.

The index holds blocks of documents as bit slices: slice b is a bitmap of the
documents whose Bloom signature has bit b. The slices of a term, taken
together, mark every document that holds it and few that don't. A term is
also entered once for each frequency it reaches, so the marks bound how often
it occurs. Sums of the marks, weighted by what they can add to a score, are
upper bounds for all documents of a block at once. Only documents whose bound
reaches the score of the last place are read and scored exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordsieve.llm.tables import hand_over_texts, stored
from recordsieve.llm.words import PIECE_CHARS, Words, mixed
from recordsieve.sources.workspace import new_run_dir

TOP = 50
#: Frequencies at which a term is entered once more, at most a quarter apart.
LEVELS = [1, 2, 3, *(quarters << octave for octave in range(17) for quarters in range(4, 8))]
SLICES = 8  # bits set for each entry
BITS_AN_ENTRY = 24  # at least, up to half as many more
#: A block is full at so many documents or entries.
BLOCK_DOCS, BLOCK_ENTRIES = 1024, 1 << 20
#: Query texts are searched together up to so many texts or terms.
QUERY_TEXTS, QUERY_TERMS = 1024, 4096
_LEVELS = np.array(LEVELS)
_LEVEL_STEP = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = (1 << 63) - 1  # sorts after every other id
# ASCII letters and digits, lower-cased, and all bytes of other characters are kept.
_KEPT = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(128)).lower() + bytes(range(128, 256)))
_INDEX = "doc_keys array<bigint>, doc_ids array<bigint>, lengths array<bigint>, width int, slices binary, terms array<bigint>, holders array<bigint>"


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other characters beyond
    ASCII, in UTF-8. Only A to Z are lower-cased."""
    return (text or "").encode().translate(_KEPT).split()


def term_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """A 64-bit hash of each term of each text, in order."""
    for text in texts:
        raw, at, parts = b" " + (text or "").encode().translate(_KEPT) + b" ", 0, []
        while at < len(raw) - 1:
            # Long texts are cut between terms, at a space that both parts have.
            end = raw.find(b" ", at + PIECE_CHARS) if at + PIECE_CHARS < len(raw) else len(raw) - 1
            codes = np.frombuffer(raw, dtype=np.uint8, count=end + 1 - at, offset=at)
            codes = np.where(codes == 32, 0, codes).astype(np.uint64)
            edge = np.flatnonzero(np.diff(codes != 0)) + 1
            parts.append(Words(codes, edge[::2], edge[1::2], None, None).hashes())
            at = end
        yield np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)


def _positions(entries: np.ndarray, width: int) -> np.ndarray:
    """The slices of each entry, one row each."""
    step = mixed(entries) | np.uint64(1)
    return ((entries[:, None] + step[:, None] * np.arange(SLICES, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


def _at_level(hashes: np.ndarray, level: np.ndarray) -> np.ndarray:
    return mixed(hashes + np.asarray(level, dtype=np.uint64) * _LEVEL_STEP)


class _Block:
    """Documents of similar size that are being indexed together."""

    def __init__(self, entries: int):
        self.width, self.docs, self.terms, self.entries = BITS_AN_ENTRY * entries, [], [], []

    def add(self, key: int, doc_id: int, length: int, terms: np.ndarray, entries: np.ndarray) -> bool:
        self.docs.append((key, doc_id, length))
        self.terms.append(terms)
        self.entries.append(entries)
        return len(self.docs) >= BLOCK_DOCS or len(self.docs) * self.width >= BITS_AN_ENTRY * BLOCK_ENTRIES

    def row(self) -> pd.DataFrame:
        bits = np.zeros((self.width, -(-len(self.docs) // 8) * 8), dtype=bool)
        for doc, entries in enumerate(self.entries):
            bits[_positions(entries, self.width), doc] = True
        terms, holders = np.unique(np.concatenate(self.terms), return_counts=True)
        found = [*zip(*self.docs), self.width, np.packbits(bits, axis=1).tobytes(), terms.view(np.int64), holders]
        return pd.DataFrame([found], columns=[field.split()[0] for field in _INDEX.split(", ")])


def index(docs: DataFrame) -> DataFrame:
    """Blocks of documents with at least one term (see the module's text), each
    with the hashes of all its terms and how many documents hold them."""
    hand_over_texts(docs)

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = {}
        for frame in frames:
            for key, doc_id, hashes in zip(frame["doc_key"], frame["doc_id"], term_hashes(frame["text"])):
                if not len(hashes):
                    continue
                terms, often = np.unique(hashes, return_counts=True)
                reached = np.searchsorted(_LEVELS, often, side="right")
                level = np.arange(reached.sum()) - np.repeat(np.cumsum(reached) - reached, reached)
                entries = _at_level(np.repeat(terms, reached), level)
                octave = max(len(entries).bit_length() - 2, 0)
                size = -(-len(entries) >> octave) << octave
                block = blocks.setdefault(size, _Block(size))
                if block.add(key, doc_id, len(hashes), terms, entries):
                    yield blocks.pop(size).row()
        yield from (block.row() for block in blocks.values())

    return docs.mapInPandas(build, _INDEX)


class _Queries:
    """Query texts that are searched together: ``weights`` has the terms of each
    one with their weights."""

    def __init__(self, weights: list[dict[str, int]], docs: int, words: int):
        self.weights = [{term.encode(): weight for term, weight in each.items()} for each in weights]
        self.docs, self.words = docs, words
        vocabulary = {term: i for i, term in enumerate(dict.fromkeys(chain(*self.weights)))}
        self.hashes = next(term_hashes([b" ".join(vocabulary).decode()]))
        self.lists = [(np.array([vocabulary[t] for t in each]), np.array(list(each.values()), dtype=np.float64)) for each in self.weights]

    def damping(self, length):
        return 50 + 50 * length * self.docs // self.words

    def bounds(self, width: int, slices: bytes, lengths: np.ndarray) -> Iterator[np.ndarray]:
        """For each query text, what each document of a block can score at most."""
        table = np.frombuffer(slices, dtype=np.uint8).reshape(width, -1)
        damping = 20 * self.damping(lengths.astype(np.int64))
        most = np.zeros((len(self.hashes), len(lengths)))
        rows, marked, before = np.arange(len(self.hashes)), np.uint8(255), 0
        for level in range(len(LEVELS)):
            often = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else None
            gain = 10**9 * often // (1000 * often + damping) if often else np.full(len(lengths), 10**6)
            marked = np.bitwise_and.reduce(table[_positions(_at_level(self.hashes[rows], np.array([level])), width)], axis=1) & marked
            held = marked.any(axis=1)
            rows, marked = rows[held], marked[held]
            if not len(rows):
                break
            most[rows] += np.unpackbits(marked, axis=1, count=len(lengths)) * (gain - before)
            before = gain
        # Whole numbers below 2**53, so these sums of doubles are exact.
        return (weights @ most[places] for places, weights in self.lists)

    def score(self, held: Counter, query: int) -> int:
        damping = 20 * self.damping(held.total())
        return sum(weight * (10**9 * often // (1000 * often + damping)) for term, weight in self.weights[query].items() if (often := held.get(term)))


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        for block in frame.itertuples(index=False):
            yield np.asarray(block.doc_keys), np.asarray(block.doc_ids), (block.width, block.slices, np.asarray(block.lengths))


def _first_candidates(queries: _Queries, top: int) -> Callable:
    """The documents of a task with the highest bounds for each query text."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none, none)] * len(queries.lists)
        for keys, ids, block in _blocks(frames):
            for query, bounds in enumerate(queries.bounds(*block)):
                # What can't reach the last place so far is out.
                high = np.flatnonzero(bounds >= (best[query][0][-1] if len(best[query][0]) == top else 1))
                if len(high):
                    joined = [np.concatenate(pair) for pair in zip(best[query], (bounds[high], ids[high], keys[high]))]
                    order = np.lexsort((joined[1], -joined[0]))[:top]
                    best[query] = tuple(column[order] for column in joined)
        place = np.repeat(np.arange(len(best)), [len(ids) for _, ids, _ in best])
        bounds, ids, keys = (np.concatenate([row[column] for row in best]) for column in range(3))
        yield pd.DataFrame({"query": place, "bound": bounds.astype(np.int64), "doc_id": ids, "doc_key": keys})

    return find


def _not_excluded(queries: _Queries, last: dict[int, tuple[int, int]]) -> Callable:
    """Documents that may score as high as the last place of a query text."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, ids, block in _blocks(frames):
            docs, asked = [], []
            for query, bounds in enumerate(queries.bounds(*block)):
                score, doc_id = last.get(query, (1, _NO_ID))
                docs.append(np.flatnonzero((bounds > score) | (bounds == score) & (ids <= doc_id)))
                asked.append(np.full(len(docs[-1]), query))
            docs, asked = np.concatenate(docs), np.concatenate(asked)
            order = np.argsort(docs, kind="stable")
            found, first = np.unique(docs[order], return_index=True)
            if len(found):
                yield pd.DataFrame({"doc_key": keys[found], "queries": np.split(asked[order], first[1:])})

    return find


def _scored(docs: DataFrame, candidates: DataFrame, queries: _Queries, top: int) -> DataFrame:
    """The highest exact scores of each query text among candidates, a table of
    ``doc_key`` and ``queries``."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for doc_id, text, wanted in zip(frame["doc_id"], frame["text"], frame["queries"]):
                held = Counter(terms(text))
                found += [(query, doc_id, queries.score(held, query)) for query in wanted]
            yield pd.DataFrame(found, columns=["query", "doc_id", "score"])

    found = docs.join(candidates, "doc_key").select("doc_id", "text", "queries").mapInPandas(score, "query int, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _together(items: DataFrame) -> Iterator[list]:
    """Query texts in groups of bounded size."""
    group, known = [], set()
    for item in items.toLocalIterator():
        if group and (len(group) == QUERY_TEXTS or len(known | item.weights.keys()) > QUERY_TERMS):
            yield group
            group, known = [], set()
        group.append(item)
        known |= item.weights.keys()
    if group:
        yield group


def rank(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for the text of each item: ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``. Of equal scores the smaller ``doc_id``
    comes first, and a null one last.

    Every row of ``docs`` is a document, repeated ones too. Null texts and texts
    without a term are in no ranking and count in no statistic. Items without a
    term that any document has are left out, and repeated items count once."""
    docs = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text").withColumn("doc_key", F.xxhash64("doc_id", "text"))
    blocks = stored(index(docs), "search-index")
    total = blocks.select(F.size("lengths").alias("docs"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("words"))
    n_docs, n_words = total.agg(F.sum("docs"), F.sum("words")).first()

    @F.pandas_udf("array<struct<term:string,hash:bigint>>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        each = [" ".join(t.decode() for t in dict.fromkeys(terms(text))) for text in texts]
        return pd.Series([list(zip(text.split(" "), hashes.view(np.int64).tolist())) for text, hashes in zip(each, term_hashes(each))], dtype=object)

    wanted = items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id())
    wanted = stored(wanted.select("item", "item_id", F.inline(distinct_terms("text"))), "query-terms")
    held = blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("held")).select(F.col("held.terms").alias("hash"), "held.holders")
    held = held.join(wanted.select("hash").distinct(), "hash").groupBy("hash").agg(F.sum("holders").alias("holders"))
    weight = F.floor(1000 * F.ln((2 * F.lit(n_docs or 0) + 2).cast("double") / (2 * F.col("holders") + 1)))
    weights = F.map_from_entries(F.collect_list(F.struct("term", weight.alias("weight"))))
    wanted = stored(wanted.join(held, "hash").groupBy("item", "item_id").agg(weights.alias("weights")), "queries")

    path = new_run_dir(docs.sparkSession, "rankings")
    result = "item_id {}, rank int, doc_id bigint, score bigint".format(items.schema["item_id"].dataType.simpleString())
    docs.sparkSession.createDataFrame([], result).write.parquet(path)
    for group in _together(wanted):
        queries = _Queries([item.weights for item in group], n_docs, n_words)
        first = blocks.select("doc_keys", "doc_ids", "lengths", "width", "slices")
        high = first.mapInPandas(_first_candidates(queries, top), "query int, bound bigint, doc_id bigint, doc_key bigint")
        order = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
        high = high.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
        # At most ``top`` documents for each text of the group.
        high = F.broadcast(high.groupBy("doc_key").agg(F.collect_set("query").alias("queries")))
        last = {r.query: (r.score, r.doc_id) for r in _scored(docs, high, queries, top).where(F.col("rank") == top).collect()}
        left = first.mapInPandas(_not_excluded(queries, last), "doc_key bigint, queries array<int>")
        left = stored(left.groupBy("doc_key").agg(F.array_distinct(F.flatten(F.collect_list("queries"))).alias("queries")), "search-candidates")
        names = F.array(*(F.lit(item.item_id) for item in group))
        found = _scored(docs, left, queries, top).select(F.get(names, F.col("query")).cast(items.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")
        found.write.mode("append").parquet(path)
    found = docs.sparkSession.read.schema(result).parquet(path)
    return found.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))
