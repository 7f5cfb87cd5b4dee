"""Ranked search, shuffled shards and the audit of filters against plain
Python, on the stored tables and on small made-up rows."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordsieve.llm import filter_audit, queries, search, shards

DOCS = "doc_id long, text string, lang string, rank int, word string"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: nulls, empty and equal texts, a long one, repeated rows."""
    rng = random.Random(8)
    long = " ".join(rng.choice(["Aa", "bb", "c1", "dé", "E|", "ff-gg"]) for _ in range(50_000))
    rows = [(1, None, None), (2, "", "en"), (3, "  \n", "en"), (4, "aa bb aa", "en"), (5, "aa bb aa", None), (5, "aa bb aa", None), (6, long, "fr"), (7, long, "en"), (8, "É aa", "en"), (None, "bb", "en")]
    return spark.createDataFrame([(*row, 0, "x") for row in rows], DOCS)


def _ranking(docs, items, top):
    """All scores in plain Python."""
    split = lambda text: [t.decode() for t in re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower())]
    held = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    held = [(doc_id, words) for doc_id, words in held if words]
    n_docs, n_words = len(held), sum(words.total() for _, words in held)
    frequency = Counter(term for _, words in held for term in words)
    found = set()
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) for t in set(split(text)) if t in frequency}
        scores = []
        for doc_id, words in held:
            m = 50 + 50 * words.total() * n_docs // n_words
            score = sum(w * (10**9 * words[t] // (1000 * words[t] + 20 * m)) for t, w in weights.items() if t in words)
            if score:
                scores.append((-score, doc_id is None, doc_id))
        found |= {(item_id, place + 1, doc_id, -score) for place, (score, _, doc_id) in enumerate(sorted(scores)[:top])}
    return found


def test_ranking_is_that_of_scoring_every_document(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = [tuple(r) for r in queries.benchmark_rankings(spark, folder).collect()]
    assert len(found) == len(set(found)) == 50 * len(items)
    assert set(found) == _ranking(docs, items, 50)


def test_ranking_of_odd_rows(spark, odd, monkeypatch):
    items = [(1, "AA bb"), (1, "AA bb"), (2, None), (3, "zz"), (4, "é dé É"), (5, "gg")]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = [(r.doc_id, r.text) for r in odd.collect()]
    monkeypatch.setattr(search, "QUERY_TEXTS", 2)
    for top in (2, 50):
        found = [tuple(r) for r in search.rank(odd, table, top).collect()]
        assert len(found) == len(set(found)) and set(found) == _ranking(docs, items, top)
    assert search.rank(odd.where("false"), table).count() == search.rank(odd, table.where("false")).count() == 0


def test_bounds_are_never_below_scores_and_mostly_equal_them():
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randrange(1, 3) for _ in range(rng.randrange(1, 90))) for _ in range(200)]
    held = [Counter(search.terms(text)) for text in texts]
    asked = search._Queries([{"a": 7, "bb": 900, "c": 30}, {"zz": 5, "nowhere": 9}], len(texts), sum(h.total() for h in held))
    block = search._Block(256)
    for doc, hashes in enumerate(search.term_hashes(texts)):
        each, often = np.unique(hashes, return_counts=True)
        entries = [search._at_level(each[often >= least], np.array([level])) for level, least in enumerate(search.LEVELS)]
        block.add(doc, doc, len(hashes), each, np.concatenate(entries))
    row = block.row().iloc[0]
    for query, bounds in enumerate(asked.bounds(row.width, row.slices, np.array(row.lengths))):
        scores = np.array([asked.score(words, query) for words in held])
        assert (bounds >= scores).all() and (bounds == scores).mean() > 0.8


def test_shards_are_even_and_gapless(spark, odd, data_root):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    found = queries.shuffled_shards(spark, f"{data_root}/sf0.01").collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in docs.items()}
    for rows, n in ((found, len(docs)), (shards.shuffle(odd, 3).collect(), odd.count())):
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert len(rows) == n and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert abs(np.corrcoef(range(len(order)), order)[0, 1]) < 0.15
    assert shards.shuffle(odd.where("false"), 3).count() == 0
    few = shards.shuffle(odd.limit(2), 5)
    assert few.columns == [*odd.columns, "shard", "slot"] and sorted((r.shard, r.slot) for r in few.collect()) == [(0, 0), (1, 0)]


def test_shuffled_arrangements_are_equally_likely():
    """Three partitions of two rows each into two shards: 20 choices of the
    first shard's rows."""
    seen = Counter()
    for seed in range(8000):
        matrix = shards.communication_matrix([2, 2, 2], [3, 3], seed)
        assert matrix.sum(axis=0).tolist() == [3, 3] and matrix.sum(axis=1).tolist() == [2, 2, 2]
        seen[tuple(matrix[:, 0].tolist())] += 1
    expected = {key: math.prod(math.comb(2, k) for k in key) / 20 for key in seen}
    assert math.isclose(sum(expected.values()), 1) and all(abs(seen[k] / 8000 - p) < 0.025 for k, p in expected.items())


def test_large_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(1)
    good, bad, draws = 3 * 10**10, 5 * 10**10, 10**6
    found = np.array([shards.hypergeometric(rng, good, bad, draws) for _ in range(2000)])
    share = good / (good + bad)
    assert abs(found.mean() - draws * share) < 50 and abs(found.std() / math.sqrt(draws * share * (1 - share)) - 1) < 0.06


def _audit(docs, labels):
    """Every order of the filters applied in turn, in plain Python."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failed = defaultdict(list)
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id}
        failed[lang or ""].append(({k for k, v in fails.items() if v}, *labels.get(doc_id, (0, 0))))
    rows = {}
    for part, every in failed.items():
        for order in permutations("ABCDE"):
            left = every
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failing = sum(name in d[0] for d in every)
                rows[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(d[0] == {name} for d in every), sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
    total = Counter()
    for (part, order, step), row in rows.items():
        total[part, order[step - 1]] += row[1]
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_filter_audit_is_that_of_running_every_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = queries.filter_interactions(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _audit(docs, labels)
    assert len(found) == 600 * len({lang for _, _, lang in docs})


def test_filter_audit_of_odd_rows(odd):
    words = filter_audit.survival_words(odd.select("doc_id", "text", F.col("lang").alias("part")), "part")
    found = filter_audit.order_report(filter_audit.subset_survivors(words, "part", []), "part", {}).collect()
    expected = {key: (*row[:4], row[6]) for key, row in _audit([(r.doc_id, r.text, r.lang) for r in odd.collect()], {}).items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected
    assert filter_audit.subset_survivors(words.where("false"), "part", []).count() == 0


def test_positional_popcounts_count_every_bit():
    for n in (0, 1, 2, 3, 10, 1000):
        words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.int64)
        assert filter_audit.positional_popcounts(words).tolist() == [int((words >> bit & 1).sum()) for bit in range(32)]
