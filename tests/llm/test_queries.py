"""The ready-made queries against plain Python over the same tables."""

import base64
import hashlib
import re
from collections import defaultdict

import pytest

from recordsieve.llm import queries


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return folder, {name: spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in ("documents", "pages", "labels", "embeddings")}


def test_secrets_are_those_that_the_patterns_match(spark, tables):
    folder, rows = tables
    kinds = [
        ("assign", re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    found = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    assert len(found) == len(rows["documents"])
    total = 0
    for doc in rows["documents"]:
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(kinds) for m in pattern.finditer(doc.text) if len(m[group]) >= least)
        listed = ",".join(f"{kinds[k][0]}:{start}:{end}" for start, k, end in spans)
        row = found[doc.doc_id]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == i for _, k, _ in spans) for i in range(3)]
        total += len(spans)
    assert total


def test_archives_return_every_page(spark, tables):
    folder, rows = tables
    last = defaultdict(int)
    for page in rows["pages"]:
        last[page.html] = max(last[page.html], page.page_id)
    found = {r.page_id: r for r in queries.archived_pages(spark, folder).collect()}
    assert len(found) == len(rows["pages"])
    for page in rows["pages"]:
        row, payload = found[page.page_id], page.html.encode()
        first = last[page.html] == page.page_id
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first else ("revisit", last[page.html]))


def test_languages_are_right_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = [r for r in queries.document_languages(spark, folder).collect() if r.held_out]
    assert sum(lang[r.doc_id] == r.lang_pred for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_toxic_documents_score_higher(spark, data_root):
    folder = f"{data_root}/sf0.1"
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [(r.score, toxic[r.doc_id]) for r in queries.toxicity_scores(spark, folder).collect() if r.held_out and r.doc_id in toxic]
    bad, good = ([s for s, label in held if label == value] for value in (1, 0))
    assert sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(bad) / len(good) > 0.95


def test_tokens_are_those_of_the_library(spark, tables):
    import os

    from recordsieve.llm.tokens import encoding

    folder, rows = tables
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE), "rb") as file:
        bpe = encoding(file.read())
    found = {r.doc_id: r for r in queries.token_digests(spark, folder).collect()}
    for doc in rows["documents"]:
        ids = bpe.encode_ordinary(doc.text)
        digests = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), doc.text.encode())]
        assert list(found[doc.doc_id])[1:] == [len(ids), *digests]
