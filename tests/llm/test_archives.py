"""WARC archives: foreign ones with odd headers, and what reading leaves out."""

import gzip
import io

import pytest

from recordsieve.llm import warc


def _foreign(kind: str, http: str, body: bytes, length: str | None = None) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    length = f"Content-Length: {len(block) if length is None else length}\r\n"
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: application/http\r\n{length}\r\n".encode() + block + b"\r\n\r\n"


def test_odd_length_headers_do_not_stop_the_read():
    archive = b"".join([
        _foreign("response", "Content-Length: 10, 10", b"0123456789"),
        _foreign("response", "Content-Length: 999", b"short"),
        _foreign("response", "Content-Length: many", b"words"),
        _foreign("response", "Server: x", b"lost", length="unknown"),
        _foreign("revisit", "Content-Length: 77", b""),
        _foreign("response", "Server: x", b""),
        _foreign("response", "Server: x", b"last"),
    ])
    found = [(r["record_type"], r["payload"], r["payload_bytes"]) for r in warc.records(io.BytesIO(archive))]
    assert found == [
        ("response", b"0123456789", 10), ("response", b"short", 5), ("response", b"words", 5), ("response", b"", 0),
        ("revisit", None, 77), ("response", b"", 0), ("response", b"last", 4),
    ]


def test_payloads_of_unwanted_records_are_not_read():
    class Counted(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            self.taken += 1
            return super().read(size)

    stream = Counted(b"".join(_foreign(kind, "Server: x", b"x" * 1000) for kind in ("response", "request", "request", "response")))
    assert len(list(warc.records(stream, lambda r: r["record_type"] == "response"))) == 2 and stream.taken == 2
    stream.seek(0)
    assert len(list(warc.records(stream, payload=False))) == 4 and stream.taken == 2


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "http://a/1", "<p>same"), (2, "http://a/2", "<p>same"), (2, "http://a/2", "<p>same"), (3, "http://b/3", None), (4, None, ""), (None, "http://b/ 5", "<p>é")]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_pages_come_back_from_archives(spark, pages, tmp_path):
    warc.write(warc.with_revisits(pages), f"file://{tmp_path}/archives")
    read = lambda **options: warc.read(spark, f"file://{tmp_path}/archives", **options)
    found = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in read().collect())
    assert found == [
        ("urn:page:", "response", None, 5, "<p>é".encode()),
        ("urn:page:1", "revisit", "urn:page:2", 7, None),
        ("urn:page:2", "response", None, 7, b"<p>same"),
        ("urn:page:2", "response", None, 7, b"<p>same"),
        ("urn:page:3", "revisit", "urn:page:4", 0, None),
        ("urn:page:4", "response", None, 0, b""),
    ]
    revisits = read().where("record_type = 'revisit' and url like 'http://a/%'")
    assert [r.record_id for r in revisits.collect()] == ["urn:page:1"]
    assert all(r.payload is None for r in read(payload=False).collect())


def test_an_empty_table_gives_an_empty_archive(spark, pages, tmp_path):
    warc.write(warc.with_revisits(pages.where("false")), f"file://{tmp_path}/none")
    assert warc.read(spark, f"file://{tmp_path}/none").count() == 0


def test_compressed_records_are_read_one_after_another(spark, tmp_path):
    parts = [gzip.compress(_foreign("response", "Server: x", body)) for body in (b"one", b"two")]
    (tmp_path / "foreign.warc.gz").write_bytes(b"".join(parts))
    (tmp_path / "notes.txt").write_text("not an archive")
    assert [bytes(r.payload) for r in warc.read(spark, f"file://{tmp_path}").collect()] == [b"one", b"two"]
