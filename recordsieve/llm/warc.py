"""WARC archives as a Spark data source.

Archives are files of records, each with named headers and a block. Reading
plans one partition for each file, checks the headers first and steps over the
payload of every record that the query's predicates on headers rule out, or
all payloads if the option ``payload`` is ``false``. Writing stores a payload
once and later copies of it as ``revisit`` records without one.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

from recordsieve.llm.tables import stored

SCHEMA = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
_ARROW = pa.schema([(name, pa.int64() if kind == "bigint" else pa.binary() if kind == "binary" else pa.string()) for name, kind in (x.split() for x in SCHEMA.split(", "))])
BATCH_BYTES = 16 << 20
#: A task begins a new file when one has reached this size, so that reading
#: has files to spread over tasks.
FILE_BYTES = 256 << 20


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as WARC headers have it."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits are eight of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


@dataclass
class _File(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class WarcSource(DataSource):
    """``format("warc")``; the path can be in any store that pyarrow opens."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder")
        return WarcWriter(self.options["path"])


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] in _HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = _store(self.path)
        found = store.get_file_info(fs.FileSelector(path)) if store.get_file_info(path).type == fs.FileType.Directory else [store.get_file_info(path)]
        files = [f for f in found if f.is_file and re.search(r"\.warc(\.gz)?$", f.path)]
        return [_File(f.path) for f in sorted(files, key=lambda f: (-f.size, f.path))]

    def _wanted(self, record: dict) -> bool:
        for f in self.filters:
            value = record[f.attribute[0]]
            if value is None or not (value == f.value if isinstance(f, EqualTo) else value in f.value if isinstance(f, In) else value.startswith(f.value)):
                return False
        return True

    def read(self, partition: _File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an empty folder
            return
        store, _ = _store(self.path)
        rows, size = [], 0
        with store.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw)
            for row in records(stream, self._wanted, self.payload):
                rows.append(row)
                size += 200 + len(row["payload"] or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _length(value: str | None, known: int) -> int:
    """The number that a length header begins with, or what is known without it."""
    digits = re.match(r"[0-9]+", value or "")
    return int(digits[0]) if digits else known


def records(stream: io.BufferedIOBase, wanted=lambda record: True, payload: bool = True) -> Iterator[dict]:
    """The wanted records of an archive. Blocks that aren't needed are stepped
    over by their length. A record without a readable length has an empty block;
    what follows is passed over up to the next record."""
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue
        fields = _fields(stream)
        left = _length(fields.get("content-length"), 0)
        row = {name: fields.get(header.lower()) for name, header in _HEADERS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name].strip("<>") if row[name] else None
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
        row |= {"payload_bytes": None, "payload": None}
        if wanted(row):
            http = left > 0 and fields.get("content-type", "").startswith("application/http")
            if http:
                begin = stream.tell()
                inner = _fields(stream)
                left = max(0, left - (stream.tell() - begin))
            # A revisit has no payload: only its header tells the length.
            revisit = http and row["record_type"] == "revisit"
            row["payload_bytes"] = _length(inner.get("content-length"), left) if revisit else left
            if payload and row["record_type"] != "revisit":
                row["payload"], left = stream.read(left), 0
            yield row
        stream.seek(left, 1)


class WarcWriter(DataSourceArrowWriter):
    """Tasks write files under names of their own; they get their final names
    once all tasks are done, so a repeated task leaves nothing double."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, path = _store(self.path)
        store.create_dir(f"{path}/_parts", recursive=True)
        files, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    files.append(f"{path}/_parts/{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(files[-1], compression=None)
                out.write(zlib.compress(record(row), 3, 31))
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        store, path = _store(self.path)
        for file in (f for m in messages if m for f in m.files):
            store.move(file, f"{path}/{file.rpartition('/')[2]}")

    def abort(self, messages: list[_Written | None]) -> None:
        store, _ = _store(self.path)
        for file in (f for m in messages if m for f in m.files):
            store.delete_file(file)


def record(row: dict) -> bytes:
    """One archive record: an HTTP response, or a revisit of an earlier one
    with its HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + (row["payload"] or b"" if row["record_type"] != "revisit" else b"")
    named = {name: re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row[name]) for name in _HEADERS if row.get(name)}
    for name in ("record_id", "refers_to"):
        if name in named:
            named[name] = f"<{named[name]}>"
    if "payload_digest" in named:
        named["payload_digest"] = f"sha1:{named['payload_digest']}"
    lines = [f"{_HEADERS[name]}: {value}" for name, value in named.items()]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive records of ``page_id``, ``url`` and ``html``. Of pages with
    equal payloads of at least ``least_bytes`` bytes, the one with the largest
    page_id is a response and the others revisit it; rows that repeat its
    page_id are responses too. Null html is an empty payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumn("payload_digest", base32_sha1(F.col("payload"))).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    copies = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    copies = stored(copies.where("n > 1 and original is not null").select("payload_digest", "original"), "copied-payloads")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    uri = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    return rows.join(copies, "payload_digest", "left").select(
        uri(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "url",
        F.when(revisit, uri(F.col("original"))).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write(records: DataFrame, path: str) -> None:
    """Add records with the columns of ``SCHEMA`` to the archives in a folder."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of a folder of archives. Predicates on record type, id, url,
    digest and reference are pushed down, for which this turns on the session's
    ``spark.sql.python.filterPushdown.enabled``."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
