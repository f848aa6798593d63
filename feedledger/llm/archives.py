"""WARC archives of web pages with a two-level capture index.

Archives hold one gzip member per record. The index lists every capture by its
URL with the host reversed, sorted, in compressed blocks; a small directory
table has the first and last key and the place of each block. A look-up reads
the directory, one block and then just the record's bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.storage import saved
from feedledger.session import work_folder

BLOCK_CAPTURES = 3_000
#: Blocks whose captures one task reads back.
TASK_BLOCKS = 4
#: Equal payloads from this size on are stored once.
SHARED_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """The URL as a sort key: host labels reversed, then path and query."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return f"){url}"
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri else f"file://{uri.removeprefix('file:')}")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record, as a gzip member. A revisit holds the response's head only."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        *([f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}"] if url else []),
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> dict[str, object]:
    """What a record says: page_id, payload (None for revisits), its size, digest, type and refers_to."""
    stream = io.BytesIO(gzip.decompress(member))
    stream.readline()
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    http, _, payload = stream.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])

    def page(name: str) -> int | None:
        number = fields.get(name, "")[len("<urn:page:") : -1]
        return int(number) if number else None

    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"),
        "payload": None if revisit else payload,
        "payload_bytes": size,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
    }


def _written(folder: str):
    """Arrow function: write a task's pages to one new archive and list the captures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"  # a repeated task writes another file, which alone is listed
        stream, at = None, 0
        for batch in batches:
            captures = []
            for page_id, url, html, digest, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                if stream is None:
                    system, path = _located(uri)
                    system.create_dir(path.rpartition("/")[0])
                    stream = system.open_output_stream(path, compression=None)
                member = record_bytes(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), digest.as_py(), refers_to.as_py())
                stream.write(member)
                captures.append((url_key(url.as_py()), page_id.as_py(), uri, at, len(member)))
                at += len(member)
            columns = list(zip(*captures, strict=True)) or [()] * 5
            types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["url_key", "page_id", "archive", "at", "size"])
        if stream is not None:
            stream.close()

    return run


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives in the shared work folder.

    Of equal payloads of SHARED_BYTES or more, the smallest page_id's is stored;
    the others are revisits of it. Rows that repeat that page_id are stored too.
    Null html is an empty payload; a null url gives a record without a target.
    Returns the captures: url_key, page_id, archive, at, size.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha2(payload.cast("binary"), 256).alias("digest"))
    repeated = hashed.where(F.octet_length("html") >= SHARED_BYTES).groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("first"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    linked = hashed.join(repeated.where("n > 1").select("digest", "first"), "digest", "left").withColumn("refers_to", refers_to)
    folder = work_folder(pages.sparkSession, "archives")
    listed = linked.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(_written(folder), "url_key string, page_id long, archive string, at long, size long")
    return saved(listed, "captures")


def _indexed(folder: str):
    """Pandas function: write sorted captures as compressed blocks and list the blocks."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uri, stream, at = f"{folder}/{uuid.uuid4().hex}.cdx.gz", None, 0
        for frame in frames:
            blocks = []
            for start in range(0, len(frame), BLOCK_CAPTURES):
                if stream is None:
                    system, path = _located(uri)
                    system.create_dir(path.rpartition("/")[0])
                    stream = system.open_output_stream(path, compression=None)
                part = frame.iloc[start : start + BLOCK_CAPTURES]
                lines = [json.dumps([k, f, int(o), int(n)]) for k, f, o, n in zip(part["url_key"], part["archive"], part["at"], part["size"], strict=True)]
                member = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
                stream.write(member)
                blocks.append((part["url_key"].iloc[0], part["url_key"].iloc[-1], uri, at, len(member)))
                at += len(member)
            yield pd.DataFrame(blocks, columns=["first_key", "last_key", "block_file", "at", "size"])
        if stream is not None:
            stream.close()

    return run


def index_captures(captures: DataFrame) -> DataFrame:
    """Sort captures by URL key into blocks; returns the directory, a row for each block."""
    folder = work_folder(captures.sparkSession, "capture-index")
    ordered = captures.repartitionByRange("url_key", "page_id", "archive", "at").sortWithinPartitions("url_key", "page_id", "archive", "at")
    return saved(ordered.mapInPandas(_indexed(folder), "first_key string, last_key string, block_file string, at long, size long"), "directory")


class _Ranges:
    """Reads parts of files and keeps the last ones open."""

    def __init__(self) -> None:
        self.files: dict[str, pa.NativeFile] = {}

    def read(self, uri: str, at: int, size: int) -> bytes:
        if uri not in self.files:
            if len(self.files) >= 64:
                self.files.pop(next(iter(self.files))).close()
            system, path = _located(uri)
            self.files[uri] = system.open_input_file(path)
        return self.files[uri].read_at(size, at)


def read_captures(directory: DataFrame) -> DataFrame:
    """Read every capture that the blocks of ``directory`` list, by range reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = _Ranges()
        names = ["page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for block in batch.to_pylist():
                lines = gzip.decompress(ranges.read(block["block_file"], block["at"], block["size"])).decode().split("\n")
                places = sorted(json.loads(line)[1:] for line in lines)
                for start in range(0, len(places), 200):
                    records = [parse_record(ranges.read(*place)) for place in places[start : start + 200]]
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], t) for n, t in zip(names, types, strict=True)], names=names)

    # the directory is far smaller than what its blocks stand for, so Spark is told how many tasks to use
    spread = directory.repartition(max(1, math.ceil(directory.count() / TASK_BLOCKS)))
    return spread.mapInArrow(run, "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def find_captures(directory: DataFrame, url: str) -> list[dict[str, object]]:
    """All captures of ``url``: the directory names the blocks, binary search finds the lines."""
    key, ranges, found = url_key(url), _Ranges(), []
    for block in directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).collect():
        lines = [json.loads(x) for x in gzip.decompress(ranges.read(block["block_file"], block["at"], block["size"])).decode().split("\n")]
        at = bisect_left(lines, key, key=lambda line: line[0])
        while at < len(lines) and lines[at][0] == key:
            found.append(parse_record(ranges.read(*lines[at][1:])))
            at += 1
    return found
