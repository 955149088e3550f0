"""Web archives: write pages as WARC records and read them back.

Every record is a gzip member of its own, so that an archive can be read from
any record on.  A page whose payload is equal to that of a page with a smaller
id becomes a revisit record, which names that page instead of repeating it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.shared_files import open_folder
from skymart.llm.stored import broadcast_if_small, store
from skymart.llm.words import portions
from skymart.session import new_workspace

ARCHIVE_BYTES = 64 << 20
CHUNK = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def sha1_label(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record, not compressed.  A revisit has the response's HTTP head, which tells the payload's length, but no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _urn(page_id)), ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"\s", "%20", url or "")), ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{sha1_label(payload)}"), ("WARC-Block-Digest", f"sha1:{sha1_label(block)}"), ("Content-Length", len(block)),
    ]
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _urn(refers_to))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + block + b"\r\n\r\n"


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The gzip members of a stream one after the other, each decompressed piece by piece."""
    data = b""
    while True:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            data = data or stream.read(CHUNK)
            if not data:
                if parts:
                    raise ValueError("the archive ends within a record")
                return
            parts.append(member.decompress(data))
            data = member.unused_data if member.eof else b""
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def parse(data: bytes) -> dict:
    """The columns of ``RECORD`` for one record; raises ValueError if its length or a digest is wrong."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["content-length"])
    block = rest[:size]
    if not head.startswith(b"WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's length is wrong")
    if fields["warc-block-digest"] != f"sha1:{sha1_label(block)}":
        raise ValueError("a record's block does not match its digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    number = lambda urn: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", urn)) else None
    revisit = fields["warc-type"] == "revisit"
    length = int(_fields(http)["content-length"])
    if not revisit and (sha1_label(payload) != digest or len(payload) != length):
        raise ValueError("a payload does not match its digest")
    return {
        "page_id": number(fields["warc-record-id"]), "url": fields["warc-target-uri"], "payload_bytes": length, "payload_digest": digest,
        "record_type": fields["warc-type"], "refers_to": number(fields["warc-refers-to"]) if revisit else None, "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder`` and return their names (path, records).

    ``folder`` must be reachable by every executor.  Of pages with equal
    payloads of at least ``min_bytes`` bytes, the smallest page_id holds the
    payload and the others revisit it; rows that share that page_id all hold
    it.  A null html is an empty payload; a page without an id never revisits.
    A task that is repeated writes new files; only the names of the finished
    ones are returned.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("hash"))
    shared = hashed.where(F.octet_length("html") >= min_bytes).groupBy("hash").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = store(shared.where("n > 1").drop("n"), "shared-payloads")
    rows = hashed.join(broadcast_if_small(shared, shared.count()), "hash", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        out, path, count = None, "", 0
        done = lambda: pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})
        for batch in portions(batches, "html"):
            for page_id, url, html, refers_to in zip(*[batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to")]):
                if out is None:
                    path, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(path, compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(packer.compress(record(page_id, url, html.encode(), refers_to, date)) + packer.flush())
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield done()
                    out = None
        if out is not None:
            out.close()
            yield done()

    return store(rows.mapInArrow(run, "path string, records bigint"), "archive-names")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records (see ``RECORD``) of the archives named in ``archives``; each is read from start to end by one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for member in members(stream):
                        rows.append(parse(member))
                        size += len(member)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, RECORD)


def archived_pages(spark, source_dir: str) -> DataFrame:
    """All pages written to web archives and read back: what each record holds or which page it revisits."""
    folder = new_workspace(spark, "archives")
    archives = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    return read_archives(archives, folder).drop("payload")
