"""Web archives: writing pages as WARC records and reading the archives back in sequence.

Archives are gzip files with one member per record (WARC/1.1). A page whose
payload equals an earlier one of some size is stored as a ``revisit`` that names
it. The reader decompresses a member at a time, frames blocks by Content-Length
and checks every digest. Files lie in a folder that all executors reach; any
store that Arrow's file systems know will do.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import fresh_folder, stored

# Payloads shorter than this are always stored in full.
MIN_REVISIT_BYTES = 100
# A task starts another archive file beyond this size.
ARCHIVE_BYTES = 1_000_000_000
CHUNK = 1 << 16

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


class BrokenArchive(ValueError):
    """An archive that is cut off, wrongly framed or fails a digest."""


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or a plain path."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


def record_member(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str
) -> bytes:
    """One record as a gzip member of its own. A revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Page-Id": page_id,
        "Refers-To-Page-Id": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: IO[bytes]) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one after the other."""
    waiting = b""
    while waiting or (waiting := stream.read(CHUNK)):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            try:
                parts.append(unpacker.decompress(waiting))
            except zlib.error as e:
                raise BrokenArchive(str(e)) from e
            if not unpacker.eof and not (waiting := stream.read(CHUNK)):
                raise BrokenArchive("the archive ends inside a record")
        waiting = unpacker.unused_data
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def read_record(member: bytes) -> dict[str, object]:
    """One record's fields and payload (None for a revisit), its framing and digests checked."""
    head, mark, rest = member.partition(b"\r\n\r\n")
    if not mark or not head.startswith(b"WARC/"):
        raise BrokenArchive("no record header")
    fields = _fields(head)
    length = int(fields["content-length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != b"\r\n\r\n":
        raise BrokenArchive("the block's length differs from Content-Length")
    if "sha256:" + hashlib.sha256(block).hexdigest() != fields["warc-block-digest"]:
        raise BrokenArchive("block digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise BrokenArchive("payload digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("page-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": number("refers-to-page-id"),
        "payload_bytes": int(_fields(http)["content-length"]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages with their digest and, where an equal payload has a smaller page_id, that id in ``refers_to``.

    Rows that repeat the smallest id are all stored in full; so are pages when
    none of the equal ones has an id.
    """
    hashed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"),
    )
    firsts = (
        hashed.where(F.octet_length("html") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) & F.col("first").isNotNull())
        .select("digest", "first")
    )
    later = ~F.col("page_id").eqNullSafe(F.col("first"))
    return hashed.join(firsts, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first").isNotNull() & later, F.col("first"))
    )


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the table of archives: path, records, bytes.

    Every task writes files of its own with fresh names, and the table lists
    those of the tasks that succeeded, so repeated tasks leave no double records.
    A null html is an empty payload. ``date`` is the records' WARC-Date.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        done, out, name, count = [], None, "", 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                revisit = row["refers_to"] is not None
                html = row["html"].encode()
                out.write(record_member(row["page_id"], row["url"], html, row["digest"], row["refers_to"], revisit, date))
                count += 1
                if out.tell() >= archive_bytes:
                    done.append((name, count, out.tell()))
                    out.close()
                    out = None
        if out is not None:
            done.append((name, count, out.tell()))
            out.close()
        columns = [pa.array([d[i] for d in done], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["path", "records", "bytes"])

    rows = with_revisits(pages).select("page_id", "url", "html", "digest", "refers_to")
    return stored(rows.mapInArrow(run, "path string, records long, bytes long"))


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the archives that ``archives`` lists by ``path``, each file read from start to end by one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(f"{root}/{path}", compression=None) as stream:
                    rows, held = [], 0
                    for member in members(stream):
                        row = read_record(member)
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        held += 200 + len(row["payload"] or b"")
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # A number is given so that Spark doesn't join the short list of paths into one task.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back: payload size and digest, record type, reference."""
    folder = fresh_folder(spark)
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder, "2020-01-01T00:00:00Z")
    return read_archives(archives, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
