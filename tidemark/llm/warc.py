"""WARC archives: writing pages as records, and reading large archives in parallel.

An archive is a row of gzip members, one per record.  The reader gives every task a range of bytes.
A task looks for the gzip magic in its range and takes a place for a member only if it decodes to a
WARC header there; from then on each member's end gives the next one's start.  A record belongs to
the range in which it starts, also where it ends in a later one.

Equal payloads are stored once: the page with the largest id holds it as a response, and the others
are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import run_over_batches, small_batches, whole_text

_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path else fs.FileSystem.from_uri("file://" + path.removeprefix("file:"))


def place_payloads(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest ``page_id`` with an equal payload, or null for that page itself.

    Payloads of fewer than ``min_revisit_bytes`` bytes, and pages without an id, are always stored.
    """
    payload = whole_text(F.col("html"))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("__digest"),
                         F.pmod(F.xxhash64("page_id"), F.lit(32)).cast("int").alias("__salt"))
    repeated = (keyed.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("__digest")
                .agg(F.max("page_id").alias("__first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
                .select("__digest", "__first", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("__salt")))
    return (keyed.join(repeated, ["__digest", "__salt"], "left")  # salted: one payload may be most pages
            .select("page_id", "url", "html", F.when(F.col("page_id") != F.col("__first"), F.col("__first")).alias("refers_to")))


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    payload = html.encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]", "", url))
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``page_id, url, html`` and return the archives' ``path, bytes``.

    Each task writes a file of its own name; only files of tasks that ended well are in the returned
    table, which is read from storage, so a repeated task adds no record twice.  Null html is an
    empty payload.  ``folder`` is any path that Arrow's file systems know, shared by all executors.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for part in small_batches(batch):
                    for row in part.to_pylist():
                        size += out.write(_record(row["page_id"], row["url"], row["html"], row["refers_to"], date)) or 0
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [path], "bytes": pa.array([size], pa.int64())})

    written = run_over_batches(place_payloads(pages, min_revisit_bytes), work, "path string, bytes bigint")
    written.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest").filter("bytes > 0")


def _members(source, size: int, start: int, stop: int) -> Iterator[bytes]:
    """The records that start in bytes ``start`` to ``stop``."""
    at = start if start == 0 else _next_member(source, start, min(stop, size))
    while at is not None and at < min(stop, size):
        record, end = _decode(source, at)
        if record is None:
            at = _next_member(source, at + 1, min(stop, size))
            continue
        yield record
        at = end


def _next_member(source, start: int, stop: int) -> int | None:
    while start < stop:
        source.seek(start)
        block = source.read(min(_READ, stop - start) + len(_MAGIC) - 1)
        found = block.find(_MAGIC)
        while 0 <= found < stop - start:
            source.seek(start + found)
            try:
                if zlib.decompressobj(31).decompress(source.read(4096), 16).startswith(b"WARC/"):
                    return start + found
            except zlib.error:
                pass
            found = block.find(_MAGIC, found + 1)
        start += max(1, min(_READ, stop - start))
    return None


def _decode(source, at: int) -> tuple[bytes | None, int]:
    source.seek(at)
    unpacker, parts, read = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            block = source.read(_READ if read else 1 << 16)
            if not block:
                return None, at
            read += len(block)
            parts.append(unpacker.decompress(block))
    except zlib.error:
        return None, at
    return b"".join(parts), at + read - len(unpacker.unused_data)


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.search(r":(-?\d+)>$", fields.get(name, ""))) else None
    stored = fields["WARC-Type"] == "response"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if stored else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    length = len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", http)[1])
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_digest": digest, "payload_bytes": length, "payload": payload if stored else None}


def read_archives(archives: DataFrame, folder: str, range_bytes: int = 16 << 20, max_tasks: int = 20_000) -> DataFrame:
    """The records of the archives in ``path, bytes``, read in ranges of ``range_bytes``, one task for each
    range or ``max_tasks`` tasks for more of them.

    Columns: ``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload``.  The
    digest and size of a response are taken from the payload itself, those of a revisit from its
    headers.  Damaged members are skipped.
    """
    ranges = archives.select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(range_bytes).cast("bigint"))).alias("start"))
    # A stated number keeps adaptive execution from merging these few small rows into one task.
    ranges = ranges.repartitionByRange(max(1, min(ranges.count(), max_tasks)), "path", "start")
    names = [c.split()[0] for c in RECORD.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names=names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                rows, held = [], 0
                with files.open_input_file(row["path"]) as source:
                    for record in _members(source, row["bytes"], row["start"], row["start"] + range_bytes):
                        rows.append(_parse(record))
                        held += len(record)
                        if held > 8 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                yield batch_of(rows)

    return run_over_batches(ranges, work, RECORD)
