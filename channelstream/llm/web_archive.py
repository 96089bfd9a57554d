"""Web pages as WARC records in ZIP-packaged archives, written and read in parallel.

Each archive is a ZIP file (the WACZ layout) with two stored members: the WARC
file, whose records are gzip members of their own, and an index that gives each
record's offset and length. A reader parses the ZIP's central directory, in
ZIP64 form where the archive needs it, finds where the stored members begin, and
reads index and records by byte range: nothing is extracted.

Archives lie in a folder that all executors share. A task that is run again
writes an archive of its own; only archives of successful tasks are listed in
the table of archives, and only those are read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .tables import read_table, written

DATA_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"

# An archive is closed once its compressed records reach this size.
ARCHIVE_BYTES = 64 << 20

# Neighbouring records are fetched together up to this many bytes.
RANGE_BYTES = 4 << 20

# Payloads smaller than this are always stored in full, however often they occur.
MIN_REVISIT_BYTES = 0

_RECORD_ID = "urn:page:"


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def plan_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages with ``refers_to``: the page whose record holds the same payload, or null.

    Of equal payloads, the page with the largest ``page_id`` is stored in full. A page
    without an id refers to that one too; where no page has an id, each is stored in full.
    The full pages are stored before the join, so that Spark splits it for a page with many copies.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2(F.col("html").cast("binary"), 256)
    )
    full = written(pages.groupBy("digest").agg(F.max("page_id").alias("full_id")), "full-pages")
    repeated = (F.octet_length("html") >= min_revisit_bytes) & ~F.col("full_id").eqNullSafe(F.col("page_id"))
    return pages.join(full, "digest").select(
        "page_id", "url", "html", F.when(repeated, F.col("full_id")).alias("refers_to")
    )


def warc_record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    """One gzip-compressed WARC record: a response, or a revisit without its payload."""
    payload = html.encode()
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_RECORD_ID}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{_RECORD_ID}{refers_to}>")
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def pack(records: list[bytes], ids: list[int]) -> bytes:
    """A ZIP archive of the records and their index, both members stored as they are."""
    index, offset = [], 0
    for page_id, record in zip(ids, records):
        index.append(f"{_RECORD_ID}{page_id} {json.dumps({'offset': offset, 'length': len(record)})}")
        offset += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True) as archive:
        archive.writestr(DATA_MEMBER, b"".join(records))
        archive.writestr(INDEX_MEMBER, "\n".join(index))
    return out.getvalue()


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write planned records (see ``plan_records``) to archives in ``folder``.

    Returns the written table of archives: ``archive, n_records``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)

        def close(packed: list[bytes], ids: list[int]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.wacz"
            with fs.open_output_stream(f"{root}/{name}") as out:
                out.write(pack(packed, ids))
            return pa.RecordBatch.from_pydict({
                "archive": pa.array([f"{folder}/{name}"]), "n_records": pa.array([len(ids)], pa.int64())
            })

        packed: list[bytes] = []
        ids: list[int] = []
        size = 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                packed.append(warc_record(page_id, url, html, refers_to, date))
                ids.append(page_id)
                size += len(packed[-1])
                if size >= archive_bytes:
                    yield close(packed, ids)
                    packed, ids, size = [], [], 0
        if ids:
            yield close(packed, ids)

    return written(records.mapInArrow(write, "archive string, n_records long"), "archives")


class PackagedArchive:
    """Byte ranges of the stored members of a ZIP file, found through its directory."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        self.members = self._members()

    def _read(self, offset: int, length: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(length)

    def _directory(self) -> bytes:
        size = self.source.size()
        tail_at = max(0, size - 65_557 - 20)  # the longest comment, the end record and the ZIP64 locator
        tail = self._read(tail_at, size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("no end of a ZIP directory found")
        length, offset = struct.unpack_from("<II", tail, end + 12)
        if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
            (end64,) = struct.unpack_from("<Q", tail, end - 12)
            length, offset = struct.unpack_from("<QQ", self._read(end64, 56), 40)
        return self._read(offset, length)

    def _members(self) -> dict[str, tuple[int, int]]:
        """Name -> (offset of the local header, stored size)."""
        directory, at, members = self._directory(), 0, {}
        while directory[at : at + 4] == b"PK\x01\x02":
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, size, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
            offset, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46 : at + 46 + n_name].decode()
            extra, end = at + 46 + n_name, at + 46 + n_name + n_extra
            while extra + 4 <= end:
                tag, length = struct.unpack_from("<HH", directory, extra)
                if tag == 1:  # ZIP64: 8-byte values for those fields that are full
                    wide = iter(struct.unpack_from(f"<{length // 8}Q", directory, extra + 4))
                    size = next(wide) if size == 0xFFFFFFFF else size
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    offset = next(wide) if offset == 0xFFFFFFFF else offset
                extra += 4 + length
            if method == 0:
                members[name] = (offset, packed)
            at = end + n_comment
        return members

    def range(self, name: str) -> tuple[int, int]:
        """Where a stored member's bytes begin, and how many there are."""
        header, size = self.members[name]
        n_name, n_extra = struct.unpack_from("<HH", self._read(header, 30), 26)
        return header + 30 + n_name + n_extra, size

    def records(self) -> Iterator[bytes]:
        """The archive's WARC records, fetched by the ranges its index gives."""
        index = self._read(*self.range(INDEX_MEMBER)).decode()
        begin, _ = self.range(DATA_MEMBER)
        spans = sorted((e["offset"], e["length"]) for e in (json.loads(x.split(" ", 1)[1]) for x in index.splitlines()))
        i = 0
        while i < len(spans):
            first, j = spans[i][0], i + 1
            while j < len(spans) and spans[j][0] + spans[j][1] - first <= RANGE_BYTES:
                j += 1
            block = self._read(begin + first, spans[j - 1][0] + spans[j - 1][1] - first)
            for offset, length in spans[i:j]:
                yield zlib.decompress(block[offset - first : offset - first + length], 31)
            i = j


def parse_record(record: bytes) -> dict:
    """The fields of one WARC record that ``write_archives`` made."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    full = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if full and base32_sha1(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    page = lambda uri: None if uri in (None, f"<{_RECORD_ID}None>") else int(uri.strip("<>").removeprefix(_RECORD_ID))
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": page(fields["WARC-Record-ID"]),
        "payload_bytes": len(payload) if full else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": page(fields.get("WARC-Refers-To")),
        "url": None if url is None else unquote(url),
        "payload": payload if full else None,
    }


RECORD_FIELDS = {
    "page_id": (pa.int64(), "long"),
    "payload_bytes": (pa.int64(), "long"),
    "payload_digest": (pa.string(), "string"),
    "record_type": (pa.string(), "string"),
    "refers_to": (pa.int64(), "long"),
    "url": (pa.string(), "string"),
    "payload": (pa.binary(), "binary"),
}


def read_archives(archives: DataFrame, payloads: bool = True, records_per_batch: int = 500) -> DataFrame:
    """The records of the archives listed in ``archives.archive``, one row each."""
    fields = {k: v for k, v in RECORD_FIELDS.items() if payloads or k != "payload"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(records: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {name: pa.array([r[name] for r in records], kind) for name, (kind, _) in fields.items()}
            )

        for batch in batches:
            for path in batch.column("archive").to_pylist():
                fs, name = filesystem(path)
                held = []
                with fs.open_input_file(name) as source:
                    for record in PackagedArchive(source).records():
                        held.append(parse_record(record))
                        if len(held) == records_per_batch:
                            yield rows(held)
                            held = []
                if held:
                    yield rows(held)

    schema = ", ".join(f"{name} {kind}" for name, (_, kind) in fields.items())
    return archives.select("archive").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all stored pages, then report each page's record as read back from the archives.

    A null page counts as empty. Rows that repeat a page with the same content
    each get a record of the same type.
    """
    records = plan_records(read_table(spark, tables_dir, "pages"))
    archives = write_archives(records, work_dir(spark, "web-archives"))
    return read_archives(archives, payloads=False)
