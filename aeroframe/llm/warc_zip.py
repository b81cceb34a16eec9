"""Web archives packaged as ZIP files: read in place, by byte ranges, without extraction.

A package holds WARC files as stored (uncompressed) members, each record compressed on its own,
and an index of record positions.  ``read_records`` reads the directory at the end of each
ZIP file, ZIP64 included, finds the stored archives and indexes, and hands out runs of records
as byte ranges, so one large package is read by many tasks.  An archive without an index is read
from front to back by one task, piece by piece.  ``write_packages`` writes such files and stores equal
payloads once.

Files are opened through ``pyarrow.fs``: any URI that it knows, such as ``file:``, ``hdfs:`` or ``s3:``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.llm.storage import stored
from aeroframe.sources.storage import job_dir

PACKAGE_BYTES = 32 << 20
#: Neighbouring records are read together up to this size.
RANGE_BYTES = 4 << 20
#: Records are handed on when they have this size together.
BATCH_BYTES = 16 << 20
#: A record's headers end within this many bytes, and compressed records are unpacked in steps of it.
_STEP = 1 << 16
_RECORD = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def _open(uri: str):
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


# Reading


@dataclass(frozen=True)
class Member:
    name: str
    start: int
    size: int


def _zip64_sizes(extra: bytes, values: list[int]) -> list[int]:
    """``values`` with each one that is all ones replaced by its 64-bit value from the extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def stored_members(file) -> list[Member]:
    """The members of a ZIP file that are stored without compression, with where their bytes lie."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    n, length, start = struct.unpack_from("<10xHII", tail, end)
    if n == 0xFFFF or 0xFFFFFFFF in (length, start):
        (wide_end,) = struct.unpack("<8xQ4x", file.read_at(20, tail_at + end - 20))
        n, length, start = struct.unpack("<32xQQQ", file.read_at(56, wide_end))
    directory, at, members = file.read_at(length, start), 0, []
    for _ in range(n):
        method, packed, full, name_size, extra_size, note_size, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8", "replace")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        full, packed, header = _zip64_sizes(extra, [full, packed, header])
        if method == 0:
            local_name, local_extra = struct.unpack("<26xHH", file.read_at(30, header))
            members.append(Member(name, header + 30 + local_name + local_extra, packed))
        at += 46 + name_size + extra_size + note_size
    return members


def record_ranges(uri: str) -> Iterator[tuple[int, int]]:
    """Byte ranges that together hold all archives of a package, each of whole records.

    Indexes only tell where records begin, so records that they leave out are read too.
    """
    with _open(uri) as file:
        members = stored_members(file)
        archives = {m.name.rsplit("/", 1)[-1]: m for m in members if re.search(r"\.warc(\.gz)?$", m.name)}
        begins: dict[str, set[int]] = {name: set() for name in archives}
        for index in (m for m in members if re.search(r"\.cdxj?(\.gz)?$", m.name)):
            lines = file.read_at(index.size, index.start)
            for line in (gzip.decompress(lines) if index.name.endswith(".gz") else lines).splitlines():
                entry = json.loads(line[line.index(b"{") :]) if b"{" in line else {}
                begins.get(entry.get("filename", "").rsplit("/", 1)[-1], set()).add(int(entry.get("offset", 0)))
    for name, member in archives.items():
        start = end = 0
        for begin in [*sorted(begins[name]), member.size]:
            if begin - start > RANGE_BYTES and end > start:
                yield member.start + start, end - start
                start = end
            end = begin
        if end > start:
            yield member.start + start, end - start


class _Range:
    """A byte range of a file, read from front to back in pieces."""

    def __init__(self, file, start: int, size: int):
        self.file, self.next, self.end = file, start, start + size
        self.held, self.at = b"", 0

    def peek(self, size: int) -> bytes:
        """The next ``size`` bytes, or fewer at the end of the range."""
        missing = size - (len(self.held) - self.at)
        if missing > 0 and self.next < self.end:
            more = self.file.read_at(min(max(missing, RANGE_BYTES), self.end - self.next), self.next)
            self.held, self.at, self.next = self.held[self.at :] + more, 0, self.next + len(more)
        return self.held[self.at : self.at + size]

    def take(self, size: int) -> bytes:
        taken = self.peek(size)
        if len(taken) < size:
            raise ValueError("an archive ends within a record")
        self.at += size
        return taken


def split_records(data: _Range) -> Iterator[bytes]:
    """The records of a range: gzip members, or one record after the other if not compressed."""
    while start := data.peek(2):
        if start == b"\x1f\x8b":
            unpack, parts = zlib.decompressobj(31), []
            while not unpack.eof:
                step = data.peek(_STEP) or data.take(1)
                parts.append(unpack.decompress(step))
                data.take(len(step) - len(unpack.unused_data))
            yield b"".join(parts)
        elif start in (b"\r\n", b"\n"):
            data.take(len(start))
        else:
            head = data.peek(_STEP)
            length = re.search(rb"(?im)^content-length:\s*(\d+)", head[: head.find(b"\r\n\r\n") + 2])
            if length is None:
                raise ValueError("a record has no content length")
            yield data.take(head.index(b"\r\n\r\n") + 4 + int(length[1]))


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in block.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def _bare(record_id: str | None) -> str | None:
    return record_id.strip("<> ") if record_id else None


def parse_record(record: bytes) -> tuple:
    """A WARC record as a row: see ``read_records``."""
    head, _, block = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    kind, payload, http = warc["warc-type"].lower(), block[: int(warc["content-length"])], b""
    if warc.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    method, _, stated = warc.get("warc-payload-digest", "").rpartition(":")
    size = len(payload)
    if kind == "revisit":
        size, payload, digest = int(_headers(http).get("content-length", 0)), None, stated or None
    else:
        digest = payload_digest(payload)
        if method.lower() == "sha1" and stated.upper() != digest:
            raise ValueError(f"payload of {warc['warc-record-id']} does not match its digest")
    return _bare(warc["warc-record-id"]), warc.get("warc-target-uri"), kind, _bare(warc.get("warc-refers-to")), digest, size, payload


def read_records(packages: DataFrame) -> DataFrame:
    """The records of ZIP packages, whose URIs are in the column ``package``.

    Returns ``record_id`` (a URI), ``url``, ``record_type`` (response, revisit, warcinfo and so on),
    ``refers_to`` (the record that holds a revisit's payload), ``payload_digest`` (base-32 SHA-1),
    ``payload_bytes`` (of the full payload, also for revisits) and ``payload`` (null for revisits; of records
    that are no HTTP messages, the whole content).  A payload that does not match the SHA-1 digest
    of its record is an error; records without one are read all the same.
    """

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["package"].to_pylist():
                rows = [{"package": uri, "start": a, "size": n} for a, n in record_ranges(uri)]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _RECORD.split(", ")]
        kinds = [*[pa.string()] * 5, pa.int64(), pa.binary()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for place in batch.to_pylist():
                with _open(place["package"]) as file:
                    rows, size = [], 0
                    for record in split_records(_Range(file, place["start"], place["size"])):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size >= BATCH_BYTES:
                            yield table(rows)
                            rows, size = [], 0
                    if rows:
                        yield table(rows)

    ranges = packages.select("package").mapInArrow(locate, "package string, start bigint, size bigint")
    spread = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(spread, "package", "start").mapInArrow(read, _RECORD)


# Writing


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(number: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = refers_to is not None
    block = http.encode() + (b"" if revisit else payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:record:{number}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:record:{refers_to}>",
        ]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _save(folder: str, records: list[tuple[str, bytes]], date: str) -> str:
    """Write one package of ``(url, record)`` under a name of its own and return its URI."""
    system, path = fs.FileSystem.from_uri(folder)
    name, at, index = f"{uuid.uuid4().hex}.wacz", 0, []
    for url, data in records:
        place = {"url": url, "filename": "data.warc.gz", "offset": at, "length": len(data)}
        index.append(f"{url} {re.sub(r'[^0-9]', '', date)} {json.dumps(place)}\n")
        at += len(data)
    package = io.BytesIO()
    with zipfile.ZipFile(package, "w", zipfile.ZIP_STORED) as out:
        out.writestr("archive/data.warc.gz", b"".join(data for _, data in records))
        out.writestr("indexes/index.cdx.gz", gzip.compress("".join(index).encode(), mtime=0))
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{name}") as file:
        file.write(package.getbuffer())
    return f"{folder}/{name}"


def write_packages(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    folder: str | None = None,
    date: str = "1970-01-01T00:00:00Z",
    revisit_bytes: int = 0,
) -> DataFrame:
    """Write pages as ZIP packages to ``folder`` (default: a new one in the shared folder).

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the smallest id keeps the
    payload and the others refer to it.  Null payloads and URLs are empty.  Ids are whole numbers and
    unique.  Returns the URIs of the packages as ``package``; files that a failed attempt of a task
    left behind are not among them.
    """
    spark: SparkSession = pages.sparkSession
    folder = folder or job_dir(spark, "web-archives")
    url = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"\s", "%20")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).alias("_id"), url.alias("_url"), payload.alias("_payload"))
    digests = stored(pages.where(F.length("_payload") >= revisit_bytes).select("_id", F.sha1("_payload").alias("_sha1")), "page-digests")
    firsts = digests.groupBy("_sha1").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    revisits = digests.join(firsts.where("_n > 1"), "_sha1").where("_id <> _first").select("_id", "_first")

    def save(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("_id", "_url", "_payload", "_first"))):
                number, target, content, first = (value.as_py() for value in row)
                records.append((target, _record(number, target, content, first, date)))
                size += len(records[-1][1])
                if size >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_pydict({"package": [_save(folder, records, date)]})
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"package": [_save(folder, records, date)]})

    return stored(pages.join(revisits, "_id", "left").mapInArrow(save, "package string"), "web-packages")
