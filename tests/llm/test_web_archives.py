"""Packages as other software writes them; all records are made up for the test."""

import gzip
import json
import tempfile
import uuid
import zipfile

import pytest

from aeroframe.llm import warc_zip
from aeroframe.llm.warc_zip import payload_digest, read_records

PAGE = b"<p>page</p>"


def _record(kind, content, **headers):
    name = f"urn:uuid:{uuid.uuid4()}"
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>"]
    lines += [f"{k.replace('_', '-')}: {v}" for k, v in headers.items()] + [f"Content-Length: {len(content)}"]
    return name, "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def _records(n):
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    kind = "application/http; msgtype=response"
    return [
        _record("warcinfo", b"software: other\r\n", Content_Type="application/warc-fields"),
        *(_record("response", http + PAGE + b"%d" % i, Content_Type=kind) for i in range(n)),
        _record("response", http + PAGE, Content_Type=kind, WARC_Payload_Digest=f"sha1:{payload_digest(PAGE)}"),
        _record("resource", b"a\r\n\r\nb", Content_Type="text/plain", WARC_Payload_Digest="sha256:00"),
    ]


def _package(spark, members):
    path = f"{tempfile.mkdtemp(prefix='aeroframe-case-')}/a.wacz"
    with zipfile.ZipFile(path, "w") as out:
        for name, data in members.items():
            out.writestr(name, data)
    return spark.createDataFrame([(f"file://{path}",)], "package string")


def _check(packages, records, n):
    rows = {r["record_id"]: r for r in read_records(packages).collect()}
    assert set(rows) == {name for name, _ in records}
    found = [rows[name] for name, _ in records]
    assert [r["record_type"] for r in found] == ["warcinfo", *["response"] * (n + 1), "resource"]
    assert [bytes(r["payload"]) for r in found[1:]] == [*(PAGE + b"%d" % i for i in range(n)), PAGE, b"a\r\n\r\nb"]
    assert all(r["payload_digest"] == payload_digest(bytes(r["payload"])) for r in found)


@pytest.mark.parametrize("packed", [True, False])
def test_archives_without_an_index(spark, packed):
    records = _records(300)
    data = b"".join(gzip.compress(r) if packed else r for _, r in records)
    _check(_package(spark, {f"archive/data.warc{'.gz' * packed}": data, "notes.txt": b"x"}), records, 300)


def test_an_index_that_leaves_records_out(spark, monkeypatch):
    monkeypatch.setattr(warc_zip, "RANGE_BYTES", 2000)
    records, at, lines = _records(60), 0, [b" CDX N b a"]
    packed = [gzip.compress(r) for _, r in records]
    for i, data in enumerate(packed):
        if i % 3 == 1:
            lines.append(b"com,x)/ 2024 " + json.dumps({"filename": "data.warc.gz", "offset": str(at), "length": len(data)}).encode())
        at += len(data)
    package = _package(spark, {"archive/data.warc.gz": b"".join(packed), "indexes/index.cdxj": b"\n".join(lines)})
    assert len(list(warc_zip.record_ranges(package.first()["package"]))) > 3
    _check(package, records, 60)


def test_directories_with_64_bit_places(spark, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    records = _records(5)
    members = {"first.txt": b"y" * 500, "archive/data.warc.gz": b"".join(gzip.compress(r) for _, r in records)}
    _check(_package(spark, members), records, 5)


def test_damaged_archives_are_errors(spark):
    whole = gzip.compress(_records(1)[1][1])
    wrong = _record("response", PAGE, WARC_Payload_Digest=f"sha1:{payload_digest(b'other')}")[1]
    for data, message in ((whole[:-20], "ends within a record"), (gzip.compress(wrong), "does not match")):
        with pytest.raises(Exception, match=message):
            read_records(_package(spark, {"data.warc.gz": data})).collect()
