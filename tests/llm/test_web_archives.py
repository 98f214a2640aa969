"""Archives of pages: round trips, repeated payloads and damaged records."""

from __future__ import annotations

import glob
import hashlib
import os
import uuid

import pytest
import zstandard

from foldboard.llm import web_archives
from foldboard.session import run_dir

LONG = "a page that others copy é " * 60
ROWS = [
    (1, "https://one.example/", LONG), (2, "https://two.example/ü p", LONG), (7, None, LONG), (7, None, LONG),
    (3, "https://three.example/\r\nWARC-Type: evil", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""),
    (8, "u", "x\r\n\r\nWARC/1.1\r\n\r\n" * 40_000), (None, "u", LONG), (None, "u", "no id"),
]
SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def archives(spark):
    path = run_dir(spark, "test_archives")
    web_archives.write_archives(spark.createDataFrame(ROWS, SCHEMA).repartition(2), path, archive_bytes=2000)
    return path


def test_every_page_comes_back(spark, archives):
    got = web_archives.read_archives(spark, archives).collect()
    expected = []
    for page_id, _, html in ROWS:
        body = (html or "").encode()
        newest = max((i for i, _, h in ROWS if h == html and i is not None), default=None)
        revisit = len(body) >= 1000 and page_id != newest
        expected.append((
            str(page_id or "") or None, "revisit" if revisit else "response", str(newest) if revisit else None,
            len(body), hashlib.sha1(body).hexdigest(), None if revisit else body, None,
        ))
    rows = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload), r.error) for r in got]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    urls = {r.page_id: r.url for r in got}
    assert urls["2"] == "https://two.example/ü%20p" and urls["7"] is None
    assert urls["3"] == "https://three.example/%0D%0AWARC-Type:%20evil"


def test_archives_are_plain_zstandard_files(archives):
    files = glob.glob(os.path.join(archives, "part-*"))
    assert len(files) > 2
    for name in files:
        with open(name, "rb") as f:
            content = f.read()
        size = int.from_bytes(content[4:8], "little")
        assert content[:4] == b"\x5d\x2a\x4d\x18"
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8 : 8 + size]))
        text = reader.stream_reader(content[8 + size :], read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")


def _record(headers: str, block: bytes) -> bytes:
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_damaged_records_cost_only_themselves(spark, tmp_path):
    pack = zstandard.ZstdCompressor(write_checksum=True).compress
    good = _record("WARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\ncontent-length: 2", b"ok")
    broken = bytearray(pack(good * 30))
    broken[-2] ^= 255  # deliberately corrupted for the test
    parts = [
        pack(good), bytes(broken), pack(good), pack(good[:-6] + b"longer\r\n\r\n"), pack(b"no header"),
        pack(_record("WARC-Type: resource\r\nContent-Length: 2", b"ok")),
        pack(good.replace(b"content-length", b"WARC-Payload-Digest: sha1:" + b"0" * 40 + b"\r\ncontent-length")), pack(good)[:-5],
    ]
    (tmp_path / f"{uuid.uuid4()}.warc.zst").write_bytes(b"".join(parts))
    got = web_archives.read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [r.error is None for r in got] == [True, False, True, False, False, False, False, False]
    assert got[0].page_id == "<urn:uuid:1>" and bytes(got[2].payload) == b"ok"
    assert got[5].error == "missing warc-record-id, warc-date"


def test_an_empty_table_has_no_records(spark):
    path = run_dir(spark, "test_archives")
    web_archives.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert web_archives.read_archives(spark, path).count() == 0
