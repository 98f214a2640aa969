"""Zstandard-compressed WARC archives of web pages, written and read by Spark tasks.

An archive starts with a skippable frame that holds its dictionary, and every record after it
is a frame of its own. A damaged record therefore costs only itself, and a reader needs
nothing but the archive. Payloads that repeat are stored once; the other records of that
payload are revisits, which name the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldboard.llm.storage import stored

#: Payloads of at least so many bytes are stored once.
MIN_REVISIT_BYTES = 1000
#: An archive is closed once it is as large as this.
ARCHIVE_BYTES = 64 << 20
#: Dictionaries are trained on the first records of each archive, up to this size.
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 64 << 10

_DICTIONARY = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_FRAME = struct.pack("<I", 0xFD2FB528)
_STEP = 16 << 10
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = (
    "archive string, offset long, record_type string, page_id string, refers_to string, url string, "
    "payload_digest string, payload_bytes long, payload binary, error string"
)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Digest, size and revisited page of every page: ``page_id, url, html, payload_digest, payload_bytes, refers_to``.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, that with the largest id is
    stored and the others refer to it. Rows that repeat both its id and payload are stored too,
    as a record cannot revisit its own id. A null ``html`` is an empty payload; a page without
    id refers to others, but none refers to it. Further columns are left out.
    """
    body = F.coalesce("html", F.lit(""))
    sized = pages.select(
        "page_id", "url", body.alias("html"), F.sha1(body.cast("binary")).alias("payload_digest"),
        F.octet_length(body).cast("long").alias("payload_bytes"),
    )
    large = F.col("payload_bytes") >= MIN_REVISIT_BYTES
    repeated = (
        sized.where(large).groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.max("page_id").alias("newest"), F.count("*").alias("copies")).where("copies > 1 AND newest IS NOT NULL")
    )
    matched = sized.join(
        stored(repeated.drop("copies"), "web_archives"), large & (F.col("payload_digest") == F.col("digest")), "left"
    )
    other = ~F.col("newest").eqNullSafe(F.col("page_id"))
    return matched.select(*sized.columns, F.when(other, F.col("newest")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) as archives of one record a page to the new folder ``path``.

    Control characters and blanks in an address are written as %XX. Rows without an address
    have no target header. An empty table gives a folder without records.
    """
    marked = mark_revisits(pages).withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    packed = marked.mapInArrow(lambda batches: _packed(batches, archive_bytes), "archive binary")
    # A row of text is written as its bytes and a newline, and here every row is a file.
    packed.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``path``, one row each.

    ``record_type, page_id, refers_to, url`` are what the headers say; ids that
    ``write_archives`` did not give are whole record ids. ``payload`` is the content without HTTP headers (null if
    ``payloads`` is false), ``payload_digest`` its SHA-1 in hex, and ``payload_bytes`` its size;
    revisits carry the digest and size of the payload they stand for. ``error`` says what is
    wrong with a record: a frame that cannot be decoded, missing headers, or a length or digest
    that does not match. Reading goes on with the next frame.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(lambda batches: _unpacked(batches, payloads), _READ)


def _packed(batches: Iterator[pa.RecordBatch], archive_bytes: int) -> Iterator[pa.RecordBatch]:
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = (_record(page, date) for batch in batches for page in _rows(batch))
    while sample := _first(records, SAMPLE_BYTES):
        records = chain(sample, records)
        dictionary = _dictionary(sample)
        compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
        frames = [struct.pack("<II", _DICTIONARY, len(dictionary.as_bytes())), dictionary.as_bytes()]
        size = sum(map(len, frames))
        for record in records:
            frames.append(compress(record))
            size += len(frames[-1])
            if size >= archive_bytes:
                break
        # The newline that ends the row is the content of a last skippable frame of one byte.
        frames.append(struct.pack("<II", _SKIPPABLE[0], 1))
        yield pa.record_batch([pa.array([b"".join(frames)], pa.binary())], ["archive"])


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(0, batch.num_rows, 100):
        yield from batch.slice(i, 100).to_pylist()


def _first(records: Iterator[bytes], size: int) -> list[bytes]:
    taken = []
    for record in records:
        taken.append(record)
        size -= len(record)
        if size <= 0:
            break
    return taken


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``sample``, or its first bytes where that is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=200, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _uri(page_id: str | None) -> str:
    return f"<urn:page:{_escaped(page_id or '')}>"


def _escaped(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def _record(page: dict, date: str) -> bytes:
    payload = page["html"].encode()
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _uri(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escaped(page["url"]) if page["url"] else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["payload_digest"])).decode(),
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": _uri(page["refers_to"]) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _unpacked(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in _READ.split(", ")])
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows, size = [], 0
            for offset, record, error in _frames(memoryview(content.as_buffer())):
                row = _parsed(record) if error is None else {"error": error}
                size += len(row.get("payload") or b"") if payloads else 100
                rows.append(row | {"archive": path, "offset": offset} | ({} if payloads else {"payload": None}))
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def _frames(archive: memoryview) -> Iterator[tuple[int, bytes, str | None]]:
    """Offset, content and error of every frame with content."""
    at, dictionary = 0, None
    while at < len(archive):
        magic = int.from_bytes(archive[at : at + 4], "little")
        if magic in _SKIPPABLE and at + 8 <= len(archive):
            end = at + 8 + int.from_bytes(archive[at + 4 : at + 8], "little")
            if at == 0 and magic == _DICTIONARY:
                data = bytes(archive[8:end])
                if data.startswith(_FRAME):
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                dictionary = zstandard.ZstdCompressionDict(data)
            at = end
            continue
        record, end, error = _decoded(archive, at, dictionary)
        yield at, record, error
        at = end


def _decoded(archive: memoryview, at: int, dictionary: zstandard.ZstdCompressionDict | None) -> tuple[bytes, int, str | None]:
    """Content, end and error of the frame at ``at``; a broken one ends where the next frame starts."""
    frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
    parts, end = [], at
    try:
        while end < len(archive) and not frame.eof:
            step = archive[end : end + _STEP]
            parts.append(frame.decompress(step))
            end += len(step)
        if frame.eof:
            return b"".join(parts), end - len(frame.unused_data), None
        error = "the frame has no end"
    except zstandard.ZstdError as problem:
        error = str(problem)
    end = at + 4
    while end < len(archive):
        found = bytes(archive[end : end + _STEP + 3]).find(_FRAME)
        if found >= 0:
            return b"", end + found, error
        end += _STEP
    return b"", len(archive), error


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(uri: str | None) -> str | None:
    if uri is None:
        return None
    return uri.removeprefix("<urn:page:").removesuffix(">") or None if uri.startswith("<urn:page:") else uri


def _hex(digest: str | None) -> str | None:
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1" or not re.fullmatch("[0-9a-fA-F]{40}|[A-Z2-7a-z]{32}", value):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def _parsed(record: bytes) -> dict:
    """The fields of one record, with ``error`` where it breaks the format."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    if not (gap and head.startswith(b"WARC/1.")):
        return {"error": "no WARC header"}
    headers = _headers(head)
    row = {
        "record_type": headers.get("warc-type"), "page_id": _page(headers.get("warc-record-id")),
        "refers_to": _page(headers.get("warc-refers-to")), "url": headers.get("warc-target-uri"),
        "payload_digest": _hex(headers.get("warc-payload-digest")),
    }
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if not headers.get(name)]
    if missing:
        return row | {"error": "missing " + ", ".join(missing)}
    if headers["content-length"] != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        return row | {"error": "the record is not as long as its header says"}
    payload, size = rest[:-4], None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _headers(http).get("content-length")
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": int(size) if size and size.isdecimal() else None}
    digest = hashlib.sha1(payload).hexdigest()
    wrong = row["payload_digest"] not in (None, digest)
    return row | {
        "payload": payload, "payload_bytes": len(payload), "payload_digest": digest,
        "error": "the payload does not match its digest" if wrong else None,
    }
