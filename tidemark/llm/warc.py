"""Web archives: writing pages as WARC records and salvaging records from damaged files.

Archives hold one gzip member per record.  Of equal payloads only the page with
the smallest id is stored (``response``); the others are ``revisit`` records that
name it.  Payloads under ``MIN_SHARED`` bytes are always stored.

The reader checks every record: member checksum, version line, length, digest.
After a failed check it looks for the next gzip member or version line that
begins a valid record, and reports the bytes in between as a gap.  Digests may be
MD5, SHA-1, SHA-256 or SHA-512, in hex or base32; others cannot be checked and pass.

A null payload counts as empty.  A page without an id is stored under the id
``none``.  Repeated rows give repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARED = 100
RECORDS_PER_FILE = 2000
MEMBER_BYTES = (1 << 24) - 1  # below this size a gzip member ends in a zero byte
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
HEAD_END = re.compile(rb"\r\n\r\n|WARC/1\.[01]\r\n")  # a blank line, or the next record where this one is cut off
RECORDS = ("path string, start long, end long, record_type string, page_id long, url string, "
           "refers_to long, payload_digest string, payload_bytes long, payload binary")


def with_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Payload, digest and, where an earlier page has the same payload, that page's id."""
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= MIN_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header only."""
    name = lambda i: f"<urn:page:{'none' if i is None else i}>"
    url = re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    content = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if refers_to is not None else payload)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{digest}",
            f"X-Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(content)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(refers_to)}"]
    return "\r\n".join([*head, "", ""]).encode() + content + b"\r\n\r\n"


def gzip_members(data: bytes, level: int = 3) -> bytes:
    """The record as one gzip member, or several if it is very long."""
    out = b""
    for at in range(0, len(data), MEMBER_BYTES):
        packer = zlib.compressobj(level, zlib.DEFLATED, 31)
        out += packer.compress(data[at:at + MEMBER_BYTES]) + packer.flush()
    return out


def write(pages: DataFrame, path: str, **columns: str) -> None:
    """Write pages as WARC files under ``path``, any file system Spark can write to.

    Every member ends in a zero byte (the top byte of its size), which is left to
    the text writer as its line separator, so the files hold plain members.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            members = [gzip_members(record(i, url, text.encode("utf-8"), digest, first))[:-1] for i, url, text, digest, first in rows]
            yield pa.record_batch([pa.array(members, pa.binary())], ["value"])

    (with_revisits(pages, **columns).mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _member(data: memoryview, at: int) -> tuple[bytes, int]:
    """The gzip member at ``at``, unpacked, and the position after it; ValueError if damaged."""
    unpacker, parts, begin = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof and at < len(data):
            parts.append(unpacker.decompress(data[at:at + 65536]))
            at += 65536
    except zlib.error as e:
        raise ValueError(f"damaged member at {begin}") from e
    if not unpacker.eof:
        raise ValueError(f"member at {begin} is cut off")
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data)


def _unchunked(payload: bytes) -> bytes:
    """The payload without the chunk sizes of HTTP's chunked transfer, as far as it has them."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]{1,8})[^\r\n]*\r\n").match(payload, at):
        at = size.end() + int(size[1], 16)
        parts.append(payload[size.end():at])
        at += 2
    return b"".join(parts)


def digest_fits(labelled: str, head: bytes, payload: bytes) -> bool:
    """Whether a payload has the digest ``algorithm:value``.

    Writers take the digest of a chunked payload with or without the chunk sizes.
    """
    name, _, value = labelled.partition(":")
    name, value = name.strip().lower().replace("-", ""), value.strip().rstrip("=")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return True

    def fits(content: bytes) -> bool:
        found = hashlib.new(name, content).digest()
        return value.lower() == found.hex() or value.upper() == base64.b32encode(found).decode().rstrip("=")

    chunked = re.search(rb"(?im)^transfer-encoding:.*chunked", head)
    return fits(payload) or bool(chunked and fits(_unchunked(payload)))


def parse(data: memoryview, at: int) -> tuple[dict, int]:
    """The record that begins at ``at`` and the position after it; ValueError if a check fails."""
    packed = bytes(data[at:at + 3]) == b"\x1f\x8b\x08"
    if packed:
        body, end = _member(data, at)
    else:
        line = VERSION.match(data, at)
        stop = HEAD_END.search(data, line.end()) if line else None
        body, end = bytes(data[at:stop.end()]) if stop else b"", at
    version, gap, rest = body.partition(b"\r\n")
    head, blank, _ = rest.partition(b"\r\n\r\n")
    if not re.fullmatch(rb"WARC/1\.[01]", version) or not blank:
        raise ValueError("no version line or header")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n") if ": " in line)
    if not re.fullmatch(r"[0-9]+", fields.get("Content-Length", "")):
        raise ValueError("no content length")
    first = len(version) + len(head) + 6
    last = first + int(fields["Content-Length"])
    if packed:
        while len(body) < last + 4 and end < len(data):
            more, end = _member(data, end)
            body += more
    else:
        body, end = bytes(data[at:at + last + 4]), at + last + 4
    if body[last:last + 4] != b"\r\n\r\n":
        raise ValueError("the length does not fit the record")
    http_head, _, payload = body[first:last].partition(b"\r\n\r\n")
    digest, kind = fields.get("WARC-Payload-Digest", ""), fields.get("WARC-Type")
    if kind == "response" and not digest_fits(digest, http_head, payload):
        raise ValueError("the payload does not match its digest")
    number = lambda key: int(m[1]) if (m := re.search(r":(-?[0-9]+)>$", fields.get(key, ""))) else None
    return {"record_type": kind, "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "refers_to": number("WARC-Refers-To"),
            "payload_digest": digest.removeprefix("sha256:"), "payload_bytes": int(fields.get("X-Payload-Length", len(payload))), "payload": payload}, end


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of a file in order, and a row without a type for every damaged gap."""
    view, at, damaged = memoryview(data), 0, None
    while at < len(data):
        try:
            found, end = parse(view, at)
        except ValueError:
            damaged = at if damaged is None else damaged
            later = START.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if damaged is not None:
            yield {"start": damaged, "end": at}
            damaged = None
        yield found | {"start": at, "end": end}
        at = end
    if damaged is not None:
        yield {"start": damaged, "end": len(data)}


def read(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``; a file is read by one task."""
    schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("record_type", pa.string()),
                        ("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                name, rows, size = batch.column(0)[i].as_py(), [], 0
                for found in salvage(batch.column(1)[i].as_py()):
                    rows.append(found | {"path": name, "payload": found.get("payload") if payloads else None})
                    size += len(rows[-1]["payload"] or b"") + 200
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(unpack, RECORDS)
