"""Web archives: a writer that stores equal payloads once, and a reader that survives damage.

Every record is a gzip member of its own. Of pages with equal payloads, the one with the largest
key is stored as a response and the others as revisits that refer to it.

The reader checks each member's compression, its version line and its length. After a failed
check it searches for the next valid member, or the next version line in uncompressed archives,
goes on from there, and reports the bytes it passed over as a quarantined gap.

Defined results: a null payload is an empty one; null and odd addresses are kept percent-encoded;
of repeated keys with equal payloads one is the response. No pages give no archives.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.files import located, new_file
from lapsewise.llm.storage import stored
from lapsewise.session import new_run_folder

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
VERSION = b"WARC/1.1\r\n"
MEMBER = b"\x1f\x8b\x08"
KEY = "urn:page:"
SAFE = "!#$%&'()*+,/:;=?@[]~"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(key: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header with the full length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{KEY}{quote(key)}>",
            "WARC-Date": date, "WARC-Target-URI": quote(url or "", safe=SAFE),
            "Content-Type": "application/http; msgtype=response",
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{KEY}{quote(refers_to)}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head["Content-Length"] = str(len(block))
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write all pages to archives and return their ``path``, one row per file.

    Only files of tasks that Spark committed are listed; what a lost task left is never read.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).alias("payload"))
    digest = F.sha2(F.col("payload").cast("binary"), 256)
    # Stored, so that the join sees plain tables and a very common payload is split over tasks.
    first = stored(rows.groupBy(digest.alias("digest")).agg(F.max("page_id").alias("first"),
                                                            F.count(F.lit(1)).alias("pages")).where("pages > 1"),
                   "warc-payloads")
    placed = rows.withColumn("digest", digest).join(first, "digest", "left").select(
        F.col("page_id").cast("string").alias("key"), "url", "payload",
        F.when(F.col("first") != F.col("page_id"), F.col("first").cast("string")).alias("refers_to"))
    folder = f"{new_run_folder(pages.sparkSession, 'warc')}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, size, paths = None, 0, []
        for batch in batches:
            for key, url, payload, refers_to in zip(*batch.columns):
                if stream is None or size > ARCHIVE_BYTES:
                    if stream:
                        stream.close()
                    (stream, path), size = new_file(folder, ".warc.gz"), 0
                    paths.append(path)
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                record = record_bytes(key.as_py() or "", url.as_py(), payload.as_py().encode(), refers_to.as_py(), date)
                size += stream.write(packer.compress(record) + packer.flush())
        if stream:
            stream.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return stored(placed.mapInArrow(write, "path string"), "warc-files")


class _Window:
    """A file seen through a buffer that grows only as far as a record needs."""

    def __init__(self, stream):
        self.stream, self.data, self.start, self.ended = stream, b"", 0, False

    def more(self) -> bool:
        new = b"" if self.ended else self.stream.read(READ_BYTES)
        self.ended = not new
        self.data += new
        return bool(new)

    def skip(self, count: int) -> None:
        self.data, self.start = self.data[count:], self.start + count


def _member(window: _Window) -> tuple[bytes, int] | None:
    """Content and packed length of the gzip member at the window's start."""
    unpack, parts, at = zlib.decompressobj(31), [], 0
    try:
        while not unpack.eof:
            if at == len(window.data) and not window.more():
                return None
            piece = window.data[at:at + READ_BYTES]
            parts.append(unpack.decompress(piece))
            at += len(piece)
            if parts[0] and not parts[0].startswith(b"WARC/"[:len(parts[0])]):
                return None
    except zlib.error:
        return None
    return b"".join(parts), at - len(unpack.unused_data)


def _parsed(data: bytes) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and length of the record at the start of ``data``, if it is whole."""
    end = data.find(b"\r\n\r\n")
    if end < 0 or not re.match(rb"WARC/\d\.\d\r\n", data):
        return None
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not head.get("content-length", "").isdecimal():
        return None
    stop = end + 4 + int(head["content-length"])
    return (head, data[end + 4:stop], stop + 4) if data[stop:stop + 4] == b"\r\n\r\n" else None


def _plain(window: _Window) -> tuple[tuple[dict[str, str], bytes, int], int] | None:
    """The uncompressed record at the window's start."""
    while b"\r\n\r\n" not in window.data[:1 << 20] and len(window.data) < 1 << 20 and window.more():
        pass
    length = re.match(rb"WARC/\d\.\d\r\n(?:[^\r\n]+\r\n)*?content-length:\s*(\d+)", window.data, re.IGNORECASE)
    if not length:
        return None
    needed = window.data.find(b"\r\n\r\n") + 8 + int(length[1])
    while len(window.data) < needed and window.more():
        pass
    record = _parsed(window.data[:needed])
    return (record, record[2]) if record else None


def salvage(stream) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """(start, end, headers, block) of every record; headers are None for a gap that was passed over."""
    window, lost = _Window(stream), None
    while window.data or window.more():
        found = None
        while len(window.data) < len(MEMBER) + 2 and window.more():
            pass
        if window.data.startswith(MEMBER):
            member = _member(window)
            record = _parsed(member[0]) if member else None
            found = (record, member[1]) if record else None
        elif window.data.startswith(b"WARC/"):
            found = _plain(window)
        if found:
            if lost is not None:
                yield lost, window.start, None, b""
                lost = None
            (head, block, _), size = found
            yield window.start, window.start + size, head, block
            window.skip(size)
            continue
        lost = window.start if lost is None else lost
        following = [at for mark in (MEMBER, b"WARC/") if (at := window.data.find(mark, 1)) > 0]
        window.skip(min(following, default=max(1, len(window.data) - len(b"WARC/") + 1)))
    if lost is not None:
        yield lost, window.start, None, b""


def read_archives(files: DataFrame) -> DataFrame:
    """Records and gaps of all archives named in ``path``; a payload that does not match its digest is a gap.

    Columns: path, start, end, record_type ('gap' for quarantined bytes), page_id (text), url,
    payload, payload_bytes, payload_digest (both of the full payload) and refers_to (text).
    """
    schema = ("path string, start bigint, end bigint, record_type string, page_id string, url string, payload binary, "
              "payload_bytes bigint, payload_digest string, refers_to string")
    names = [c.split()[0] for c in schema.split(", ")]
    key = lambda value: (unquote(value.strip("<>").removeprefix(KEY)) or None) if value else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = located(path)
                with system.open_input_stream(name, compression=None) as stream:
                    rows, held = [], 0
                    for start, end, head, block in salvage(stream):
                        if head is None:
                            rows.append((path, start, end, "gap") + (None,) * 6)
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind = head.get("warc-type")
                        full = re.search(rb"content-length:\s*(\d+)", http, re.IGNORECASE)
                        revisit = kind == "revisit"
                        digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
                        if not revisit and digest and digest != payload_digest(payload):
                            rows.append((path, start, end, "gap") + (None,) * 6)
                            continue
                        rows.append((path, start, end, kind, key(head.get("warc-record-id")),
                                     unquote(head.get("warc-target-uri", "")), None if revisit else payload,
                                     int(full[1]) if revisit and full else len(payload),
                                     digest if revisit else digest or payload_digest(payload), key(head.get("warc-refers-to"))))
                        held += len(block)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=arrow)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=arrow)

    arrow = pa.schema([(n, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]])
                       for n, c in zip(names, schema.split(", "))])
    tasks = max(1, files.count())  # the rows are short, but each stands for an archive to read
    return files.select("path").repartitionByRange(tasks, "path").mapInArrow(read, schema)
