"""Web archives (WARC): one gzip member for each record, written and read in parallel."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.batches import slices, written

#: The first bytes of every gzip member that uses deflate.
MAGIC = b"\x1f\x8b\x08"
#: Payloads below this many bytes are stored each time.
SHARED_BYTES = 1000
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to=None) -> bytes:
    """A response record, or a revisit record (headers only) if ``refers_to`` names a page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>",
                                        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", shared_bytes: int = SHARED_BYTES) -> None:
    """Writes a record for each row to the folder ``path``, on any storage that Spark writes to.

    Of rows with equal payloads of at least ``shared_bytes`` bytes, the one with the largest
    id holds the payload (all of them, if that id repeats) and the others refer to it.  Null
    payloads are empty; a null id is written as an empty one and is never referred to.

    A gzip member ends with the upper byte of its length, which is zero below 16 MiB.
    Spark's text writer ends each row with a separator; with a zero byte as separator the
    rows are complete members and the files plain archives.  Behind a longer record comes an
    empty member, so that this holds for it too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "payload"):
            members = []
            for row in part.to_pylist():
                member = gzip.compress(record(**row), compresslevel=6, mtime=0)
                members.append((member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    rows = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
        F.encode(F.coalesce(F.col(payload_column), F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    largest = (rows.where(F.length("payload") >= shared_bytes).groupBy("digest")
               .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    linked = rows.join(largest, "digest", "left").withColumn(
        "refers_to", F.when(F.coalesce(F.col("page_id") < F.col("refers_to"), F.col("refers_to").isNotNull() & F.col("page_id").isNull()), F.col("refers_to")))
    members = linked.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def _inflated(member: bytes) -> tuple[bytes, bool]:
    """What a member holds so far, and whether it is whole; nothing if it is no member."""
    reader = zlib.decompressobj(31)
    try:
        return reader.decompress(member), reader.eof
    except zlib.error:
        return b"", False


def _starts_record(piece: bytes) -> bool:
    """Whether a piece behind the magic bytes starts a record: its header inflates to a WARC version."""
    reader = zlib.decompressobj(31)
    try:
        return reader.decompress(MAGIC + piece, 5) == b"WARC/"
    except zlib.error:
        return False


_FIELDS = "page_id string, url string, record_type string, payload binary, payload_bytes long, digest string, refers_to string"
_KINDS = dict(zip(("page_id", "url", "record_type", "payload", "payload_bytes", "digest", "refers_to", "file", "at", "n", "part"),
                  (*[pa.string()] * 3, pa.binary(), pa.int64(), *[pa.string()] * 3, *[pa.int64()] * 2, pa.binary())))


def parse_record(data: bytes, payloads: bool = True) -> tuple:
    """The columns of ``read_archive`` from an inflated record.

    Size and digest of a stored payload are taken from its bytes, those of a revisit from its headers.
    """
    head, _, body = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in re.findall(r"(?m)^([\w-]+): ?(.*?)\r?$", head.decode("utf-8", "replace"))}
    http, _, payload = body[: int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length: *(\d+)", http)
    name = lambda field: (re.search(r"<urn:page:(.*)>", fields.get(field, "")) or [None, None])[1] or None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields.get("warc-type") == "revisit"
    return (name("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-type"), payload if payloads and not revisit else None,
            int(stated[1]) if revisit and stated else len(payload), base64.b32decode(digest).hex() if revisit and digest else hashlib.sha1(payload).hexdigest(),
            name("warc-refers-to"))


def _batch(rows: list[tuple], width: int) -> pa.RecordBatch:
    names = list(_KINDS)[:width]
    return pa.RecordBatch.from_arrays([pa.array(c, _KINDS[n]) for c, n in zip(zip(*rows), names)], names)


def _records_of_ranges(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    """Records from pieces between magic bytes, and what is left at the edges of each byte range."""
    place, open_parts, started = (None, None), [], False

    def close(at_end: bool) -> list[tuple]:
        data = b"".join(open_parts)
        found, whole = _inflated(data) if started else (b"", False)
        open_parts.clear()
        if whole:
            return [(*parse_record(found, payloads), *[None] * 4)]
        # A record that breaks off before another one starts is damaged.
        return [(*[None] * 7, *place, int(started), data)] if data and (at_end or not started) else []

    for batch in slices(batches, "value"):
        rows = []
        for piece, *here in zip(*(batch.column(c).to_pylist() for c in ("value", "file", "at"))):
            if tuple(here) != place:
                rows += close(True)
                place, started = tuple(here), False
            if _starts_record(piece):
                rows += close(False)
                started = True
            if piece or open_parts:
                open_parts.append(MAGIC + piece)
        if rows:
            yield _batch(rows, 11)
    if rows := close(True):
        yield _batch(rows, 11)


def _records_of_edges(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    """Records that the parts at the edges of neighbouring ranges of a file make together."""
    for batch in batches:
        rows = []
        for parts in batch.column("parts").to_pylist():
            data = b""
            for part in (p["part"] for p in parts):
                data = part if _starts_record(part[len(MAGIC):]) else data + part if data else b""
                found, whole = _inflated(data) if data else (b"", False)
                if whole:
                    rows.append(parse_record(found, payloads))
                    data = b""
        if rows:
            yield _batch(rows, 7)


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the gzip archives under ``path``, which are split like text files.

    Returns ``page_id``, ``url``, ``record_type``, ``payload`` (null for revisits, or if not
    asked for), ``payload_bytes`` (of the full payload), ``digest`` (hexadecimal SHA-1) and
    ``refers_to``.  Damaged records are left out; an empty archive gives no rows.

    Each task scans its byte range for the gzip magic and owns the pieces that start in it.
    A piece starts a record if its header can be decoded.  The magic also occurs by chance
    inside compressed data, about once in 16 MiB; such a piece continues the record before
    it.  Where that record lies in another range, the parts at the edges are joined by file (``n`` is 0 for
    a part carried over from the range before).
    """
    pieces = (spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
              .select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_block_start").alias("at")))
    found = written(pieces.mapInArrow(lambda b: _records_of_ranges(b, payloads), f"{_FIELDS}, file string, at long, n long, part binary"), "records")
    lead = F.struct("at", "n", "part")
    edges = found.where("file is not null").groupBy("file").agg(F.sort_array(F.collect_list(lead)).alias("parts"))
    return found.where("file is null").drop("file", "at", "n", "part").unionByName(
        edges.select("parts").mapInArrow(lambda b: _records_of_edges(b, payloads), _FIELDS))
