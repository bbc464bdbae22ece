"""Web pages written as WARC archives, and a reader that salvages damaged ones.

The writer is Spark's text writer: a record is its header and block, and the blank lines
that end it are the line separator.  The reader checks every record; where one fails, it
searches for the next gzip member or version line that holds a valid record and reports
the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadtime.llm.common import stored, table
from roadtime.session import scratch_path

LINE, END = "\r\n", "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
GZIP = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
SCHEMA = ("path string, first_byte long, end_byte long, problem string, record_type string, record_id string, uri string, "
          "payload_digest string, payload_bytes long, refers_to string, payload binary")


def digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes."""
    sha, letters = F.sha1(payload), []
    for k in range(8):
        bits = F.conv(F.substring(sha, 5 * k + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_warc(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0, file_records: int = 10_000) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` into new archives below ``path``.

    Among equal payloads of at least ``least_bytes`` bytes the page with the largest
    ``page_id`` is a response and the others revisit it; smaller payloads are all
    responses.  A null payload is empty; line breaks in a URL are dropped.  A file holds
    at most ``file_records`` records, so a reader needs memory for one such file only.
    """
    pages = pages.select(F.col("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", digest(F.col("html"))).withColumn("size", F.octet_length("html"))
    last = stored(pages.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("times"))
                  .where("times > 1").select("digest", "last"), "repeated-payloads")
    rows = pages.join(last, "digest", "left")
    revisit = F.coalesce((F.col("size") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("last")), F.lit(False)) & F.col("last").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("size"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat_ws(
        LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))), F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")), F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("last")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    rows.select(F.concat(header, F.lit(END), block).alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", file_records).text(path)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(b":", 1) for line in head.split(b"\r\n") if b":" in line)
    return {k.decode("latin-1").lower(): v.strip().decode("utf-8", "replace") for k, v in pairs}


def _agrees(stated: str, payload: bytes) -> bool | None:
    """Whether a payload has the stated digest; None for algorithms and encodings not known here."""
    name, _, value = stated.rpartition(":")
    name = name.lower().replace("-", "") or "sha1"
    if name not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return None
    raw = hashlib.new(name, payload, usedforsecurity=False).digest()
    value = value.rstrip("=")
    for text, exact in ((raw.hex(), False), (base64.b32encode(raw).decode(), False), (base64.b64encode(raw).decode(), True),
                        (base64.urlsafe_b64encode(raw).decode(), True)):
        text = text.rstrip("=")
        if text == value or not exact and text.lower() == value.lower():
            return True
    return False if len(value) in (len(raw) * 2, -(-len(raw) * 8 // 5), -(-len(raw) * 8 // 6)) else None


def _record(data: bytes, at: int, proven: bool = False) -> tuple[int, dict] | str:
    """The end and contents of the record that starts at ``at``, or what is wrong with it.

    With ``proven``, a record also needs a digest that agrees.
    """
    if not VERSION.match(data, at):
        return "no version line"
    head_end = data.find(b"\r\n\r\n", at)
    fields = _fields(data[at:head_end]) if head_end > 0 else {}
    length = fields.get("content-length", "")
    if not length.isdecimal():
        return "no content length"
    start = head_end + 4
    end = start + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        return "no end after the content"
    block = data[start:end]
    http, found, payload = block.partition(b"\r\n\r\n")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = payload if is_http and found else block
    stated = fields.get("warc-payload-digest", "")
    kind = fields.get("warc-type")
    agrees = _agrees(stated, payload) if stated and kind != "revisit" else None
    if agrees is False:
        return "payload digest differs"
    if proven and not agrees:
        return "no digest to prove a record of a damaged gzip member"
    stated = stated.removeprefix("sha1:")
    size = _fields(http).get("content-length", "") if is_http else ""
    return end + 4, {
        "record_type": kind, "record_id": fields.get("warc-record-id"), "uri": fields.get("warc-target-uri"), "payload_digest": stated or None,
        "payload_bytes": int(size) if kind == "revisit" and size.isdecimal() else len(payload), "refers_to": fields.get("warc-refers-to"), "payload": payload}


def _member(data: bytes, at: int) -> tuple[int, bytes, str | None]:
    """Where the gzip member that starts at ``at`` ends, what it unpacks to, and what is wrong with it.

    A damaged member is unpacked as far as it can be read.
    """
    unpacker, plain, step = zlib.decompressobj(31), [], 1 << 16
    while at < len(data) and not unpacker.eof:
        before = unpacker.copy()
        try:
            plain.append(unpacker.decompress(data[at:at + step]))
            at += step
        except zlib.error as error:  # what this step unpacked is lost, so smaller steps lead up to the damage
            if step == 1:
                return at, b"".join(plain), str(error)
            unpacker, step = before, step // 2
    return min(at, len(data)) - len(unpacker.unused_data), b"".join(plain), None if unpacker.eof else "truncated gzip member"


def salvage(data: bytes, gzipped: bool = True, proven: bool = False) -> Iterator[dict]:
    """Valid records of an archive in order, and a row with ``problem`` for every run of bytes that holds none.

    What a gzip member unpacks to is searched in the same way; its records and gaps have
    the byte range of the member.  A damaged member is reported as a gap besides the
    records found in it, which must prove their digest unless the member is only cut short.
    """
    at, bad, problem, unpacked = 0, None, None, 0
    while at < len(data):
        if gzipped and data[at:at + 3] == GZIP:
            end, plain, wrong = _member(data, at)
            rows = list(salvage(plain, False, wrong not in (None, "truncated gzip member")))
            records = [row for row in rows if "problem" not in row]
            if records or not (plain or wrong):
                if bad is not None:
                    yield {"first_byte": bad, "end_byte": at, "problem": problem}
                    bad = None
                for row in records if wrong else rows:
                    yield {**row, "first_byte": at, "end_byte": end}
            if not wrong:
                if not records and plain and bad is None:
                    bad, problem = at, rows[0]["problem"]
                at = end
                continue
            found, unpacked = wrong, end if records else unpacked
        else:
            found = _record(data, at, proven)
        if isinstance(found, str):
            bad, problem = (at, found) if bad is None else (bad, problem)
            # Version lines within a member searched already are not read twice.
            nexts = [data.find(GZIP, at + 1) if gzipped else -1, data.find(b"WARC/1.", max(at + 1, unpacked))]
            at = min((n for n in nexts if n > 0), default=len(data))
            continue
        if bad is not None:
            yield {"first_byte": bad, "end_byte": at, "problem": problem}
            bad = None
        yield {"first_byte": at, "end_byte": found[0], **found[1]}
        at = found[0]
    if bad is not None:
        yield {"first_byte": bad, "end_byte": len(data), "problem": problem}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in SCHEMA.split(", "))])
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            rows = []
            for record in salvage(content.as_py()):
                rows.append({"path": path.as_py(), **record})
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, plain or gzipped, with byte ranges.

    Rows with a ``problem`` are quarantined gaps: bytes from ``first_byte`` to
    ``end_byte`` that hold no valid record, or a gzip member that lost some of its
    records.  Digests of unknown algorithms are not checked.  An empty file gives no rows.
    """
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_read, SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record after a round trip through archives."""
    folder = scratch_path(spark, "warc")
    write_warc(table(spark, data_dir, "pages"), folder)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_warc(spark, folder).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
