"""Write pages as WARC archives, and read archives back even when parts are damaged.

The reader checks each record. Where a check fails it looks for the next gzip member
or version line that starts a valid record, inside a member as well, goes on from there,
and reports the bytes it passed over.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import corpus_table
from roadlens.session import new_run_dir

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
HEAD_END = b"\r\n\r\n"
PAGE_URN = "urn:page:"
#: Records with smaller payloads are stored whole even when an equal one exists.
MIN_REVISIT_BYTES = 1000
#: Bytes that are decompressed at once.
CHUNK = 1 << 16
#: Records of an archive file; a reader holds one file at a time.
FILE_RECORDS = 20_000

RECORD_SCHEMA = ("path string, start long, end long, damaged boolean, record_type string, record_id string, "
                 "target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary, "
                 "member_start long, member_end long")


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """A response record, or a revisit record (headers only) if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    target = re.sub(r"[\r\n]+", " ", url or "")
    head = [f"WARC/1.1\r\nWARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: {_digest(payload)}",
            f"WARC-Block-Digest: {_digest(block)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + HEAD_END + block + HEAD_END


def _members(batches: Iterator[pd.DataFrame], date: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for page, url, payload, refers in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"]):
            member = gzip.compress(warc_record(
                PAGE_URN + page, url, bytes(payload), date, None if refers is None else PAGE_URN + refers), 6, mtime=0)
            if member[-1]:  # a record of 16 MB or more: an empty member ends with the zero that closes each row
                member += gzip.compress(b"", mtime=0)
            out.append(member[:-1])
        yield pd.DataFrame({"member": out})


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a gzip member per row of ``pages`` (page_id, url, html) to archive files in ``path``.

    The payload is the html in UTF-8; null is empty. Of rows with equal payloads of at
    least ``min_revisit_bytes``, the one with the largest page_id is a response and the
    others revisit it. Rows with a null page_id are always responses; repeated rows with
    the largest id are all responses.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(shared, "digest", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "payload",
        F.when(F.col("page_id") != F.col("first_id"), F.col("first_id").cast("string")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = rows.mapInPandas(lambda batches: _members(batches, date), "member binary")
    # a text row may hold any bytes; each member's last byte, a zero, is written as the row's end
    members.select(F.col("member").cast("string")).write.option("lineSep", "\x00").option(
        "maxRecordsPerFile", FILE_RECORDS).text(path)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes, start: int, confirmed: bool = False) -> tuple[dict, int] | None:
    """The record at ``start`` of ``data`` and its end, or None if any check fails.

    With ``confirmed``, a record without a SHA-1 digest of its content fails too.
    """
    if not VERSION.match(data, start) or (head_end := data.find(HEAD_END, start)) < 0:
        return None
    head = _headers(data[start:head_end])
    length = head.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return None
    begin = head_end + 4
    end = begin + int(length)
    if data[end:end + 4] != HEAD_END:
        return None
    block = data[begin:end]
    if (said := head.get("warc-block-digest", "")).startswith("sha1:") and said != _digest(block):
        return None
    record = {"record_type": head.get("warc-type"), "record_id": head.get("warc-record-id", "").strip("<>"),
              "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to", "").strip("<>") or None}
    payload = block
    size = len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(HEAD_END)
        stated = _headers(http).get("content-length", "")
        revisit = record["record_type"] == "revisit"
        size = int(stated) if revisit and stated.isascii() and stated.isdigit() else len(payload)
    digest = head.get("warc-payload-digest", "")
    if confirmed and not said.startswith("sha1:") and (record["record_type"] == "revisit" or not digest.startswith("sha1:")):
        return None
    if record["record_type"] != "revisit":
        if digest.startswith("sha1:") and digest != _digest(payload):
            return None
        digest = _digest(payload)
    return record | {"payload_bytes": size, "payload": payload,
                     "payload_digest": base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None}, end + 4


def _inflated(data: bytes, start: int) -> tuple[bytes, int | None, bool]:
    """The content of the gzip member at ``start``, its end, and whether it is corrupt.

    Of a member that is cut off or corrupt, the content is what comes before; the end is None.
    """
    unzip, parts = zlib.decompressobj(31), []
    try:
        # in steps, as the decompressor copies what follows the member
        for at in range(start, len(data), CHUNK):
            parts.append(unzip.decompress(memoryview(data)[at:at + CHUNK]))
            if unzip.eof:
                return b"".join(parts), min(at + CHUNK, len(data)) - len(unzip.unused_data), False
        return b"".join(parts), None, False
    except zlib.error:
        pass
    unzip, parts = zlib.decompressobj(31), []
    for at in range(start, len(data), CHUNK):
        before = unzip.copy()
        try:
            parts.append(unzip.decompress(data[at:at + CHUNK]))
        except zlib.error:
            try:
                for i in range(at, at + CHUNK):
                    parts.append(before.decompress(data[i:i + 1]))
            except zlib.error:
                break
    return b"".join(parts), None, True


def _member_records(data: bytes, start: int) -> tuple[list[dict], int] | None:
    """The valid records of the gzip member at ``start``, the gaps between them, and where to go on.

    That is the member's end or, if it is damaged, the place where its last valid record ends.
    In a corrupt member only records that a digest confirms are valid.
    """
    content, end, corrupt = _inflated(data, start)
    rows, at, good = [], 0, 0
    while at < len(content):
        found = parse_record(content, at, corrupt)
        if found is None:
            later = VERSION.search(content, at + 1)
            at = later.start() if later else len(content)
            continue
        if good < at:
            rows.append({"damaged": True, "member_start": good, "member_end": at})
        rows.append(found[0] | {"damaged": False, "member_start": at, "member_end": found[1]})
        at = good = found[1]
    if not rows:
        return ([], end) if end and not content else None
    if end is None:
        unzip = zlib.decompressobj(31)
        unzip.decompress(memoryview(data)[start:], good - 1)  # one less, to stop before what is damaged
        return rows, len(data) - len(unzip.unconsumed_tail)
    if good < len(content):
        rows.append({"damaged": True, "member_start": good, "member_end": len(content)})
    return rows, end


def _next_records(data: bytes, start: int) -> tuple[list[dict], int] | None:
    """The records and gaps of the member, or the plain record, at ``start``, and where to go on."""
    if data.startswith(MEMBER, start):
        return _member_records(data, start)
    found = parse_record(data, start)
    return found and ([found[0] | {"damaged": False}], found[1])


def salvage(data: bytes) -> Iterator[dict]:
    """Yield each valid record of an archive, and each damaged gap, in order.

    The two have start and end in bytes; a gap has ``damaged`` set. What lies in a gzip member
    also has member_start and member_end, its place in the decompressed content.
    """
    at, good = 0, 0
    starts = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
    while at < len(data):
        found = _next_records(data, at)
        if found is None:
            later = starts.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if good < at:
            yield {"start": good, "end": at, "damaged": True}
        rows, end = found
        for row in rows:
            yield row | {"start": at, "end": end}
        at = good = end
    if good < len(data):
        yield {"start": good, "end": len(data), "damaged": True}


def _salvage_files(batches: Iterator[pd.DataFrame], payloads: bool) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows, held = [], 0
            for record in salvage(bytes(content)):
                if not payloads:
                    record.pop("payload", None)
                rows.append(record | {"path": path})
                held += len(record.get("payload") or b"") + 500
                if held > 16 << 20:
                    yield pd.DataFrame(rows, columns=names).astype(object).where(lambda x: x.notna(), None)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names).astype(object).where(lambda x: x.notna(), None)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read every valid record of the archive files in ``path``, plain or gzipped.

    Returns RECORD_SCHEMA. Rows with ``damaged`` name a file's bytes ``start`` to ``end``
    that hold no valid record, or the part ``member_start`` to ``member_end`` of the
    decompressed gzip member there. ``payload_digest`` is a hex SHA-1. A task holds one
    archive file at a time (up to 2 GB). ``payloads=False`` leaves the contents out.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(lambda batches: _salvage_files(batches, payloads), RECORD_SCHEMA)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold: a row per page."""
    path = new_run_dir(spark, "warc")
    write_warc(corpus_table(spark, base_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, PAGE_URN + "(-?[0-9]+)", 1)
    number = lambda name: F.when(page(name) != "", page(name).cast("long"))
    return read_warc(spark, path, payloads=False).where("not damaged").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
