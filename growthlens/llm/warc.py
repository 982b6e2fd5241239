"""WARC archives of web pages: a writer, and a reader that saves what it can from damaged files.

The writer puts each page into a gzip member of its own and stores equal payloads once:
the page with the smallest id becomes a response record, the others revisit records that
refer to it.  Rows that share the smallest id of a payload are all responses, and so are
pages whose payload only rows without an id share.  A null html counts as an empty payload.

The reader takes members and plain records one after another and checks each: the member's
checksum, the version line, the length, the payload's digest.  After a failed check it
searches for the next member or version line that passes, goes on there, and reports the
bytes between as a gap with the reason.  What a damaged member unpacks to before the error is
searched in the same way, so its valid records are returned too.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.frames import text_of
from growthlens.session import new_output_dir, table_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: What a gzip member or an uncompressed record begins with.
BEGINNING = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
READ_SCHEMA = ("archive string, start bigint, end bigint, problem string, record_type string, record_id string, "
               "refers_to string, uri string, payload_bytes bigint, payload_digest string, payload binary")
_EMPTY_MEMBER = zlib.compressobj(1, zlib.DEFLATED, 31).flush()


class Damaged(ValueError):
    """A record or member that fails a check."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which has the payload's headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
              f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if uri:
        plain = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)
        fields.append(f"WARC-Target-URI: {plain}")
    if refers_to:
        fields += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def member(content: bytes, level: int = 4) -> bytes:
    """``content`` as gzip data that end in a zero byte.

    The last byte of a member is the high byte of its length, zero below 16 MiB; behind a
    larger one comes an empty member.
    """
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    packed = packer.compress(content) + packer.flush()
    return packed if packed[-1] == 0 else packed + _EMPTY_MEMBER


def write_archives(pages: DataFrame, path: str, revisit_from_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write (page_id, url, html) as WARC files under ``path``.

    Equal payloads of fewer than ``revisit_from_bytes`` bytes are stored each time.
    """
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"),
                        text_of("html").cast("binary").alias("payload")).withColumn("sha1", F.sha1("payload"))
    firsts = (rows.where(F.octet_length("payload") >= revisit_from_bytes).groupBy("sha1")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    joined = rows.join(firsts.select("sha1", "first"), "sha1", "left").select(
        "page_id", "url", "payload", "sha1",
        F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("first"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c) for c in ("page_id", "url", "payload", "sha1", "first"))
            for page_id, url, payload, sha1, first in zip(*columns):
                page_id, first = page_id.as_py(), first.as_py()
                content = record(f"urn:page:{'' if page_id is None else page_id}", url.as_py(), payload.as_py(),
                                 base64.b32encode(bytes.fromhex(sha1.as_py())).decode(),
                                 None if first is None else f"urn:page:{first}", date)
                # The text writer ends each row with the separator, here the member's last byte.
                yield pa.RecordBatch.from_arrays([pa.array([member(content)[:-1]], pa.binary())], ["member"])

    (joined.mapInArrow(members, "member binary").select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", records_per_file)
     .text(path))


def unpack(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``start`` unpacks to, where reading ended, and what ended it before the member's end."""
    reader, parts, at = zlib.decompressobj(31), [], start
    while not reader.eof:
        if at >= len(data):
            return b"".join(parts), at, "member is cut off"
        try:
            parts.append(reader.decompress(data[at:at + 65_536]))
        except zlib.error as error:
            last, at = unpack_to_error(data, start, at)
            return b"".join([*parts, last]), at, f"member: {error}"
        at = min(at + 65_536, len(data))
    return b"".join(parts), at - len(reader.unused_data), None


def unpack_to_error(data: memoryview, start: int, at: int) -> tuple[bytes, int]:
    """What the bytes from ``at`` to the error add to the member at ``start``, and where the error is."""
    reader, parts = zlib.decompressobj(31), []
    for k in range(start, at, 65_536):
        reader.decompress(data[k:k + 65_536])
    try:
        while True:
            parts.append(reader.decompress(data[at:at + 1]))
            at += 1
    except zlib.error:
        return b"".join(parts), at


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """The record at ``start`` of uncompressed data and where it ends."""
    if not data.startswith(b"WARC/1.", start):
        raise Damaged("no version line")
    head_end = data.find(b"\r\n\r\n", start)
    if head_end < 0:
        raise Damaged("header is cut off")
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("no length")
    body, end = head_end + 4, head_end + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("record does not end where its length says")
    block = data[body:end]
    found = {"record_type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
             "record_id": fields.get("warc-record-id", "").strip("<>") or None,
             "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if found["record_type"] == "revisit":
        size = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        found |= {"payload": None, "payload_digest": stated, "payload_bytes": int(size[1]) if size else None}
    else:
        found |= {"payload": payload, "payload_digest": payload_digest(payload), "payload_bytes": len(payload)}
        if stated and stated != found["payload_digest"]:
            raise Damaged("payload does not have its digest")
    return found, end + 4


def records_in(content: bytes) -> tuple[list[dict], str | None]:
    """All valid records of a member's content, and the first problem between them."""
    found, at, problem = [], 0, None
    while 0 <= at < len(content):
        try:
            one, at = parse_record(content, at)
            found.append(one)
        except Damaged as error:
            problem = problem or str(error)
            at = content.find(b"WARC/1.", at + 1)
    return found, problem


def records_at(data: bytes, start: int) -> tuple[list[dict], int, str | None, bool]:
    """(records, end, problem, whether the end is sure) of the member, or the plain record, at ``start``."""
    if data[start:start + 2] != b"\x1f\x8b":
        try:
            found, end = parse_record(data, start)
        except Damaged as error:
            return [], start, str(error), False
        return [found], end, None, True
    content, end, broken = unpack(memoryview(data), start)
    found, problem = records_in(content)
    return found, end, broken or problem, not broken


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict]]:
    """(start, end, problem, record) of every valid record and of every gap; a damaged member is part of a gap."""
    at, gap, problem = 0, None, None
    saved, read_to = [], 0
    while at < len(data):
        found, end, wrong, sure = records_at(data, at)
        if at < read_to and found and all(one in saved for one in found):
            at = end  # stored uncompressed in the damaged member, and returned with it
            continue
        if wrong:
            if gap is None:
                gap, problem = at, wrong
            for one in found:
                yield at, end, None, one
            if found and not sure:
                saved, read_to = found, end
            following = None if sure else BEGINNING.search(data, at + 1)
            at = end if sure else following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, problem, {}
            gap = None
        for one in found:
            yield at, end, None, one
        at = end
    if gap is not None:
        yield gap, len(data), problem, {}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all WARC files under ``path``; gaps have a ``problem`` and no record.

    ``payloads`` says whether the payload itself is returned besides its size and digest.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k])
                            for n, k in (c.split() for c in READ_SCHEMA.split(", "))])
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for start, end, problem, found in salvage(content.as_py()):
                    size += found.get("payload_bytes") or 0
                    rows.append({"archive": archive.as_py(), "start": start, "end": end, "problem": problem} | found
                                | ({} if payloads else {"payload": None}))
                    if len(rows) >= 5_000 or payloads and size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, READ_SCHEMA)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back: what each holds and which page a revisit refers to."""
    folder = new_output_dir(spark, "page_archives")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder)
    records = read_archives(spark, folder, payloads=False).where("problem is null")

    def page(column: str):
        return F.expr(f"try_cast(substring({column}, length('urn:page:') + 1) as bigint)")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))
