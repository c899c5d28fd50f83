"""Web archives (WARC): written with repeated payloads stored once, and read past damage.

An archive is a row of records, each compressed as a gzip member of its own, or all of them
uncompressed. Every task writes or reads whole archives and holds one record at a time, so
neither the number of archives nor their size is limited. Folders are opened through Arrow's file
systems (shared mounts, HDFS, S3, Google Cloud Storage).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.session import cut_lineage
from threadscope.sources.folders import open_folder

#: Payloads below this size are stored again rather than referred to.
SMALLEST_REVISIT = 1000
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
#: A record's header lines may take this much; longer ones count as damage.
HEADER_BYTES = 1 << 16
BATCH_BYTES, BATCH_ROWS = 8 << 20, 4096
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:record:"
SPREAD = 64

RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r\n")
HEADER = re.compile(rb"WARC/\d\.\d\r\n((?:[^\r\n]++\r\n)*+)\r\n")

FILES = "path string, n_records bigint, n_bytes bigint"
FOUND = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
                   ("record_type", pa.string()), ("record_id", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                   ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
FOUND_COLUMNS = ("path string, offset bigint, length bigint, problem string, record_type string, record_id string, url string, "
                 "refers_to string, payload_digest string, payload_bytes bigint, payload binary")


# ---- writing -------------------------------------------------------------------------------

def plan_records(pages: DataFrame, id_column: str = "page_id", url: str = "url", payload: str = "html",
                 smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """One archive record per page: ``record_id, url, payload, payload_digest, payload_bytes, refers_to``.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the largest id keeps
    its payload and the others refer to it. A null payload counts as empty. A page without an id keeps
    its payload and is never referred to; rows that repeat an id and payload are stored alike.

    Payloads meet by SHA-1. Only digests and ids are compared; those of a very frequent payload are spread over
    ``SPREAD`` keys.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    told = pages.select(F.col(id_column).alias("id"), F.col(url).cast("string").alias("url"), content.alias("payload"))
    told = told.withColumn("digest", F.sha1("payload"))
    large = (told.where((F.octet_length("payload") >= smallest) & F.col("id").isNotNull())
             .select("id", "digest", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).alias("spread")).distinct())
    shares = large.groupBy("digest", "spread").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
    shared = (shares.groupBy("digest").agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.collect_list("spread").alias("spreads"))
              .where(F.col("n") > 1).select("digest", "last", F.explode("spreads").alias("spread")))
    revisits = large.join(shared, ["digest", "spread"]).where(F.col("id") != F.col("last")).select("id", "digest", "last")
    return told.join(revisits, ["id", "digest"], "left").select(
        F.col("id").cast("string").alias("record_id"), "url", F.when(F.col("last").isNull(), F.col("payload")).alias("payload"),
        F.col("digest").alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("last").cast("string").alias("refers_to"))


def _named(record_id: str | None) -> str:
    return f"<{ID_PREFIX}{quote(record_id or '', safe='')}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record: version line, header fields (those that are None are left out), block."""
    fields = {"WARC-Type": kind, **fields, "WARC-Block-Digest": _digest(block), "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(row: dict, date: str) -> bytes:
    """The record of a page, with its payload or with a reference to the record that holds it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    url = row["url"] and re.sub(r"[\x00-\x20]", lambda c: quote(c[0]), row["url"])
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    return record_bytes("revisit" if revisit else "response", {
        "WARC-Record-ID": _named(row["record_id"]), "WARC-Date": date, "WARC-Target-URI": url,
        "WARC-Refers-To": _named(row["refers_to"]) if revisit else None, "WARC-Profile": PROFILE if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
    }, http.encode() + (row["payload"] or b""))


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, compressed: bool = True) -> DataFrame:
    """Writes records of :func:`plan_records` as archives of about ``archive_bytes`` into ``folder``.

    Returns ``path, n_records, n_bytes`` of each archive. File names are never used twice, so
    those that a lost or repeated task leaves behind are in no result. No records, no archives.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pack = (lambda record: zlib.compress(record, 6, wbits=31)) if compressed else (lambda record: record)
    info = record_bytes("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                                     "Content-Type": "application/warc-fields"}, b"format: WARC file version 1.1\r\n")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root)
        rows = (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist())
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.warc{'.gz' if compressed else ''}"
            n_records = n_bytes = 0
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                n_bytes += out.write(pack(info))
                while row is not None and n_bytes < archive_bytes:
                    n_bytes += out.write(pack(page_record(row, date)))
                    n_records += 1
                    row = next(rows, None)
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "n_records": n_records, "n_bytes": n_bytes}])

    return cut_lineage(records.mapInArrow(write, FILES))


# ---- reading -------------------------------------------------------------------------------

class Damaged(Exception):
    """A record or gzip member fails a check."""


class Source:
    """Any stretch of a file of known size, read ahead in large blocks."""

    def __init__(self, file, size: int):
        self.file, self.size, self.start, self.block = file, size, 0, b""

    def ahead(self, at: int, least: int = 1) -> memoryview:
        """The bytes from ``at`` on that are at hand: ``least`` of them, unless the file ends before."""
        if at < self.start or at + least > self.start + len(self.block):
            self.file.seek(min(at, self.size))
            self.start, self.block = at, self.file.read(max(least, READ_BYTES))
        return memoryview(self.block)[at - self.start:]


def read_member(source: Source, at: int) -> tuple[bytes, int]:
    """What the gzip member at ``at`` holds, and where it ends. Its checksum is checked."""
    inflate, parts, end, step = zlib.decompressobj(wbits=31), [], at, 1 << 12
    while not inflate.eof:
        piece = source.ahead(end)[:step]
        if not piece:
            raise Damaged("gzip member is cut off")
        try:
            parts.append(inflate.decompress(piece))
        except zlib.error:
            raise Damaged("gzip member does not unpack") from None
        if len(parts) == 1 and not b"WARC/".startswith(parts[0][:5]):
            raise Damaged("gzip member holds no record")
        end, step = end + len(piece), min(2 * step, READ_BYTES)
    return b"".join(parts), end - len(inflate.unused_data)


def read_record(source: Source, at: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields (names in lower case) and block of the record at ``at``, and where it ends."""
    head = HEADER.match(source.ahead(at, HEADER_BYTES))
    if not head:
        raise Damaged("no record header")
    lines = (line.partition(":") for line in head[1].decode("utf-8", "replace").split("\r\n"))
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("no content length")
    start = at + head.end()
    end = start + int(length)
    if end + 4 > source.size:
        raise Damaged("record is cut off")
    if source.ahead(end, 4)[:4] != b"\r\n\r\n":
        raise Damaged("record does not end where its length says")
    block = bytes(source.ahead(start, end - start)[:end - start])
    algorithm, _, digest = fields.get("warc-block-digest", "").partition(":")
    if algorithm.lower() == "sha1" and hex_digest(digest) != hashlib.sha1(block).hexdigest():
        raise Damaged("block does not match its digest")
    return fields, block, end + 4


def hex_digest(digest: str) -> str:
    """A SHA-1 digest in lower-case hexadecimal, from that or from base 32."""
    return base64.b32decode(digest.upper()).hex() if re.fullmatch("[A-Za-z2-7]{32}", digest) else digest.lower()


def salvage(source: Source) -> Iterator[tuple[int, int, str | None, list[tuple[dict[str, str], bytes]]]]:
    """Offset, length, problem and records of each stretch of an archive, from start to end.

    After a failed check the search goes on byte by byte for the next gzip member or version
    line that passes all checks. What lies between is one stretch without records, with the
    first problem met in it.
    """
    at, bad_from, problem = 0, 0, None
    while at < source.size:
        try:
            if source.ahead(at, 2)[:2] == b"\x1f\x8b":
                data, end = read_member(source, at)
                held, place, records = Source(_Held(data), len(data)), 0, []
                while place < len(data):
                    fields, block, place = read_record(held, place)
                    records.append((fields, block))
            else:
                fields, block, end = read_record(source, at)
                records = [(fields, block)]
        except Damaged as damage:
            bad_from, problem = (bad_from, problem) if problem else (at, str(damage))
            at = next_start(source, at + 1)
            continue
        if problem:
            yield bad_from, at - bad_from, problem, []
            problem = None
        yield at, end - at, None, records
        at = end
    if problem:
        yield bad_from, source.size - bad_from, problem, []


class _Held:
    """Bytes in memory, handed out whole."""

    def __init__(self, data: bytes):
        self.data, self.at = data, 0

    def seek(self, at: int) -> None:
        self.at = at

    def read(self, _: int) -> bytes:
        return self.data[self.at:]


def next_start(source: Source, at: int) -> int:
    """Where the next gzip member or version line may begin, at ``at`` or later."""
    while at < source.size:
        block = source.ahead(at, 16)
        if found := RECORD_START.search(block):
            return at + found.start()
        at += max(len(block) - 9, 1)  # a version line has ten bytes
    return source.size


def described(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    """A record's columns. The payload of an HTTP message is what follows its headers; a
    revisit tells the size and digest of the payload it refers to."""
    def name(field: str) -> str | None:
        value = fields.get(field)
        return value and unquote(value.strip("<>").removeprefix(ID_PREFIX))

    kind, payload, size = fields.get("warc-type"), block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*(\d+)", head)
        size = int(told[1]) if kind == "revisit" and told else len(payload)
    digest = hex_digest(fields.get("warc-payload-digest", "").partition(":")[2]) if kind == "revisit" else hashlib.sha1(payload).hexdigest()
    return {"record_type": kind, "record_id": name("warc-record-id"), "url": fields.get("warc-target-uri"),
            "refers_to": name("warc-refers-to"), "payload_digest": digest, "payload_bytes": size,
            "payload": payload if payloads and kind != "revisit" else None}


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """The archives below a folder, without reading them."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc{,.gz}").option("recursiveFileLookup", "true")
            .load(folder).select("path"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives that ``path`` names, and what could not be read.

    A record has its place (``path, offset, length``), ``record_type, record_id, url, refers_to,
    payload_digest, payload_bytes`` and, if asked for, ``payload``; ``problem`` is null. A row with
    a ``problem`` stands for a stretch of bytes that hold no sound record. An empty archive has no rows.
    Archives compressed as a single member are held in memory whole.
    """
    paths = archives.select("path").where(F.col("path").isNotNull())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            files, inner = open_folder(path)
            with files.open_input_file(inner) as file:
                for offset, length, problem, records in salvage(Source(file, file.size())):
                    place = {"path": path, "offset": offset, "length": length, "problem": problem}
                    for columns in [described(*record, payloads) for record in records] if records else [{}]:
                        rows.append(place | columns)
                        held += len(columns.get("payload") or b"")
                    if held >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, FOUND)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, FOUND)

    # one archive for each task: names are few, and dealing them out in turn keeps tasks even
    return paths.coalesce(1).repartition(max(paths.count(), 1)).mapInArrow(read, FOUND_COLUMNS)
