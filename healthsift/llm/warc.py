"""WARC archives as a Spark data source, and page archives that store equal payloads once.

Register ``WarcSource`` and use the format ``warc``.  Reading plans one partition per file.  Filters
on the header columns are pushed into the source: the headers of a record are parsed first, and the
payload of a record that is not wanted is skipped over unread.  With the option ``payload=false``
no payload is read at all.  Each record is a gzip member of its own, whose header gives the member's
length, so compressed payloads are skipped as well.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)

from healthsift.llm.tables import stored
from healthsift.session import run_dir

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to",
           "payload_digest": "warc-payload-digest"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8_000_000
# Payloads below this size are stored again each time.
LEAST_SHARED = 100


@dataclass
class Written(WriterCommitMessage):
    path: str


@dataclass
class ArchiveFile(InputPartition):
    path: str


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _field(value: str) -> str:
    """Header values must not hold white space or controls."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


# A gzip header with one extra field, "sl": the lengths of the whole member and of what it holds.
MEMBER = struct.Struct("<4s6sHHHII")


def member(data: bytes) -> bytes:
    """``data`` as a gzip member that can be skipped."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(data) + deflate.flush()
    head = MEMBER.pack(b"\x1f\x8b\x08\x04", b"\0\0\0\0\0\xff", 12, int.from_bytes(b"sl", "little"), 8, MEMBER.size + len(body) + 8, len(data))
    return head + body + struct.pack("<II", zlib.crc32(data), len(data))


class Members(io.RawIOBase):
    """Reads the contents of such members one after another; members that are sought past stay packed."""

    def __init__(self, raw):
        self.raw, self.next, self.at, self.end, self.packed = raw, 0, 0, 0, b""

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.at

    def _open_next(self) -> bool:
        self.raw.seek(self.next)
        head = self.raw.read(MEMBER.size)
        if len(head) < MEMBER.size:
            self.at = self.end
            return False
        *_, length, size = MEMBER.unpack(head)
        self.left, self.inflate, self.packed = length - MEMBER.size - 8, zlib.decompressobj(-zlib.MAX_WBITS), b""
        self.next, self.at, self.end = self.next + length, self.end, self.end + size
        return True

    def readinto(self, buffer) -> int:
        while self.at == self.end:
            if not self._open_next():
                return 0
        data = b""
        while not data:
            # Earlier input may still hold output, so it is asked for that first.
            data = self.inflate.decompress(self.packed, len(buffer))
            self.packed = self.inflate.unconsumed_tail
            if not data and not self.packed:
                self.packed = self.raw.read(min(self.left, 1 << 14))
                self.left -= len(self.packed)
                if not self.packed:
                    raise ValueError("the archive ends within a record")
        buffer[:len(data)] = data
        self.at += len(data)
        return len(data)

    def seek(self, place: int, whence: int = io.SEEK_SET) -> int:
        place += self.at if whence == io.SEEK_CUR else 0
        while place >= self.end and self._open_next():
            pass
        while self.at < min(place, self.end):
            self.readinto(bytearray(min(place - self.at, 1 << 14)))
        return self.at


def opened(raw, path: str):
    """The contents of an archive file, packed in any way."""
    if not path.endswith(".gz"):
        return io.BufferedReader(raw, 1 << 16)
    head = raw.read(MEMBER.size)
    raw.seek(0)
    skippable = head[3:4] == b"\x04" and head[12:14] == b"sl"
    return io.BufferedReader(Members(raw), 1 << 12) if skippable else gzip.GzipFile(fileobj=raw)


class WarcWriter(DataSourceArrowWriter):
    """One file per task, moved into place when all tasks have ended well."""

    def __init__(self, options: dict):
        self.path, self.date = options["path"].rstrip("/"), options.get("date", "1970-01-01T00:00:00Z")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = _opened(self.path)
        name = f"{root}/_unfinished/{uuid.uuid4().hex}.warc.gz"
        system.create_dir(f"{root}/_unfinished", recursive=True)
        with system.open_output_stream(name, compression=None) as out:
            out.write(member(record("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": self.date, "Content-Type": "application/warc-fields"},
                                    b"format: WARC File Format 1.1\r\n")))
            for batch in iterator:
                for i in range(batch.num_rows):
                    r = {n: batch.column(j)[i].as_py() for j, n in enumerate(batch.schema.names)}
                    payload, same = r["payload"] or b"", r["record_type"] == "revisit"
                    size = r["payload_bytes"] if same else len(payload)
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
                    out.write(member(record(r["record_type"], {
                        "WARC-Record-ID": f"<{_field(r['record_id'])}>", "WARC-Date": self.date, "WARC-Target-URI": _field(r["target_uri"] or r["record_id"]),
                        "WARC-Payload-Digest": f"sha256:{r['payload_digest']}", "WARC-Profile": SAME_PAYLOAD if same else None,
                        "WARC-Refers-To": f"<{_field(r['refers_to'])}>" if same else None,
                        "Content-Type": "application/http; msgtype=response"}, http if same else http + payload)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = _opened(self.path)
        for m in messages:
            if m:
                system.move(m.path, f"{root}/{m.path.rsplit('/', 1)[1]}")

    def abort(self, messages: list[Written | None]) -> None:
        system, _ = _opened(self.path)
        for m in messages:
            if m:
                system.delete_file(m.path)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.payload, self.wanted = options["path"], options.get("payload", "true").lower() != "false", []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes equality and membership of header columns; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        system, root = _opened(self.path)
        info = system.get_file_info(root)
        files = [info] if info.is_file else system.get_file_info(fs.FileSelector(root, recursive=True))
        return [ArchiveFile(f.path) for f in files if f.is_file and re.search(r"\.warc(\.gz)?$", f.path) and "/_unfinished/" not in f.path]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        system, _ = _opened(self.path)
        rows, size = [], 0
        with system.open_input_file(partition.path) as raw:
            for row in records(opened(raw, partition.path), self.wanted, self.payload):
                rows.append(row)
                size += len(row[-1] or b"") + 500
                if size > BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [*HEADERS, "payload_bytes", "payload"])


def _headers(source) -> dict[str, str]:
    out: dict[str, str] = {}
    while (line := source.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def records(source, wanted: list[tuple[str, set]] = (), payload: bool = True) -> Iterator[tuple]:
    """Records of an open archive whose headers are wanted, as rows of SCHEMA."""
    while first := source.readline():
        if not first.startswith(b"WARC/"):
            continue
        headers = _headers(source)
        end = source.tell() + int(headers.get("content-length", 0))
        row = {column: headers.get(name) for column, name in HEADERS.items()}
        row |= {c: row[c].strip("<>") for c in ("record_id", "target_uri", "refers_to") if row[c]}
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
        if all(row[column] in values for column, values in wanted):
            size = end - source.tell()
            if headers.get("content-type", "").startswith("application/http"):
                source.readline()
                http = _headers(source)
                size = int(http.get("content-length", end - source.tell()))
            yield *row.values(), size, source.read(end - source.tell()) if payload else None
        source.seek(end + 4)  # behind the two line ends that close a record


class WarcSource(DataSource):
    """Options: path, payload (read payloads, true), date (of written records)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let Spark hand filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def write_pages(pages: DataFrame, path: str) -> None:
    """Archive ``pages (page_id, url, html)`` below ``path``, one record per row.

    Of equal payloads of at least LEAST_SHARED bytes, the page with the smallest page_id holds the
    payload and the others revisit it.  A null html is an empty payload; without a url, the record's
    own name takes its place.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    shared = rows.where(F.length("payload") >= LEAST_SHARED).groupBy(F.col("payload_digest").alias("digest")).agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = rows.join(stored(shared, "shared-payloads").hint("merge"), F.col("payload_digest") == F.col("digest"), "left")
    again = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    joined.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.when(again, F.concat(F.lit("urn:page:"), "first_id")).alias("refers_to"), "payload_digest",
        F.length("payload").cast("long").alias("payload_bytes"), F.when(~again, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").option("path", path).save()


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to, intact)`` of the pages in an archive.

    Size and digest of a response come from the payload itself; intact tells whether it is what its
    header names.  A revisit has no payload, so its header counts, and intact is null.
    """
    register(spark)
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    response, digest = F.col("record_type") == "response", F.sha2("payload", 256)
    return spark.read.format("warc").load(path).where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), F.when(response, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, digest).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
        F.when(response, digest == F.col("payload_digest")).alias("intact"))


def pages_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read the archive back."""
    path = run_dir(spark, "page-archive")
    write_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return archived_pages(spark, path)
