"""Web archives (WARC): write pages as compressed records, and read archives in splits.

Every record is a gzip member of its own. A reading task gets a byte range of a file, looks
for the first bytes of a gzip member, accepts it when it decodes to a WARC header, and then
follows the members one by one. It owns the records that start inside its range and reads
the last of them to its end, so ranges can lie anywhere and every record is read once.

Files are opened with pyarrow's file systems, by their URI.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 20
SMALLEST_REVISIT = 100
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload binary"


def _record(row: dict, date: str) -> bytes:
    revisit = row["refers_to"] is not None
    body = HTTP_HEAD + (b"" if revisit else row["payload"])
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{row['id']}>", "WARC-Date": date,
            "WARC-Target-URI": "".join(row["url"].split()) if row["url"] else None,
            "WARC-Payload-Digest": f"sha256:{row['digest']}", "WARC-Profile": PROFILE if revisit else None,
            "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if revisit else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n") + packer.flush()


def _write(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    target, path = FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}.warc.gz"
    size = 0
    out = None
    for batch in batches:
        for row in batch.to_pylist():
            if out is None:
                target.create_dir(path, recursive=True)
                out = target.open_output_stream(f"{path}/{name}", compression=None)
            size += out.write(record := _record(row, date)) or len(record)
    if out is not None:
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "length": [size]})


def write_warc(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
               date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page to archives under ``folder`` and return their ``path`` and ``length``.

    Of pages with equal content of at least 100 bytes, the one with the smallest id is a
    response and the others are revisits that name it. A null page is empty. The files' list is
    stored beside them: a task that is run again writes a new file, and only listed ones count.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = rows.where(F.octet_length("payload") >= SMALLEST_REVISIT).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    rows = rows.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("id") != F.col("first"), F.col("first")))
    files = rows.drop("first").mapInArrow(partial(_write, folder=folder, date=date), "path string, length long")
    files.write.parquet(f"{folder}/_files")
    return spark.read.parquet(f"{folder}/_files")


def warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of the archives in a folder, without reading them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("path", "length")


class _Window:
    """Bytes of a file from any position on, read in pieces."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        new = self.file.read(READ_BYTES)
        self.data += new
        return bool(new)

    def drop(self, size: int) -> None:
        self.data, self.start = self.data[size:], self.start + size


def _member(window: _Window, known: bool) -> bytes | None:
    """The gzip member at the window's start, which then moves past it; None if there is none.

    Unless members are ``known`` to start here, the first bytes must decode to a WARC header.
    """
    unpacker, parts, used = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            if used == len(window.data) and not window.more():
                return None
            parts.append(unpacker.decompress(window.data[used:used + READ_BYTES]))
            used = min(used + READ_BYTES, len(window.data))
            if not known and sum(map(len, parts)) >= 5:
                if not b"".join(parts).startswith(b"WARC/"):
                    return None
                known = True
    except zlib.error:
        return None
    window.drop(used - len(unpacker.unused_data))
    return b"".join(parts)


def _parse(record: bytes) -> dict:
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    body = body[:int(fields.get("content-length", 0))]
    if fields.get("content-type", "").startswith("application/http"):
        body = body.partition(b"\r\n\r\n")[2]
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest"), "payload": body}


def _records(path: str, start: int, end: int) -> Iterator[dict]:
    source, name = FileSystem.from_uri(path)
    with source.open_input_file(name) as file:
        window, known = _Window(file, start), False
        while window.start < end:
            if not known:
                at = window.data.find(MAGIC)
                if at < 0:
                    window.drop(max(0, len(window.data) - len(MAGIC) + 1))
                    if not window.more():
                        return
                    continue
                window.drop(at)
                if window.start >= end:
                    return
            record = _member(window, known)
            if record is None:
                if known and not window.data:
                    return
                window.drop(1)
            known = record is not None
            if record:
                yield _parse(record)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORD.split(", ")]
    schema = pa.schema([(x, pa.binary() if x == "payload" else pa.string()) for x in names])
    for batch in batches:
        for row in batch.to_pylist():
            held, size = [], 0
            for record in _records(row["path"], row["start"], row["end"]):
                held.append(record)
                size += len(record["payload"])
                if size >= 4 * READ_BYTES:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)


def read_warc(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of compressed archives, given by ``path`` and ``length``.

    Each has ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, ``payload_digest``
    (as in its header, or null) and ``payload``: the body, without HTTP headers. Damaged parts
    of a file are passed over up to the next record.
    """
    ranges = files.where("length > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1,
                                                                          F.lit(split_bytes).cast("long"))).alias("start"))
    ranges = ranges.withColumn("end", F.col("start") + split_bytes)
    number = max(1, ranges.count())
    return ranges.repartition(number, "path", "start").mapInArrow(_read, RECORD)
