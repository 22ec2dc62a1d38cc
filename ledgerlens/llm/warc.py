"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  Each bundle ends
with a seek table, a skippable frame listing the compressed and plain size of
every frame, so a reader finds a record from its frame and the offset within.

Spark writes and reads the bundles, so they can lie in any store it reaches.
Its text writer puts each row into a file of its own and closes it with the line
separator; here that separator is the last three bytes of the seek table.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Seekable format: magic of the skippable frame that holds the table, and of its footer.
TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
FOOTER_END = struct.pack("<I", FOOTER_MAGIC)[1:].decode()
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 32 << 20

RECORD_FIELDS = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
PLACE_FIELDS = "frame int, frame_offset long, record_offset long, record_bytes long"


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record: a response with its payload, or a revisit that names the response."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if uri is not None:
        head.append("WARC-Target-URI: " + " ".join(uri.split()))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{refers_to}>")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def bundle(records: Iterable[bytes], frame_bytes: int = FRAME_BYTES) -> bytes:
    """Compress records into frames of about ``frame_bytes`` and append the seek table."""
    compressor, frames, sizes, open_records, size = zstandard.ZstdCompressor(level=3), [], [], [], 0

    def close() -> None:
        frames.append(compressor.compress(b"".join(open_records)))
        sizes.append(struct.pack("<II", len(frames[-1]), size))

    for item in records:
        if open_records and size + len(item) > frame_bytes:
            close()
            open_records, size = [], 0
        open_records.append(item)
        size += len(item)
    if open_records:
        close()
    table = b"".join(sizes) + struct.pack("<IBI", len(sizes), 0, FOOTER_MAGIC)
    return b"".join(frames) + struct.pack("<II", TABLE_MAGIC, len(table)) + table


def frame_table(data: bytes) -> list[tuple[int, int, int]]:
    """Offset, compressed size and plain size of each frame, from the seek table alone."""
    count, flags, magic = struct.unpack("<IBI", data[-9:])
    if magic != FOOTER_MAGIC:
        raise ValueError("no seek table at the end of the bundle")
    width = 12 if flags & 0x80 else 8
    table, at, found = data[len(data) - 9 - width * count : -9], 0, []
    for k in range(count):
        compressed, plain = struct.unpack_from("<II", table, k * width)
        found.append((at, compressed, plain))
        at += compressed
    return found


def read_frame(data: bytes, offset: int, compressed: int, plain: int) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data[offset : offset + compressed], max_output_size=plain) if plain else b""


def parse_record(frame: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record that starts at an offset within a frame."""
    body = frame.index(b"\r\n\r\n", at) + 4
    headers = dict(line.split(": ", 1) for line in frame[at:body].decode().split("\r\n")[1:] if line)
    size = int(headers["Content-Length"])
    return headers, frame[body : body + size], body + size + 4


def _fields(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    revisit = headers["WARC-Type"] == "revisit"
    return (
        headers["WARC-Record-ID"][1:-1],
        headers["WARC-Type"],
        headers["WARC-Refers-To"][1:-1] if revisit else None,
        headers.get("WARC-Target-URI"),
        headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        length,
        None if revisit else payload,
    )


def with_first_copies(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Add ``refers_to``: the largest key among rows with the same payload, null on that row itself.

    Digests are counted before they are joined back, so a payload that a third of
    all rows share costs one row per task.
    """
    digest = F.sha1(F.coalesce(F.col(payload), F.lit("")).cast("binary"))
    copies = pages.groupBy(digest.alias("_digest")).agg(F.max(key).alias("_response"), F.count(F.lit(1)).alias("_copies"))
    joined = pages.withColumn("_digest", digest).join(copies.where("_copies > 1").drop("_copies"), "_digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("_response").eqNullSafe(F.col(key)), F.col("_response"))).drop(
        "_digest", "_response"
    )


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", html: str = "html") -> None:
    """Write a record per page into bundles of about 32 MB under ``path``.

    Pages with equal html keep it once, in the record of the largest key; the
    others become revisits of it.  Null html is an empty payload, a null key an
    empty identifier, and rows that repeat the largest key are all responses.
    """
    source = with_first_copies(pages.select(key, uri, html), key, html)

    def name(value) -> str:
        return f"urn:page:{'' if value is None else value}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed(records: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([bundle(records)[: -len(FOOTER_END.encode())]], pa.binary())], ["value"])

        records, size = [], 0
        for batch in batches:
            columns = (batch.column(batch.schema.get_field_index(c)) for c in (key, uri, html, "refers_to"))
            for page, url, text, original in zip(*columns, strict=True):
                refers_to = name(original.as_py()) if original.is_valid else None
                records.append(record(name(page.as_py()), url.as_py(), (text.as_py() or "").encode(), refers_to))
                size += len(records[-1])
                if size >= BUNDLE_BYTES:
                    yield closed(records)
                    records, size = [], 0
        if records:
            yield closed(records)

    bundles = source.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    bundles.write.option("lineSep", FOOTER_END).option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record below ``path`` with the archive, frame and offsets where it lies.

    Without ``payloads`` this is the index that ``read_records`` looks records up in.
    """
    schema = T._parse_datatype_string(f"archive string, {PLACE_FIELDS}, {RECORD_FIELDS}")
    if not payloads:
        schema = T.StructType(schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content"), strict=True):
                data = content.as_py()
                for number, (offset, compressed, plain) in enumerate(frame_table(data)):
                    frame, at, rows = read_frame(data, offset, compressed, plain), 0, []
                    while at < len(frame):
                        headers, block, end = parse_record(frame, at)
                        rows.append((archive.as_py(), number, offset, at, end - at, *_fields(headers, block))[: len(schema)])
                        at = end
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    return _bundles(spark, path).mapInArrow(run, schema)


def read_records(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """The records at given places (rows of the index), decompressing only their frames."""
    wanted = places.groupBy("archive").agg(F.collect_set(F.struct("frame", "record_offset")).alias("_places"))
    schema = T._parse_datatype_string(RECORD_FIELDS)

    def run(batches):
        for batch in batches:
            rows = []
            for content, found in zip(batch.column("content").to_pylist(), batch.column("_places").to_pylist(), strict=True):
                table = frame_table(content)
                for number in sorted({p["frame"] for p in found}):
                    frame = read_frame(content, *table[number])
                    for at in sorted(p["record_offset"] for p in found if p["frame"] == number):
                        rows.append(_fields(*parse_record(frame, at)[:2]))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    return _bundles(spark, path).join(wanted, F.col("path") == F.col("archive")).select("content", "_places").mapInArrow(run, schema)


def _bundles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")
