"""Read and write indexed WARC 1.1 archives (ISO 28500).

Each record is a separate gzip member, and the index holds its file, offset, length, URL and digest. To read, filter
the index with any DataFrame operation; the selected byte ranges are sorted, and nearby ranges share one request.

A folder holds ``archives/*.warc.gz`` and the Parquet table ``index``. The index is the source of truth for which
archives are valid: each task attempt writes to unique file names, and Spark commits the index rows of only one attempt.
Executors open the folder with ``pyarrow.fs``, which supports shared mounts, HDFS and the common object stores.
"""

import base64
import gzip
import hashlib
import math
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.batches import CHUNK_BYTES, iter_chunk_slices
from tillroll.operators.joins import lookup
from tillroll.sources.files import resolve
from tillroll.workspace import materialize

_METADATA_FIELDS = [
    ("source_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        *_METADATA_FIELDS,
    ]
)
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])
# The standard WARC revisit profile for a payload that is already archived.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_DECOMPRESS_CHUNK_BYTES = 16 * 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    content_type: str = "text/html; charset=utf-8",
    captured_at: datetime | None = None,
    file_bytes: int = 10**9,
) -> DataFrame:
    """Write one record per row into a new ``folder`` and return the index. Text is encoded as UTF-8.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest id becomes a
    response, and the others become revisits that reference it and store no payload. A null payload is written as empty.
    A null URL or id omits its header; a row without an id is never referenced. Spaces, control and non-ASCII characters
    in URLs are percent-encoded in the archive. Duplicate rows produce duplicate records, empty input produces an empty
    index, and other columns are ignored. Each task rolls over to a new archive after about ``file_bytes``.
    """
    spark = pages.sparkSession
    hashed_pages = pages.select(
        col(id_column).cast("long").alias("source_id"),
        make_valid_utf8(url_column).alias("url"),
        coalesce(col(payload_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumns(
        {
            "sha1": unhex(sha1("payload")),
            "payload_bytes": octet_length("payload").cast("long"),
        }
    )
    duplicate_digests = materialize(
        hashed_pages.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("source_id").alias("original"), count("*").alias("n_rows"))
        .where(col("n_rows") > 1)
        .drop("n_rows")
    )
    records = (
        lookup(hashed_pages, duplicate_digests, ["sha1"])
        .withColumn(
            "refers_to",
            when(~col("original").eqNullSafe(col("source_id")), col("original")),
        )
        .withColumn(
            "payload",
            when(col("refers_to").isNull(), col("payload")).otherwise(lit(b"")),
        )
    )
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write,
        uri=_archives_uri(spark, folder),
        date=date,
        content_type=content_type,
        file_bytes=file_bytes,
    )
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an index for unindexed archives, such as crawler output. Each task reads whole files.

    Only response and revisit records are indexed.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(f"{folder}/archives")
    )
    scan = partial(_scan, uri=_archives_uri(spark, folder))
    files.select("_metadata.file_name").mapInArrow(
        scan, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``file``, ``offset`` and ``length``, and all ``read_records`` columns except ``payload``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_rows: DataFrame,
    folder: str,
    max_gap: int = 64 * 1024,
    task_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Fetch and parse the records for the given index rows, returning one row for each.

    Returns ``source_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1)
    and ``payload``, all from the archives. A revisit has the size and digest of the full payload, but a null payload;
    see ``with_payloads``. A corrupt record raises an error. Records at most ``max_gap`` bytes apart share a request.
    """
    spark = index_rows.sparkSession
    ranges = index_rows.select("file", "offset", "length")
    n_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / task_bytes)
    )
    sorted_ranges = ranges.repartitionByRange(
        n_tasks, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    read_partition = partial(
        _read_record_batches, uri=_archives_uri(spark, folder), max_gap=max_gap
    )
    return sorted_ranges.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def with_payloads(index_rows: DataFrame, folder: str) -> DataFrame:
    """Add ``payload`` to index rows, resolving revisits to their responses. Each payload is fetched once."""
    digests = index_rows.select("payload_digest").distinct()
    responses = (
        read_index(index_rows.sparkSession, folder)
        .where(col("record_type") == "response")
        .groupBy("payload_digest")
        .agg(F.min(struct("file", "offset", "length")).alias("range"))
        .join(digests, "payload_digest")
    )
    payloads = read_records(materialize(responses.select("range.*")), folder).select(
        "payload_digest", "payload"
    )
    return lookup(index_rows.drop("payload"), materialize(payloads), ["payload_digest"])


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) ranges into requests of at most ``max_bytes``, unless a single range is larger."""
    request: list[tuple[int, int]] = []
    for start, end in ranges:
        if request and (
            start - request[-1][1] > max_gap or end - request[0][0] > max_bytes
        ):
            yield request
            request = []
        request.append((start, end))
    if request:
        yield request


def _archives_uri(spark: SparkSession, folder: str) -> str:
    fs, path = resolve(spark, f"{folder}/archives")
    return fs.makeQualified(path).toUri().toASCIIString()


def _write(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    date: str,
    content_type: str,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    limit = min(CHUNK_BYTES, file_bytes)
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["payload_bytes"].to_numpy(), limit)
    )
    for first_chunk in chunks:
        name = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=CHUNK_BYTES
        ) as archive:
            for chunk in chain([first_chunk], chunks):
                rows = chunk.to_pylist()
                for row in rows:
                    row["record_type"] = (
                        "response" if row["refers_to"] is None else "revisit"
                    )
                    row["payload_digest"] = base64.b32encode(row["sha1"]).decode()
                    member = gzip.compress(
                        _serialize_record(row, date, content_type),
                        compresslevel=4,
                        mtime=0,
                    )
                    row.update(file=name, offset=archive.tell(), length=len(member))
                    archive.write(member)
                yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)
                if archive.tell() >= file_bytes:
                    break


def _serialize_record(row: dict, date: str, content_type: str) -> bytes:
    """Serialize a row as a WARC record. The two ``Source-ID`` headers are extensions that other readers ignore."""

    def make_record_id(source_id: int | None) -> str:
        name = f"{date} {source_id} {row['payload_digest']}"
        return f"<{(uuid.uuid4() if source_id is None else uuid.uuid5(uuid.NAMESPACE_OID, name)).urn}>"

    http_headers = {
        "Content-Type": content_type,
        "Content-Length": row["payload_bytes"],
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + row["payload"]
    is_revisit = row["refers_to"] is not None
    warc_headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": make_record_id(row["source_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] and quote(row["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(row["refers_to"]) if is_revisit else None,
        "Source-ID": row["source_id"],
        "Refers-To-Source-ID": row["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _serialize_headers(first_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], uri: str, max_gap: int
) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for member in _fetch_ranges(
        (row for batch in batches for row in batch.to_pylist()), uri, max_gap
    ):
        record = gzip.decompress(member)
        records.append(_parse_record(record))
        n_bytes += len(record)
        if n_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _fetch_ranges(rows: Iterator[dict], uri: str, max_gap: int) -> Iterator[bytes]:
    fs, folder = FileSystem.from_uri(uri)
    for name, file_rows in groupby(rows, itemgetter("file")):
        ranges = ((row["offset"], row["offset"] + row["length"]) for row in file_rows)
        with fs.open_input_file(f"{folder}/{name}") as archive:
            for request in coalesce_ranges(ranges, max_gap, 4 * CHUNK_BYTES):
                base_offset = request[0][0]
                data = archive.read_at(request[-1][1] - base_offset, base_offset)
                yield from (
                    data[start - base_offset : end - base_offset]
                    for start, end in request
                )


def _scan(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for name in (
        unquote(name) for batch in batches for name in batch["file_name"].to_pylist()
    ):
        with fs.open_input_stream(
            f"{folder}/{name}", compression=None, buffer_size=CHUNK_BYTES
        ) as archive:
            rows = [
                _parse_record(record)
                | {
                    "file": name,
                    "offset": start,
                    "length": end - start,
                    "payload": None,
                }
                for start, end, record in _iter_gzip_members(archive)
                if _split_headers(record)[0].get("warc-type") in ("response", "revisit")
            ]
        yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)


def _iter_gzip_members(archive: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the start offset, end offset and decompressed content of each gzip member."""
    end, data = 0, b""
    while data := data or archive.read(_DECOMPRESS_CHUNK_BYTES):
        start = end
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = []
        while not decompressor.eof:
            if not (data := data or archive.read(_DECOMPRESS_CHUNK_BYTES)):
                raise ValueError("An archive breaks off in the middle of a record.")
            parts.append(decompressor.decompress(data))
            end = end + len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data
        yield start, end, b"".join(parts)


def _parse_record(record: bytes) -> dict:
    if not record.startswith(b"WARC/"):
        raise ValueError("The index points at something that is not a WARC record.")
    headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(headers["content-length"])])
    is_revisit = headers["warc-type"] == "revisit"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if not is_revisit and algorithm == "sha1" and digest != declared_digest:
        raise ValueError(
            f"The payload of record {headers['warc-record-id']} does not match its digest."
        )
    return {
        "source_id": _parse_int_header(headers, "source-id"),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "refers_to": _parse_int_header(headers, "refers-to-source-id"),
        "payload_bytes": (
            _parse_int_header(http_headers, "content-length")
            if is_revisit
            else len(payload)
        ),
        "payload_digest": declared_digest if is_revisit else digest,
        "payload": None if is_revisit else payload,
    }


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = data.partition(_BLANK_LINE)
    headers = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in headers}, body


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name, "")
    return int(value) if value.removeprefix("-").isdecimal() else None
