"""Read and write WARC archives as a table of chunks.

A record is a sequence of rows with the same ``record_id`` and ``chunk_no`` starting at 0, with
``is_last`` set on the final row. Each row has the record's WARC ``header`` as text, its
``http_head`` and a bounded slice of its payload, ``data``. A record without a payload is one empty
chunk. The writer and reader stream one chunk at a time, so neither holds a whole record in memory,
and the reader computes the payload digest incrementally.

Each task writes its own archive through Arrow's file systems, with one gzip member per record.
Spark then commits a *manifest* of the archives and their split offsets. Files from failed or
duplicate task attempts are not in the manifest, so they are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    greatest,
    length,
    lit,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.llm.documents import null_to_empty
from ordermart.operators.joins import lookup, salted_lookup
from ordermart.operators.latest import first_per_key
from ordermart.sources.filesystem import FileSystem, escape_glob
from ordermart.workspace import stage

CHUNK_BYTES = 2**16
PAGE_ID_FIELD = "X-Page-ID"

_CHUNK_COLUMNS = ("record_id", "chunk_no", "is_last", "header", "http_head", "data")
_READ_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "header": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
        "intact": pa.bool_(),
    }
)
_MANIFEST_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64(), "records": pa.int64()}
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**22
# A header that exceeds this size is treated as corrupt instead of being read further.
_MAX_HEADER_BYTES = 2**24


def extract_header_field(name: str, header: Column | str = "header") -> Column:
    """Return the value of the first WARC header field called ``name``, or null if absent."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all(header, lit(pattern), 1), 0)


def _build_record_id(page_id: Column, digest: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws("/", page_id.cast("string"), digest))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_target_uri(url: Column, page_id: Column) -> Column:
    """Sanitize a page's URL so it cannot terminate a header line, falling back to a URN."""
    escaped_url = regexp_replace(
        regexp_replace(url, r"[\x00-\x1F\x7F]", ""), " ", "%20"
    )
    fallback_urn = concat_ws(":", lit("urn:page"), page_id.cast("string"))
    return coalesce(nullif(escaped_url, lit("")), fallback_urn)


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id`` and ``digest`` of pages whose payload duplicates another's (``first``)."""
    candidates = stage(payloads.where(length("payload") >= min_bytes).drop("payload"))
    responses = first_per_key(
        candidates, ["digest"], ["page_id DESC NULLS LAST", "target"]
    )
    responses = responses.select("digest", struct("page_id", "target").alias("first"))
    return (
        salted_lookup(candidates, responses, ["digest"], "page_id")
        .where("NOT page_id <=> first.page_id")
        .select("page_id", "digest", "first")
        .distinct()
    )


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one chunked WARC record per row of ``pages (page_id, url, html)``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of
    at least ``min_revisit_bytes``, the one with the highest id becomes a response record and the
    others become revisits. Null ids rank lowest, and a page without a URL gets a URN. Duplicate
    rows produce duplicate records. Other columns are ignored.
    """
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    warc_date = lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}")
    payloads = pages.select(
        "page_id",
        _build_target_uri(col("url"), col("page_id")).alias("target"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    # Materialize so Spark has size statistics and can avoid shuffling payloads if revisits are few.
    revisits = stage(_find_revisits(payloads, min_revisit_bytes))

    is_revisit = col("first").isNotNull()
    digest = col("digest")
    http_head = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        length("payload"),
    )
    records = lookup(
        payloads, revisits, ["page_id", "digest"], null_safe=True
    ).withColumns(
        {
            "record_id": _build_record_id(col("page_id"), digest),
            "http_head": http_head.cast("binary"),
            "stored": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )
    header_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("target"),
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _build_record_id(col("first.page_id"), digest)
        ),
        "WARC-Refers-To-Target-URI": col("first.target"),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("http_head").cast("long") + length("stored"),
    }
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in header_fields.items()
    )
    payload_chunks = transform(
        sequence(lit(1), greatest(length("stored"), lit(1)), lit(chunk_bytes)),
        lambda start: substring("stored", start, lit(chunk_bytes)),
    )
    return (
        records.withColumn(
            "header", concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit("\r\n"))
        )
        .withColumns({"pieces": payload_chunks, "size": length("stored")})
        .selectExpr(
            "record_id", "header", "http_head", "size", "posexplode_outer(pieces)"
        )
        .withColumns({"chunk_no": col("pos").cast("long"), "data": col("col")})
        .withColumn("is_last", (col("chunk_no") + 1) * chunk_bytes >= col("size"))
        .select(*_CHUNK_COLUMNS)
    )


def restore_record_order(chunks: DataFrame) -> DataFrame:
    """Co-locate and sort each record's chunks after a shuffle. Record ids must be unique."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(offset, 256).columns)
            )


def _write_records(
    chunks: Iterable[tuple], stream: BinaryIO, level: int
) -> Iterator[int]:
    """Write each record as a gzip member, yielding its start offset before writing it."""
    compressor, expected_chunk = None, None
    for record_id, chunk_no, is_last, header, http_head, data in chunks:
        if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
            raise ValueError(f"Chunk {chunk_no} of record {record_id} is out of order")
        if chunk_no == 0:
            yield stream.tell()
            compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
            stream.write(compressor.compress(header.encode() + (http_head or b"")))
        stream.write(compressor.compress(data or b""))
        if is_last:
            stream.write(compressor.compress(_RECORD_END) + compressor.flush())
        expected_chunk = None if is_last else (record_id, chunk_no + 1)
    if expected_chunk:
        raise ValueError(f"Record {expected_chunk[0]} lacks its last chunk")


def _write_archive(
    uri: str, level: int, split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's chunks to one archive and yield its manifest entries."""
    chunks = _iter_rows(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    file_system, folder = pyarrow.fs.FileSystem.from_uri(uri)
    file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
    splits = []
    with file_system.open_output_stream(
        f"{folder}/.{file_name}", None, _BUFFER_BYTES
    ) as stream:
        for offset in _write_records(
            itertools.chain([first_chunk], chunks), stream, level
        ):
            if not splits or offset - splits[-1]["offset"] >= split_bytes:
                splits.append({"archive": file_name, "offset": offset, "records": 0})
            splits[-1]["records"] += 1
    file_system.move(f"{folder}/.{file_name}", f"{folder}/{file_name}")
    yield pa.RecordBatch.from_pylist(splits, _MANIFEST_SCHEMA)


def write_archives(
    chunks: DataFrame, folder: str, level: int = 1, split_bytes: int = 2**25
) -> None:
    """Write a chunk table to ``folder`` as archives and a manifest, which must not already exist.

    Each record's chunks must be contiguous and in order, as returned by ``build_page_chunks``,
    ``read_archives`` and ``restore_record_order``; otherwise the job fails. An empty table produces
    an empty manifest. ``level`` is the gzip compression level.
    """
    file_system = FileSystem(chunks.sparkSession, folder)
    file_system.make_folder(folder)
    write_partition = partial(
        _write_archive, file_system.arrow_uri(folder), level, split_bytes
    )
    manifest = chunks.select(*_CHUNK_COLUMNS).mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    manifest.write.parquet(f"{folder}/manifest")


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next empty line, stopping at ``max_bytes``."""
    block = bytearray()
    while line := stream.readline(max_bytes - len(block)):
        block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(block)


def _read_next_header(stream: BinaryIO) -> str | None:
    """Read the next record's header, or return None at the end of the archive."""
    while (block := _read_header_block(stream, _MAX_HEADER_BYTES)).isspace():
        continue
    if block and not (
        block.startswith(b"WARC/") and block.endswith((b"\n\r\n", b"\n\n"))
    ):
        raise ValueError(f"The archive is damaged: no WARC header at {block[:40]!r}")
    return block.decode(errors="replace") or None


def _parse_header_field(header: str, name: str) -> str:
    match = re.search(rf"\n{name}:[ \t]*([^\r\n]*)", header, re.IGNORECASE)
    return match[1].strip() if match else ""


def _verify_payload_digest(header: str, digest: bytes) -> bool | None:
    """Check ``digest`` against the header's hex or Base32 SHA-1; None if absent or a revisit."""
    algorithm, _, expected = (
        _parse_header_field(header, "WARC-Payload-Digest").lower().partition(":")
    )
    if algorithm != "sha1" or _parse_header_field(header, "WARC-Type") == "revisit":
        return None
    return (
        expected == digest.hex()
        or expected == base64.b32encode(digest).decode().lower()
    )


def _read_record(stream: BinaryIO, header: str, chunk_bytes: int) -> Iterator[tuple]:
    """Yield the chunks of the record whose header was just read."""
    record_id = _parse_header_field(header, "WARC-Record-ID")
    content_length = _parse_header_field(header, "Content-Length")
    if not content_length.isdecimal():
        raise ValueError(f"The archive is damaged: record {record_id} has no length")
    is_http = (
        _parse_header_field(header, "Content-Type")
        .lower()
        .startswith("application/http")
    )
    http_head = (
        _read_header_block(stream, min(int(content_length), _MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    payload_size = int(content_length) - len(http_head)
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, payload_size or 1, chunk_bytes)):
        end = min(start + chunk_bytes, payload_size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"The archive is damaged: record {record_id} is cut off")
        digest.update(data)
        is_last = end == payload_size
        intact = _verify_payload_digest(header, digest.digest()) if is_last else None
        yield record_id, chunk_no, is_last, header, http_head, data, end, digest.hexdigest(), intact


def _read_splits(
    uri: str, chunk_bytes: int, splits: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    file_system, folder = pyarrow.fs.FileSystem.from_uri(uri)
    for archive, offset, num_records in _iter_rows(splits):
        with file_system.open_input_file(f"{folder}/{archive}") as raw_file:
            raw_file.seek(offset)
            stream = io.BufferedReader(raw_file, _BUFFER_BYTES)
            if archive.endswith(".gz"):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            for header in itertools.islice(
                iter(partial(_read_next_header, stream), None), num_records
            ):
                yield from _read_record(stream, header, chunk_bytes)


def _to_record_batches(chunks: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in chunks:
        rows.append(row)
        buffered_bytes += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_READ_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_READ_SCHEMA)


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives in ``folder`` as a chunk table with ``bytes_so_far`` and ``sha1_so_far``.

    Both columns cover the payload up to the end of each chunk. On the last chunk, ``intact``
    indicates whether the digest matches the header. A folder with a manifest is read in splits;
    otherwise each ``.warc`` and ``.warc.gz`` file is streamed by one task. A corrupt archive fails
    the job.
    """
    file_system = FileSystem(spark, folder)
    if file_system.exists(f"{folder}/manifest"):
        splits = spark.read.parquet(escape_glob(f"{folder}/manifest"))
    else:
        files = spark.read.load(
            escape_glob(folder), "binaryFile", pathGlobFilter="*.warc{,.gz}"
        )
        splits = files.selectExpr(
            "substring_index(path, '/', -1) AS archive",
            "0L AS offset",
            "bigint(NULL) AS records",
        )
    uri = file_system.arrow_uri(folder)
    return splits.repartition(splits.count() or 1).mapInArrow(
        lambda batches: _to_record_batches(_read_splits(uri, chunk_bytes, batches)),
        from_arrow_schema(_READ_SCHEMA),
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """List one row per record from ``read_archives``, resolving revisits against their responses.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``intact``, the ``payload_bytes``
    and ``payload_digest`` of the full payload, and the page that a revisit ``refers_to``. The last
    three are null for a revisit whose response is not in the table.
    """
    records = stage(
        chunks.where("is_last").select(
            "record_id",
            extract_header_field("WARC-Type").alias("record_type"),
            extract_header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            extract_header_field("WARC-Target-URI").alias("url"),
            "intact",
            extract_header_field("WARC-Refers-To").alias("response_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("sha1_so_far").alias("payload_digest"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit).drop("response_id")
    responses = first_per_key(
        non_revisits, ["record_id"], ["page_id", "payload_digest"]
    ).selectExpr(
        "record_id AS response_id",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to",
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = salted_lookup(revisits, responses, ["response_id"], "record_id").drop(
        "response_id"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
