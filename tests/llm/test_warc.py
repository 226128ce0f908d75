"""Test WARC archives with exact round trips. Pages and corrupt archives are synthetic."""

from __future__ import annotations

import base64
import gzip
import io
import tracemalloc
from hashlib import sha1

import pytest

from ordermart.expected import expected_sql
from ordermart.llm import warc
from ordermart.llm.queries import archive_round_trip
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_duckdb,
    make_df,
    rows_of,
    write_files,
)

FAKE_HEADER_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def build_external_record(payload: bytes, digest_input: bytes) -> bytes:
    digest = base64.b32encode(sha1(digest_input).digest())
    header_template = (
        b"warc-type: resource\r\nwarc-payload-digest: sha1:%s\r\ncontent-length: %d"
    )
    return (
        b"WARC/1.0\r\n"
        + header_template % (digest, len(payload))
        + b"\r\n\r\n"
        + payload
        + b"\r\n\r\n"
    )


def test_archive_round_trip_matches_sql(spark, small_data):
    actual_df = archive_round_trip(spark, small_data)
    assert_matches_sql(
        actual_df, create_duckdb(small_data), expected_sql("archive_round_trip")
    )


def test_revisit_records_match_sql_and_omit_payload(many_partitions, tmp_path):
    texts = (
        ["é" * 500] * 30
        + ["x" * 999] * 2
        + [None, "", FAKE_HEADER_PAYLOAD, "🙂" * 90_000, "🙂" * 90_000]
    )
    urls = ["http://example.org/a b", None, "http://example.org/\r\nWARC-Type: revisit"]
    rows = [(page_id, urls[page_id % 3], text) for page_id, text in enumerate(texts)]
    pages(many_partitions, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual_df = archive_round_trip(
        many_partitions, str(tmp_path), f"{tmp_path}/out [1]"
    )
    assert_matches_sql(
        actual_df, create_duckdb(tmp_path), expected_sql("archive_round_trip")
    )
    files = (tmp_path / "out [1]").glob("*.warc.gz")
    archive_bytes = b"".join(gzip.decompress(path.read_bytes()) for path in files)
    assert (
        archive_bytes.count(texts[0].encode()) == 1
        and archive_bytes.count(b"\r\nWARC-Type: revisit") == 30
    )


def test_rearchived_chunks_preserve_payloads_and_have_running_digests(spark, tmp_path):
    texts = ["", "1234567", "12345678", FAKE_HEADER_PAYLOAD * 9]
    pages_df = pages(
        spark, [(page_id, None, text) for page_id, text in enumerate(texts)]
    )
    chunks_df = warc.build_page_chunks(pages_df, chunk_bytes=4)
    warc.write_archives(chunks_df.coalesce(1), f"{tmp_path}/first", split_bytes=1)
    assert spark.read.parquet(f"{tmp_path}/first/manifest").count() == len(texts)
    # Simulate an orphan file from a failed task, which is not listed in the manifest.
    write_files(tmp_path / "first", {"pages-lost.warc.gz": b"torn"})
    shuffled_df = warc.read_archives(
        spark, f"{tmp_path}/first", chunk_bytes=5
    ).repartition(3)
    warc.write_archives(warc.restore_record_order(shuffled_df), f"{tmp_path}/second")

    actual_df = warc.read_archives(spark, f"{tmp_path}/second", chunk_bytes=7)
    payloads = [b""] * len(texts)
    for row in actual_df.withColumn(
        "page", warc.extract_header_field(warc.PAGE_ID_FIELD).cast("int")
    ).collect():
        assert len(payloads[row.page]) == 7 * row.chunk_no
        prefix = payloads[row.page] = payloads[row.page] + row.data
        assert (row.bytes_so_far, row.sha1_so_far) == (
            len(prefix),
            sha1(prefix).hexdigest(),
        )
        assert row.intact is (True if row.is_last else None)
    assert payloads == [text.encode() for text in texts]


def test_round_trip_handles_null_ids_duplicates_and_empty_input(spark, tmp_path):
    pages_df = pages(
        spark, [(page_id, None, "x" * 1000) for page_id in (None, 1, 1, 2, 2)]
    )
    all_records = [(None, "revisit", 2)] + [
        (1, "revisit", 2),
        (2, "response", None),
    ] * 2
    for name, input_df, expected in (
        ("some", pages_df, all_records),
        ("none", pages_df.limit(0), []),
    ):
        warc.write_archives(warc.build_page_chunks(input_df), f"{tmp_path}/{name}")
        records_df = warc.list_records(warc.read_archives(spark, f"{tmp_path}/{name}"))
        assert_rows_equal(
            records_df.select("page_id", "record_type", "refers_to"), expected
        )


def test_reads_external_archives_and_verifies_digests(spark, tmp_path):
    valid_record = build_external_record(b"abc", b"abc")
    corrupt_record = build_external_record(b"abcd", b"abc")
    files = {
        "a 1.warc": valid_record + corrupt_record,
        "b.warc.gz": gzip.compress(valid_record * 2),
    }
    archive_dir = write_files(tmp_path, files)
    records_df = warc.list_records(warc.read_archives(spark, archive_dir))
    assert_rows_equal(
        records_df.select("payload_bytes", "intact"), [(3, True)] * 3 + [(4, False)]
    )


@pytest.mark.parametrize(
    "content", [build_external_record(b"abcdefgh", b"")[:-8], b"<html>\r\n\r\n"]
)
def test_read_raises_on_corrupt_archive(spark, tmp_path, content):
    with pytest.raises(Exception, match="archive is damaged"):
        rows_of(warc.read_archives(spark, write_files(tmp_path, {"a.warc": content})))


def test_write_rejects_record_with_missing_chunk(spark, tmp_path):
    chunks_df = warc.build_page_chunks(pages(spark, [(1, None, "abc")]), chunk_bytes=1)
    with pytest.raises(Exception, match="out of order"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path))
    assert not list(tmp_path.glob("pages-*"))


def test_large_record_streams_with_bounded_memory():
    chunk_data = bytes(warc.CHUNK_BYTES)
    num_chunks = 1500
    header = f"WARC/1.1\r\nContent-Length: {num_chunks * len(chunk_data)}\r\n\r\n"
    chunks = (
        ("id", n, n == num_chunks - 1, header, b"", chunk_data)
        for n in range(num_chunks)
    )
    archive = io.BytesIO()
    tracemalloc.start()
    try:
        assert list(warc._write_records(chunks, archive, level=1)) == [0]
        stream = gzip.GzipFile(fileobj=io.BytesIO(archive.getvalue()))
        chunk_rows = warc._read_record(
            stream, warc._read_next_header(stream), len(chunk_data)
        )
        assert sum(row[5] == chunk_data for row in chunk_rows) == num_chunks
        assert tracemalloc.get_traced_memory()[1] < 4 * 2**20
    finally:
        tracemalloc.stop()
