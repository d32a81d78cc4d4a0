"""Tests for WARC round trips and for reading third-party and corrupt archives."""

import gzip
import hashlib
import io
from collections import Counter

import pytest

from fleetlake.llm import jobs, spec_sql
from fleetlake.llm.warc import read_archives, read_records, write_archives
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import prose, with_clashing_columns

pytestmark = pytest.mark.usefixtures("side_by_side")


def page_table(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_warc_record(block: bytes, length: int | None = None, **fields: str) -> bytes:
    """Build a synthetic gzipped WARC record as a third-party tool might write it."""
    fields = {
        "warc_type": "resource",
        "content_length": len(block) if length is None else length,
        **fields,
    }
    header = "".join(
        f"{name.replace('_', '-')}:  {value}\r\n" for name, value in fields.items()
    )
    return gzip.compress(
        f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n", mtime=0
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = prose("long", 500_000)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x1f\x8b\x08\0"
    rows = [
        (2, "u:2", None),
        (1, None, ""),
        (3, "u:3 \r\nX: y", warc_like_text),
        (4, "u:4", long_text),
        (None, "u:0", long_text),
    ]
    rows += [(5, "u:b", "same"), *[(5, "u:a", "same")] * 3_000, (None, "u:9", "alone")]
    archive_dir = f"{tmp_path}/an archive"
    index = write_archives(
        with_clashing_columns(page_table(spark, rows)), archive_dir, shard_bytes=100_000
    )
    records = read_archives(spark, archive_dir).collect()
    locations = [(row.page_id, row.file.split("/")[-1], row.offset) for row in records]
    assert_same_rows(locations, collect_rows(index.drop("length")))
    records_by_id = {row.record_id: row for row in records}
    assert len(records_by_id) == len(rows)

    def resolve_record(row) -> tuple:
        original = records_by_id[row.refers_to or row.record_id]
        return (
            row.page_id,
            row.url,
            row.record_type,
            original.page_id,
            original.payload.decode(),
        )

    assert Counter(map(resolve_record, records)) == {
        (1, "about:blank", "response", 1, ""): 1,
        (2, "u:2", "revisit", 1, ""): 1,
        (3, "u:3%20%0D%0AX:%20y", "response", 3, warc_like_text): 1,
        (4, "u:4", "response", 4, long_text): 1,
        (None, "u:0", "revisit", 4, long_text): 1,
        (5, "u:a", "response", 5, "same"): 1,
        (5, "u:a", "revisit", 5, "same"): 2_999,
        (5, "u:b", "revisit", 5, "same"): 1,
        (None, "u:9", "response", None, "alone"): 1,
    }


def test_small_payloads_are_not_deduplicated_and_each_record_is_a_gzip_member(
    spark, tmp_path
):
    pages = page_table(
        spark,
        [
            (page_id, "u:", html)
            for page_id, html in enumerate(["abc", "abc", "abcd", "abcd"])
        ],
    )
    index = write_archives(pages, str(tmp_path), min_revisit_bytes=4)
    for page_id, file_name, offset, length in collect_rows(index):
        record = gzip.decompress(
            (tmp_path / file_name).read_bytes()[offset : offset + length]
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"Page-ID: {page_id}\r\n".encode() in record
        )
    # Simulate an orphaned staging file from a failed task.
    (tmp_path / "_staging" / "lost.warc.gz").write_bytes(
        make_warc_record(b"unfinished")
    )
    records_df = (
        read_archives(spark, str(tmp_path))
        .orderBy("page_id")
        .select("record_type", "payload")
    )
    assert collect_rows(records_df) == [
        ("response", b"abc"),
        ("response", b"abc"),
        ("response", b"abcd"),
        ("revisit", b""),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


@pytest.mark.parametrize("read_bytes", [1, 7, 100, 1 << 20])
def test_corrupt_records_are_reported_and_skipped(read_bytes):
    body = prose("body", 400).encode()
    valid_record = make_warc_record(
        body,
        warc_block_digest=f"sha256:{hashlib.sha256(body).hexdigest()}",
        note="folded\r\n  line",
    )
    http_fields = {
        "content_type": "application/http",
        "warc_payload_digest": f"sha1:{hashlib.sha1(b'page').hexdigest()}",
    }
    # All but the first two cases are intentionally corrupt.
    cases = [
        (make_warc_record(b""), None),
        (make_warc_record(b"HTTP/1.1 200 OK\r\n\r\npage", **http_fields), None),
        (
            make_warc_record(b"HTTP/1.1 200 OK\r\n\r\nPAGE", **http_fields),
            "warc-payload-digest does not match",
        ),
        (
            make_warc_record(body, warc_block_digest="sha1:" + "A" * 32),
            "warc-block-digest does not match",
        ),
        (make_warc_record(body, length=10), "does not end where"),
        (make_warc_record(body, length=10**12), "does not end where"),
        (gzip.compress(b"no record"), "no WARC header"),
        (valid_record[:-8] + bytes(8), "incorrect data check"),
        (b"no gzip at all", "incorrect header check"),
    ]
    segments = [
        segment for case in cases for segment in (case, (valid_record, None))
    ] + [(valid_record[:-30], "ends within")]
    records = list(
        read_records(io.BytesIO(b"".join(data for data, _ in segments)), read_bytes)
    )
    offset = 0
    for record, (data, error) in zip(records, segments, strict=True):
        assert record["offset"] == offset and (
            error in record["error"] if error else "error" not in record
        )
        assert data is not valid_record or record["payload"] == body
        offset += len(data)


def test_strict_read_fails_on_corrupt_record(spark, tmp_path):
    # The second record is intentionally corrupt.
    (tmp_path / "crawl.warc.gz").write_bytes(
        make_warc_record(b"one")
        + make_warc_record(b"two", length=2)
        + make_warc_record(b"three")
    )
    permissive_df = read_archives(spark, str(tmp_path), strict=False).orderBy("offset")
    assert collect_rows(permissive_df.selectExpr("payload", "error IS NULL")) == [
        (b"one", True),
        (None, False),
        (b"three", True),
    ]
    with pytest.raises(Exception, match="crawl.warc.gz, offset"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert write_archives(page_table(spark, []), f"{tmp_path}/none").count() == 0
    assert (
        read_archives(spark, f"{tmp_path}/none").count()
        == read_archives(spark, str(tmp_path)).count()
        == 0
    )


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.page_archive(spark, medium_dir), spec_sql.ARCHIVED_PAGES, medium_dir
    )
