"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Tasks stream both reads and writes, so memory usage scales with the largest record, not the archive size.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlake.llm.frames import sanitize_utf8, settle
from fleetlake.llm.shards import SHARD_BYTES, ShardWriter, locate
from fleetlake.llm.words import CHUNK_BYTES
from fleetlake.operators.joins import lookup_join, repeat_rows
from fleetlake.operators.reshape import union_all
from fleetlake.session import shuffle_partitions
from fleetlake.sources.files import Folder

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
READ_BYTES = 16 << 10
MAX_HEADER_BYTES = 16 << 20

# Constants defined by the gzip and WARC formats.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SUFFIX = ".warc.gz"


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``pages_df`` (``page_id``, ``url``, ``html``) to a new folder.

    Returns each record's ``page_id``, ``file``, ``offset`` and ``length``. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a response record,
    and the rest become revisit records that reference it and omit the payload. Null IDs sort last,
    ties are broken by the smallest URL, and only one copy of a duplicate row can be the response.

    Null HTML is written as an empty payload, and payloads are never truncated. A null URL is written
    as ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns
    are ignored. Empty input produces no files.
    """
    output_dir = Folder(pages_df.sparkSession, folder)
    if output_dir.names("*"):
        raise FileExistsError(f"{folder} is not empty")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_shards,
        folder=f"{output_dir.uri}/_staging",
        date=date,
        shard_bytes=shard_bytes,
    )
    planned_df = _plan_records(pages_df, min_revisit_bytes)
    index_df = settle(
        planned_df.mapInArrow(
            write_partition, "page_id long, file string, offset long, length long"
        )
    )
    # The successful attempt of each task is only known once the index is materialized.
    committed_df = (
        index_df.select("file")
        .distinct()
        .repartition(shuffle_partitions(pages_df.sparkSession), "file")
    )
    committed_df.mapInArrow(
        partial(_publish_staged_files, folder=output_dir.uri), committed_df.schema
    ).count()
    return index_df


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read all ``*.warc.gz`` files under a folder into a DataFrame with ``RECORD_SCHEMA``.

    Each file is read sequentially by a single task. A record's block is delimited by its Content-Length,
    and its block and payload digests are verified. ``payload`` is the block without its HTTP headers,
    and is empty for revisit records. Missing headers are null. A corrupt record raises an error if
    ``strict`` is set; otherwise it produces a row with ``error`` populated, and reading resumes at the
    next gzip member. A missing or empty folder returns an empty DataFrame.
    """
    schema = from_arrow_schema(RECORD_SCHEMA)
    if not Folder(spark, folder).exists():
        return spark.createDataFrame([], schema)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    return (
        reader.load(folder)
        .select("path")
        .mapInArrow(partial(_read_archive_batches, strict=strict), schema)
    )


def read_records(
    stream: BinaryIO, read_bytes: int = READ_BYTES
) -> Iterator[dict[str, Any]]:
    """Yield an archive's records in order, each with its gzip member's ``offset`` and its fields or an ``error``."""
    offset = 0
    while stream.read(1):
        try:
            yield {
                "offset": offset,
                **_parse_record(_GzipMember(stream, offset, read_bytes)),
            }
            offset = stream.tell()
        except (ValueError, zlib.error) as error:
            yield {"offset": offset, "error": str(error)}
            offset = stream.seek(_find_next_record(stream, offset + 1, read_bytes))


class _GzipMember:
    """A lazily decompressed gzip member. Once it is fully read, the stream is positioned at the next member."""

    def __init__(self, stream: BinaryIO, offset: int, read_bytes: int):
        stream.seek(offset)
        self._stream = stream
        self._read_bytes = read_bytes
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def read(self, size: int) -> bytes:
        """Read the next ``size`` decompressed bytes, or fewer at the end of the member."""
        chunks = []
        while size > 0 and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                self._read_bytes
            )
            chunks.append(self._inflater.decompress(compressed, min(size, CHUNK_BYTES)))
            size -= len(chunks[-1])
            if self._inflater.eof:
                self._stream.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not chunks[-1]:
                raise ValueError("the file ends within the record")
        return b"".join(chunks)


def _parse_record(member: _GzipMember) -> dict[str, Any]:
    buffer = b""
    while (
        _BLANK_LINE not in buffer
        and len(buffer) < MAX_HEADER_BYTES
        and (chunk := member.read(len(buffer) + 1024))
    ):
        buffer += chunk
    header, blank_line, body = buffer.partition(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    fields = {
        name.lower(): value.strip(" \t\r\n")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not (
        blank_line
        and version.startswith("WARC/")
        and fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("the member has no WARC header with a Content-Length")

    content_length = int(fields["content-length"])
    body += member.read(content_length + len(_BLANK_LINE) + 1 - len(body))
    if body[content_length:] != _BLANK_LINE:
        raise ValueError("the record does not end where its Content-Length says")
    block = body[:content_length]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = (
        b"".join(re.split(rb"\r?\n\r?\n", block, maxsplit=1)[1:]) if is_http else block
    )
    _verify_digest(fields, "warc-block-digest", block)
    if fields.get("warc-type") != "revisit":
        _verify_digest(fields, "warc-payload-digest", payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": payload,
    }


def _verify_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    """Verify a digest field, if present. Its format is ``algorithm:digest``, with the digest in Base32 or hex."""
    if field_name in fields:
        algorithm, _, expected = fields[field_name].partition(":")
        digest = hashlib.new(algorithm.lower().replace("sha-", "sha"), content).digest()
        if expected.upper().rstrip("=") not in (
            _base32(digest).rstrip("="),
            digest.hex().upper(),
        ):
            raise ValueError(f"the {field_name} does not match")


def _find_next_record(stream: BinaryIO, offset: int, read_bytes: int) -> int:
    """Return the offset of the first gzipped WARC record at or after ``offset``, or EOF if there is none."""
    while True:
        stream.seek(offset)
        window = stream.read(read_bytes + len(_GZIP_MAGIC) - 1)
        for match in re.finditer(_GZIP_MAGIC, window):
            with suppress(ValueError, zlib.error):
                if (
                    _GzipMember(stream, offset + match.start(), read_bytes).read(5)
                    == b"WARC/"
                ):
                    return offset + match.start()
        if len(window) < read_bytes:
            return offset + len(window)
        offset += read_bytes


def _read_archive_batches(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        filesystem, path = locate(uri)
        with io.BufferedReader(filesystem.open_input_file(path), CHUNK_BYTES) as stream:
            for record in read_records(stream):
                if strict and "error" in record:
                    raise ValueError(
                        f"{uri}, offset {record['offset']}: {record['error']}"
                    )
                buffered_rows.append({"file": uri, **record})
                buffered_bytes += 1024 + len(record.get("payload", b""))
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, RECORD_SCHEMA)
                    buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, RECORD_SCHEMA)


def _plan_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each record's ``page`` and ``content``, with either its ``payload`` or the ``original`` it revisits.

    Duplicate payloads are combined map-side, so even a page that accounts for a third of the crawl
    is shuffled only once per task.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashes = (F.xxhash64(payload).alias("check"), F.sha1(payload).alias("sha1"))
    content = F.struct(*hashes, F.length(payload).alias("size"))
    page_id = F.col("page_id").cast("long").alias("page_id")
    page = F.struct(F.isnull("page_id").alias("unnamed"), page_id, sanitize_utf8("url"))
    pages_df = pages_df.select(
        content.alias("content"), page.alias("page"), payload.alias("payload")
    )
    originals_df = pages_df.groupBy("content").agg(
        F.min("page").alias("page"), F.first("payload").alias("payload")
    )

    small_payload = F.when(
        F.length("payload") < min_revisit_bytes, F.col("payload")
    ).alias("payload")
    page_counts_df = settle(pages_df.groupBy("content", "page", small_payload).count())
    first_pages_df = page_counts_df.groupBy("content").agg(
        F.min("page").alias("original")
    )
    duplicates_df = (
        lookup_join(page_counts_df, first_pages_df, "content", "inner")
        .withColumn(
            "count", F.col("count") - (F.col("page") == F.col("original")).cast("int")
        )
        .where("count > 0")
        .withColumn("original", F.when(F.isnull("payload"), F.col("original")))
    )
    return union_all(
        [
            originals_df.withColumn("is_first", F.lit(True)),
            repeat_rows(duplicates_df, "count", "page"),
        ]
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    archive_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{folder} {date}")
    with ShardWriter(folder, _SUFFIX, shard_bytes) as writer:
        for batch in batches:
            records = (
                _format_record(archive_id, date, **row.as_py())
                for row in batch.to_struct_array()
            )
            members = (
                gzip.compress(record, compresslevel=6, mtime=0) for record in records
            )
            locations = zip(
                *((*writer.append(member), len(member)) for member in members)
            )
            columns = dict(zip(("file", "offset", "length"), map(list, locations)))
            yield pa.record_batch(
                {"page_id": batch["page"].field("page_id"), **columns}
            )


def _format_record(
    archive_id: uuid.UUID,
    date: str,
    content: dict,
    page: dict,
    payload: bytes | None,
    is_first: bool,
    original: dict,
) -> bytes:
    """Serialize a WARC record. A payload's first record gets a content-derived ID so revisits can reference it."""
    original_id = uuid.uuid5(archive_id, f"{content['sha1']} {content['check']}")
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {content['size']}"
    block = http_header.encode() + _BLANK_LINE + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{(original_id if is_first else uuid.uuid4()).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(page["url"]),
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(content['sha1']))}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original_id.urn}>",
            "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _publish_staged_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = locate(folder)
    for batch in batches:
        for file_name in batch["file"].to_pylist():
            if (
                filesystem.get_file_info(f"{path}/{file_name}").type
                == fs.FileType.NotFound
            ):
                filesystem.move(f"{path}/_staging/{file_name}", f"{path}/{file_name}")
        yield batch


def _to_target_uri(url: str | None) -> str:
    return (
        "about:blank"
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
