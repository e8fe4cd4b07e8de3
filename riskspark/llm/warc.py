"""Write web pages as WARC 1.1 files, and read WARC files, including corrupt ones.

All I/O uses Spark's own readers and writers, so files can be in any storage that Spark supports. Each file is read by
a single task and must be smaller than 2 GB; the format recommends 1 GB.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskspark import files
from riskspark.batches import Batches
from riskspark.llm.arrays import rows_to_batches, slice_batches
from riskspark.llm.frames import map_text_batches
from riskspark.workspace import run_concurrently

FILE_BYTES = 32 << 20
GZIP_LEVEL = 1
READ_AHEAD_BYTES = 8 << 10

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_EMPTY_MEMBER = zlib.compress(b"", GZIP_LEVEL, _GZIP_FORMAT)
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/\d\.\d+\r\n")
_HEADER = re.compile(rb"WARC/\d\.\d+\r\n((?:[^\r\n]+\r\n)+)\r\n")
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "intact": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class Segment(NamedTuple):
    """A byte range of a file: either a record with lower-case header names, or unparseable bytes with no headers."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    @property
    def intact(self) -> bool:
        """Whether this is a record that matches its block digest. Missing or unsupported digests are not checked."""
        algorithm, _, expected_digest = (
            self.headers.get("warc-block-digest", "").lower().partition(":")
        )
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return bool(self.headers)
        digest = hashlib.new(algorithm, self.block).digest()
        return expected_digest == digest.hex() or expected_digest.rstrip(
            "="
        ) == base64.b32encode(digest).decode().lower().rstrip("=")


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = FILE_BYTES
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new folder as individually gzipped response records.

    A null ``html`` becomes an empty body and a null ``url`` becomes ``about:blank``. Every row, even a very long or
    duplicate one, gets a record with a unique id. Other columns are ignored, and an empty input writes an empty folder.
    """
    pages_df = pages.select(
        col("page_id").cast("string"),
        coalesce(nullif("url", lit("")), lit("about:blank")).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("html"),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives_df = map_text_batches(
        pages_df,
        partial(_pack_files, date=date, file_bytes=file_bytes),
        "file string, content binary",
    )
    write_files(archives_df, folder)


def write_files(archives: DataFrame, folder: str) -> None:
    """Write each row's gzip ``content`` to a new folder, using ``file`` as the file name.

    Uses Spark's text writer, so only successful tasks commit files. That writer always appends a line separator, which
    is set to the zero byte that ends any gzip member under 16 MiB. A larger final member is followed by an empty one.
    """
    spark = archives.sparkSession
    content = col("content")
    ends_in_zero = substring(content, -1, 1) == lit(b"\0")
    zero_terminated = when(ends_in_zero, content).otherwise(
        concat(content, lit(_EMPTY_MEMBER))
    )
    lines_df = archives.select(
        "file",
        substring(zero_terminated, 1, F.length(zero_terminated) - 1).cast("string"),
    )
    staging = files.ManagedDirectory(
        spark, f"{files.ManagedDirectory(spark, folder).path}/_staging"
    )
    lines_df.write.mode("append").partitionBy("file").text(
        staging.path, compression="none", lineSep="\0"
    )
    staged_paths = files.glob_paths(spark, f"{staging.path}/file=*/part-*")
    names = [
        unquote(path.split("/")[-2].removeprefix("file=")) for path in staged_paths
    ]
    run_concurrently(
        spark,
        [
            partial(files.rename, spark, path, f"{folder}/{name}")
            for path, name in zip(staged_paths, names)
        ],
    )
    staging.remove()


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative path (``file``) and ``content`` of every non-empty ``.warc`` and ``.warc.gz`` file."""
    files_df = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    relative_path = substr(col("path"), lit(len(files.qualify_path(spark, folder)) + 2))
    return files_df.select(relative_path.alias("file"), "content")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``file``, ``offset``, ``length``, ``headers`` and ``payload`` (the block minus HTTP headers).

    ``intact`` is false for a record that fails its digest check, and for an unparseable byte range, after which
    reading resumes.
    """

    def parse_records(batches: Batches) -> Iterator[tuple]:
        for name, content in iter_file_contents(batches):
            for segment in iter_segments(content):
                is_http = segment.headers.get("content-type", "").startswith(
                    "application/http"
                )
                payload = (
                    segment.block.partition(_BLANK_LINE)[2]
                    if is_http
                    else segment.block
                )
                yield name, segment.offset, segment.length, segment.intact, segment.headers, payload

    return map_text_batches(
        read_files(spark, folder),
        lambda batches: rows_to_batches(parse_records(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def iter_file_contents(batches: Batches) -> Iterator[tuple[str, memoryview]]:
    """Yield the name and a zero-copy view of each file in a task's ``read_files`` batches."""
    for batch in batches:
        for name, content in zip(batch["file"], batch["content"]):
            yield name.as_py(), memoryview(content.as_buffer()).cast("B")


def iter_segments(content: memoryview) -> Iterator[Segment]:
    """Split a file into contiguous segments: plain or individually gzipped records, and corrupt bytes between them."""
    consumed = 0
    candidate = _RECORD_START.search(content)
    while candidate:
        offset = candidate.start()
        record = (
            _read_member(content, offset)
            if candidate[0] == _GZIP_MAGIC
            else _read_record(content, offset)
        )
        if record:
            if offset > consumed:
                yield Segment(consumed, offset - consumed, {}, b"")
            yield record
            consumed = offset + record.length
        candidate = _RECORD_START.search(content, max(consumed, offset + 1))
    if consumed < len(content):
        yield Segment(consumed, len(content) - consumed, {}, b"")


def _read_member(content: memoryview, offset: int) -> Segment | None:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    chunks = []
    end = offset
    try:
        while not decompressor.eof and end < len(content):
            chunks.append(
                decompressor.decompress(content[end : end + READ_AHEAD_BYTES])
            )
            end = min(end + READ_AHEAD_BYTES, len(content))
    except zlib.error:
        return None
    decompressed = b"".join(chunks)
    record = _read_record(decompressed, 0) if decompressor.eof else None
    if record is None or record.length < len(decompressed):
        return None
    end -= len(decompressor.unused_data)
    padding = (
        len(_EMPTY_MEMBER)
        if content[end : end + len(_EMPTY_MEMBER)] == _EMPTY_MEMBER
        else 0
    )
    return record._replace(offset=offset, length=end + padding - offset)


def _read_record(content: memoryview | bytes, offset: int) -> Segment | None:
    header_match = _HEADER.match(content, offset)
    if not header_match:
        return None
    lines = re.sub(r"\r\n[ \t]+", " ", header_match[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        return None
    end = header_match.end() + int(headers["content-length"])
    if content[end : end + len(_BLANK_LINE)] != _BLANK_LINE:
        return None
    return Segment(
        offset,
        end + len(_BLANK_LINE) - offset,
        headers,
        bytes(content[header_match.end() : end]),
    )


def _pack_files(batches: Batches, date: str, file_bytes: int) -> Batches:
    pages = (
        page for chunk in slice_batches(batches, "html") for page in chunk.to_pylist()
    )
    for file_idx, page in enumerate(pages):
        name = f"pages-{TaskContext.get().partitionId():06}-{file_idx:04}.warc.gz"
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        content = bytearray(
            _build_gzip_member(
                warcinfo_fields, b"format: WARC File Format 1.1\r\n", date, name
            )
        )
        while page:
            fields = {
                "WARC-Type": "response",
                "WARC-Target-URI": re.sub(
                    r"[\x00-\x20]", lambda match: quote(match[0]), page["url"]
                ),
                "Page-ID": page["page_id"],
                "Content-Type": "application/http; msgtype=response",
            }
            content += _build_gzip_member(
                fields,
                _HTTP_HEAD % len(page["html"]) + page["html"],
                date,
                f"{name}/{len(content)}",
            )
            page = next(pages, None) if len(content) < file_bytes else None
        yield pa.record_batch(
            {"file": [name], "content": pa.array([content], pa.binary())}
        )


def _build_gzip_member(
    fields: dict[str, str | None], block: bytes, date: str, location: str
) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    fields = fields | {
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{location}/{digest}').urn}>",
        "WARC-Date": date,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return _gzip(f"WARC/1.1\r\n{header}\r\n".encode() + block + _BLANK_LINE)


def _gzip(data: bytes) -> bytes:
    return zlib.compress(data, GZIP_LEVEL, _GZIP_FORMAT)
