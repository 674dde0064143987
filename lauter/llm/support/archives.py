"""Shared utilities for the ARC and WARC readers."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from lauter.llm.support.arrays import SLICE_BYTES

_HTTP_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a directory or glob as `path` and `content`.

    Each file is loaded whole by one task and is limited to 2 GB.
    """
    return spark.read.format("binaryFile").load(path).select("path", "content")


def parse_archives(
    files: DataFrame,
    record_parser: Callable[[BinaryIO], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each file through `record_parser`, decompressing it if it is gzipped."""

    def read_records(content: bytes) -> Iterator[dict]:
        stream = io.BytesIO(content)
        try:
            yield from record_parser(
                gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"offset": -1, "payload": b"", "problem": "broken compression"}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in read_records(content.as_py() or b""):
                    rows.append({"path": path, "http_head": b"", **record})
                    n_bytes += len(record["payload"]) + 1024
                    if n_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt declared length cannot over-allocate."""
    chunks = []
    while length and (chunk := stream.read(min(length, SLICE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into (status line and headers, body). Non-HTTP input is all body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = (
        match.end() if (match := _HTTP_HEADER_END_PATTERN.search(block)) else len(block)
    )
    return block[:end], block[end:]
