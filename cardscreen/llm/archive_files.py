"""Read and write web archives: ARC (versions 1 and 2) and WARC files.

I/O uses Spark's built-in reader and writer, so any file system Spark supports will work, and a failed task leaves no
partial file. Each task loads whole compressed files into memory, which is fine for a typical 100 MB ARC file, and
decompresses them one record at a time.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    get,
    lit,
    lower,
    map_from_entries,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardscreen.store import files

_ARC_FIELDS = "version INT, url STRING, ip STRING, date STRING, content_type STRING, status STRING, checksum STRING"
_COMMON_FIELDS = (
    "file STRING, offset BIGINT, http_headers BINARY, payload BINARY, problem STRING"
)
_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31

# Record header patterns for each ARC version. Old crawlers left spaces in URLs and content types.
_ARC_HEADER_PREFIX = r"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?) "
_ARC_HEADERS = {
    1: re.compile(_ARC_HEADER_PREFIX + r"(?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _ARC_HEADER_PREFIX
        + r"(?P<status>\S+) (?P<checksum>\S+) \S+ \d+ \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_WARC_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})\s*$")
_WARC_HTTP = re.compile(rb"(?im)^content-type:[ \t]*application/http")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read records and their header fields from plain or gzipped ARC files, including version blocks.

    ``offset`` is in uncompressed bytes. ``http_headers`` is null unless the record is an HTTP response. A corrupt
    section produces one row with ``problem`` set, and parsing resumes at the next header line. Only a decompression
    error (``bad_compression``) skips the rest of the file.
    """
    return _read_records(spark, path, _parse_arc, _ARC_FIELDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files like ``read_arc``, with a ``headers`` map keyed by lower-case field name."""
    unfolded = regexp_replace(replace("header", lit("\r")), r"\n[ \t]+", " ")
    lines = array_remove(split(unfolded, "\n"), "")
    records = _read_records(spark, path, _parse_warc, "header STRING")
    with_fields = records.withColumn(
        "fields", transform(lines, lambda line: split(line, ":", 2))
    )
    with_names = with_fields.withColumn(
        "names", transform("fields", lambda field: lower(field[0]))
    )
    entries = zip_with(
        "names", "fields", lambda name, field: struct(name, trim(get(field, 1)))
    )
    # Deduplicate header fields by name, keeping the first occurrence.
    unique_entries = F.filter(
        entries, lambda _, i: array_position("names", get("names", i)) == i + 1
    )
    return with_names.select(
        map_from_entries(unique_entries).alias("headers"), *records.columns[1:]
    )


def gzip_member(data: bytes) -> bytes:
    """Compress ``data`` into a gzip member. Members can be concatenated and decompressed independently."""
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    return compressor.compress(data) + compressor.flush()


def write_gzip_members(
    df: DataFrame, serialize: Callable[..., Iterable[bytes]], path: str, suffix: str
) -> None:
    """Write one file per partition to a new folder, with one gzip member per item of ``serialize(batch)``.

    Spark's text writer copies bytes unchanged, but always appends a line separator. A member's last byte is the
    most significant byte of its uncompressed size, which is nearly always zero, so it doubles as the separator.
    """

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = map(gzip_member, serialize(batch))
            lines = [
                (member + gzip_member(b"") if member[-1] else member)[:-1]
                for member in members
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    df.mapInArrow(compress_batches, "line BINARY").select(
        col("line").cast("string")
    ).write.text(path, "none", "\0")
    for name in files.glob(df.sparkSession, path, "part-*.txt"):
        files.rename(
            df.sparkSession,
            f"{path}/{name}",
            f"{path}/{name.removesuffix('.txt')}{suffix}",
        )


def _read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    format_fields: str,
) -> DataFrame:
    schema = StructType.fromDDL(f"{format_fields}, {_COMMON_FIELDS}")
    arrow_schema = to_arrow_schema(schema)

    def parse_file(content: bytes) -> Iterator[dict]:
        stream = io.BytesIO(content)
        try:
            yield from parse(
                gzip.GzipFile(fileobj=stream)
                if content.startswith(_GZIP_MAGIC)
                else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"problem": "bad_compression"}

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file_path, content in (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"])
        ):
            for record in parse_file(content.as_py()):
                buffer.append({**record, "file": file_path})
                buffered_bytes += len(record.get("payload", b"")) + 512
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_batches, schema)
    )


def _parse_arc(stream: BinaryIO) -> Iterator[dict]:
    version, offset, in_sync = 1, 0, True
    for line in iter(stream.readline, b""):
        start, offset = offset, offset + len(line)
        if line.isspace():
            continue
        text = line.decode(errors="replace")
        if text.startswith("filedesc:"):
            version = 2 if _ARC_HEADERS[2].fullmatch(text) else 1
        header = _ARC_HEADERS[version].fullmatch(text)
        if header:
            fields = header.groupdict()
            length = int(fields.pop("length"))
            offset += length
            yield {
                **fields,
                "version": version,
                "offset": start,
                **_read_block(stream, length, may_be_http=True),
            }
        elif in_sync:
            yield {"offset": start, "payload": line, "problem": "bad_header"}
        in_sync = bool(header)


def _parse_warc(stream: BinaryIO) -> Iterator[dict]:
    offset, in_sync = 0, True
    for line in iter(stream.readline, b""):
        start, offset = offset, offset + len(line)
        if line.isspace():
            continue
        header = b""
        while line.startswith(b"WARC/") and (field := stream.readline()):
            header += field
            if field.isspace():
                break
        length_match = _WARC_LENGTH.search(header)
        offset += len(header) + (int(length_match[1]) if length_match else 0)
        if length_match:
            block = _read_block(
                stream,
                int(length_match[1]),
                may_be_http=bool(_WARC_HTTP.search(header)),
            )
            yield {"header": header.decode(errors="replace"), "offset": start, **block}
        elif in_sync:
            yield {"offset": start, "payload": line + header, "problem": "bad_header"}
        in_sync = bool(length_match)


def _read_block(stream: BinaryIO, length: int, may_be_http: bool) -> dict:
    """Read a record's content block in chunks, because a corrupt header may declare an arbitrarily large length."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    block = b"".join(chunks)
    if length:
        return {"payload": block, "problem": "truncated"}
    if not (may_be_http and block.startswith(b"HTTP/")):
        return {"payload": block}
    blank_line = _BLANK_LINE.search(block)
    headers_end = blank_line.end() if blank_line else len(block)
    return {"http_headers": block[:headers_end], "payload": block[headers_end:]}
