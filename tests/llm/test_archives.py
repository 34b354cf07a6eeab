"""Tests for ARC and WARC handling. All archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import uuid
import zlib

from cardscreen.llm.archive_files import read_arc, read_warc, write_gzip_members
from cardscreen.llm.warc import convert_arc
from tests.llm.corpora import sha256
from tests.support import assert_rows, records

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAYLOAD = (
    b"\xff\x00\nhttp://inner.invalid/ 1.1.1.1 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
    * 3
)


def arc_record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode() + block + b"\n"


def test_converts_arc_v1_and_v2_with_generated_fields_and_revisit_records(
    spark, tmp_path
):
    v1_records = [
        arc_record(
            "filedesc://a.arc 0 19960923142103 text/plain",
            b"1 0 Test\nURL IP-address ...\n",
        ),
        arc_record(
            "http://a.invalid/a b 127.10.100.2 19961104142103 text/html; charset=x",
            HTTP_HEADER + PAYLOAD,
        ),
        arc_record(
            "dns:a.invalid 127.0.0.1 199611041421 text/dns",
            b"a.invalid. 60 IN A 127.10.100.2",
        ),
        *[
            arc_record(
                "http://a.invalid/tiny 127.10.100.2 19961104142104 no-type",
                HTTP_HEADER + b"x" * 99,
            )
        ]
        * 2,
    ]
    v2_records = [
        arc_record(
            "filedesc://b.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 b.arc",
            b"2 0 Test\nURL ...\n",
        ),
        arc_record(
            "http://b.invalid/ 127.0.0.9 19960101000000 text/html 200 abc - 209 b.arc",
            HTTP_HEADER + PAYLOAD,
        ),
        arc_record(
            "http://b.invalid/empty 127.0.0.9 19960101000001 text/html 200 - - 999 b.arc",
            HTTP_HEADER,
        ),
    ]
    source_dir = tmp_path / "arc"
    source_dir.mkdir()
    (source_dir / "a.arc").write_bytes(b"".join(v1_records))
    (source_dir / "b.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    assert_rows(
        read_arc(spark, str(source_dir)).groupBy("version").count(), [(1, 5), (2, 3)]
    )

    target_dirs = [str(tmp_path / name) for name in ("warc", "again")]
    assert all(
        convert_arc(spark, str(source_dir), target_dir).isEmpty()
        for target_dir in target_dirs
    )
    assert_rows(
        *(read_warc(spark, target_dir).select("headers") for target_dir in target_dirs)
    )
    warc_records = [
        {**row, **dict(row["headers"])}
        for row in records(read_warc(spark, target_dirs[0]))
    ]
    assert len({uuid.UUID(row["warc-record-id"][1:-1]) for row in warc_records}) == 8
    for row in warc_records:
        assert row["warc-block-digest"] == "sha256:" + sha256(
            (row["http_headers"] or b"") + row["payload"]
        )

    by_uri = {row["warc-target-uri"]: row for row in warc_records}
    original = by_uri["http://b.invalid/"]
    revisit = by_uri["http://a.invalid/a%20b"]
    assert (original["payload"], revisit["payload"], revisit["http_headers"]) == (
        PAYLOAD,
        b"",
        HTTP_HEADER,
    )
    assert revisit["warc-refers-to"] == original["warc-record-id"]
    assert revisit["warc-payload-digest"] == "sha256:" + sha256(PAYLOAD)
    assert (revisit["warc-date"], revisit["warc-refers-to-date"]) == (
        "1996-11-04T14:21:03Z",
        "1996-01-01T00:00:00Z",
    )
    assert by_uri["dns:a.invalid"]["warc-date"] == "1996-11-04T14:21:00Z"
    assert sorted(row["warc-type"] for row in warc_records) == [
        *["metadata"] * 2,
        "resource",
        *["response"] * 4,
        "revisit",
    ]

    for path in (tmp_path / "warc").glob("*.warc.gz"):
        member = zlib.decompressobj(31).decompress(path.read_bytes())
        assert (
            member.startswith(b"WARC/1.1\r\nWARC-Type: ")
            and member.count(b"WARC-Record-ID") == 1
        )


def test_reports_corrupt_records_and_converts_valid_ones(spark, tmp_path):
    valid_record = arc_record(
        "http://a.invalid/ 127.0.0.1 20010101000000 text/html", HTTP_HEADER
    )
    files = {
        "header.arc": valid_record + b"no header\nnor this\n" + valid_record,
        "date.arc": valid_record.replace(b"20010101", b"20011341"),
        "short.arc": valid_record
        + b"http://a.invalid/ 127.0.0.1 20010101000000 text/html 999999999999\nabc",
        "cut.arc.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:20],
        "empty.arc": b"",
    }
    (tmp_path / "arc").mkdir()
    for name, content in files.items():
        (tmp_path / "arc" / name).write_bytes(content)
    errors_df = convert_arc(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc")
    ).select("problem", "offset")
    expected = [
        ("bad_header", len(valid_record)),
        ("bad_date", 0),
        ("truncated", len(valid_record)),
        ("bad_compression", None),
    ]
    assert_rows(errors_df, expected)
    assert (
        read_warc(spark, str(tmp_path / "warc")).filter("problem IS NULL").count() == 4
    )


def test_writes_large_gzip_member_without_truncation(spark, tmp_path):
    write_gzip_members(
        spark.range(1),
        lambda _: [b"x" * (1 << 24), b"", b"end"],
        str(tmp_path / "out"),
        ".gz",
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("*.gz")
    )
    assert content == b"x" * (1 << 24) + b"end"


def test_parses_folded_and_duplicate_warc_headers(spark, tmp_path):
    header = (
        b"WARC/1.0\r\nNote: one\r\n\ttwo\r\nNOTE: later\r\ncontent-length: 2\r\n\r\n"
    )
    (tmp_path / "other.warc").write_bytes(header + b"ab\r\n\r\nrubbish\n")
    actual_df = read_warc(spark, str(tmp_path)).select(
        "headers.note", "payload", "problem"
    )
    assert_rows(
        actual_df, [("one two", b"ab", None), (None, b"rubbish\n", "bad_header")]
    )
