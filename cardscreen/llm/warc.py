"""Convert legacy ARC archives to WARC 1.1 and deduplicate their payloads.

ARC records have no identifiers, types or digests, and use their own timestamp format. These WARC fields are
derived from each record's content and file position, so the conversion is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    regexp_replace,
    replace,
    rpad,
    sha2,
    struct,
    when,
)

from cardscreen.llm.archive_files import read_arc, write_gzip_members
from cardscreen.llm.workspace import workspace
from cardscreen.operators.joins import lookup_join
from cardscreen.store.scratch import materialize

# The profile defined by the WARC standard for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_LINE_END = "\r\n"


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert the ARC files at ``source`` to ``.warc.gz`` in the new folder ``target``, one gzip member per record.

    HTTP responses become ``response`` records, version blocks become ``metadata`` and everything else ``resource``.
    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one remains a response and
    the others become ``revisit`` records that refer to it. The original is the record with the lowest ``precedence``
    (an expression over the columns of ``read_arc``), or the earliest by default; ties are broken by record id.
    Payloads of any length, including empty ones, are copied byte for byte, and duplicate records are not merged.

    Returns the ``file``, ``offset`` and ``problem`` of any input that was too corrupt to convert.
    """
    records = _add_warc_fields(read_arc(spark, source))
    is_valid = col("problem").isNull()
    can_deduplicate = (
        is_valid
        & col("http_headers").isNotNull()
        & (length("payload") >= min_revisit_bytes)
    )
    records = records.withColumn(
        "shared_digest", when(can_deduplicate, col("payload_digest"))
    )
    rank = col("warc_date") if precedence is None else precedence
    candidate = struct(
        rank.alias("rank"), "record_id", "target_uri", "warc_date"
    ).alias("claim")
    with workspace(spark) as scratch:
        record_index = scratch.store(
            records.select("file", "offset", "problem", "shared_digest", candidate)
        )
        digest_groups = record_index.groupBy("shared_digest").agg(
            F.min("claim").alias("original"), count("*").alias("copies")
        )
        originals = scratch.store(digest_groups.filter("copies > 1").drop("copies"))
        warc_records = lookup_join(
            records.filter(is_valid), originals, "shared_digest"
        ).select(_build_warc_record().alias("record"))
        write_gzip_members(
            warc_records, lambda batch: batch["record"].to_pylist(), target, ".warc.gz"
        )
        return materialize(
            record_index.filter(~is_valid).select("file", "offset", "problem")
        )


def _add_warc_fields(records: DataFrame) -> DataFrame:
    """Add the WARC fields missing from ARC. The record id is a version 8 UUID hashed from the record's origin."""
    iso_date = regexp_replace(
        rpad("date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    origin = concat_ws(" ", "file", "offset", "url", "date", "payload_digest")
    uuid = regexp_replace(
        sha2(origin, 256),
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )
    derived_columns = {
        "payload_digest": sha2("payload", 256),
        "target_uri": replace(
            replace("url", lit(" "), lit("%20")), lit("\r"), lit("%0D")
        ),
        "warc_date": iso_date,
        "problem": coalesce(
            "problem", when(iso_date.try_cast("timestamp").isNull(), "bad_date")
        ),
    }
    return records.withColumns(derived_columns).withColumn("record_id", uuid)


def _build_warc_record() -> Column:
    is_http = col("http_headers").isNotNull()
    is_version_block = col("url").startswith("filedesc:")
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    record_type = (
        when(is_revisit, "revisit")
        .when(is_http, "response")
        .when(is_version_block, "metadata")
    )
    block = concat(
        coalesce("http_headers", lit(b"")),
        when(is_revisit, b"").otherwise(col("payload")),
    )
    declared_type = when(col("content_type").contains("/"), col("content_type"))
    content_type = when(is_http, "application/http;msgtype=response").otherwise(
        declared_type
    )
    headers = {
        "WARC-Type": record_type.otherwise("resource"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("warc_date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-IP-Address": when(~col("ip").isin("-", "0", "0.0.0.0"), col("ip")),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.target_uri")),
        "WARC-Refers-To-Date": when(is_revisit, col("original.warc_date")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "payload_digest"),
        "WARC-Block-Digest": concat(lit("sha256:"), sha2(block, 256)),
        "Content-Type": coalesce(content_type, lit("application/octet-stream")),
        "Content-Length": length(block).cast("string"),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    separator = lit((2 * _LINE_END).encode())
    return concat(
        concat_ws(_LINE_END, lit("WARC/1.1"), *header_lines).cast("binary"),
        separator,
        block,
        separator,
    )
