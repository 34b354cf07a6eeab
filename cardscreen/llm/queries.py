"""Queries that run the operators on a directory of Parquet tables, reporting texts and token ids as digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, crc32, sha2, size

from cardscreen.llm.bpe import decode_documents, encode_documents
from cardscreen.llm.corpus import sum_span_lengths
from cardscreen.llm.exact_dedup import find_exact_duplicates
from cardscreen.llm.licenses import scan_licenses
from cardscreen.llm.near_dedup import find_near_duplicates
from cardscreen.llm.packing import tokenize_into_pieces, place_pieces
from cardscreen.llm.quality import judge_quality
from cardscreen.llm.substring_dedup import remove_repeated_windows
from cardscreen.llm.suffix_dedup import remove_repeated_passages
from cardscreen.llm.workspace import workspace
from cardscreen.store.scratch import materialize

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"give the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and return per-document removal statistics."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text licence match and the licences referenced in its notices."""
    matches = scan_licenses(read_documents(spark, data_dir))
    return matches.withColumns(
        {"n_licenses": size("licenses"), "licenses": array_join("licenses", ",")}
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return the placement of each piece."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), tokenizer_path, PACKING_END_ID
    )
    return place_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the thresholds for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    outliers = array_join("outliers", ",").alias("outliers")
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", outliers
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows and return per-document removal statistics."""
    return remove_repeated_windows(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        sum_span_lengths("removed").alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    ranks_path = resolve_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir)
    digests = decode_documents(
        encode_documents(read_documents(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    with workspace(spark):
        return materialize(digests)
