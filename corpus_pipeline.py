"""Build packed training sequences from raw documents: filter, deduplicate in three passes, tokenize and pack.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns. Rows with a null
``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and null text is treated as empty.
Other columns may be nullable and have any name. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, size, struct

from cardscreen.llm.corpus import deduplicate_by_doc_id
from cardscreen.llm.exact_dedup import find_exact_duplicates
from cardscreen.llm.near_dedup import find_near_duplicates
from cardscreen.llm.packing import tokenize_into_pieces, place_pieces
from cardscreen.llm.quality import judge_quality
from cardscreen.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    read_documents,
    resolve_tokenizer_path,
)
from cardscreen.llm.suffix_dedup import remove_repeated_passages
from cardscreen.llm.workspace import workspace
from cardscreen.store.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and the thresholds for their language and source."""
    return _filter_kept_documents(docs, judge_quality(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest (the first on ties)."""
    return _filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return _filter_kept_documents(docs, find_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents and update ``n_chars``.

    Multi-byte characters are never split. Fully removed documents are dropped; those without repeats are unchanged.
    """
    trimmed_df = remove_repeated_passages(docs, whole_characters=True).filter(
        size("removed") > 0
    )
    joined_df = _pack_unique_documents(docs).join(
        trimmed_df.select("doc_id", col("kept").cast("string")), "doc_id", "left"
    )
    updated_row = col("row").withField("text", coalesce("kept", "row.text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", coalesce(n_chars, "row.n_chars"))
    return (
        joined_df.filter(~col("kept").eqNullSafe(""))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token IDs, checksum and position in its sequence."""
    pieces_df = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    packed_df = place_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    with workspace(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def _pack_unique_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_doc_id(docs).select("doc_id", struct("*").alias("row"))


def _filter_kept_documents(docs: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    return (
        _pack_unique_documents(docs)
        .join(verdicts_df.filter("NOT kept").select("doc_id"), "doc_id", "anti")
        .select("row.*")
    )
