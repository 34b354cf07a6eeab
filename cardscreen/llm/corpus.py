"""Shared helpers for corpus operators: null and duplicate handling, and partitioning documents into blocks."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from cardscreen.llm.arrays import TextBuffer, find_segment_indices, split_lists
from cardscreen.operators.picks import top_rows_per_key
from cardscreen.store.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
BLOCK_BYTES_SETTING = "spark.cardscreen.llm.blockBytes"
_DEFAULT_BLOCK_BYTES = 4 << 20
_BLOCK_BYTES_PER_RECEIVER = 512


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping all columns.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one whose text sorts
    last is kept, with the other columns as tie-breakers. All operators treat null text as empty.
    If there are no duplicate ids, only the id column is scanned and no text is shuffled.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] in (None, 1):
        return valid_docs
    row_structs = valid_docs.select("doc_id", struct("*").alias("row"))
    sort_order = [desc("row.text"), to_json("row")]
    return materialize(
        top_rows_per_key(row_structs, ["doc_id"], sort_order, 1, "rank").select("row.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a non-null ``text``, deduplicated with ``deduplicate_by_doc_id``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_doc_id(
        docs.select(col("doc_id").cast("long"), text.alias("text"))
    )


def total(df: DataFrame, value: Column) -> int:
    """Sum an integer expression over all rows. Used to divide a step's work into tasks."""
    return df.agg(F.sum(value)).first()[0] or 0


def block_bytes(spark: SparkSession) -> int:
    """Return the bytes of text a task processes at a time. Other work sizes derive from it; results are unaffected."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Work units are sized below their limit if tasks would otherwise be idle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_chunks(total_size: float, chunk_size: float) -> int:
    """Return the number of chunks of ``chunk_size`` needed to cover ``total_size``, with a minimum of one."""
    return max(1, math.ceil(total_size / chunk_size))


def plan_shuffle_hops(spark: SparkSession, num_destinations: int) -> list[int]:
    """Plan an all-to-all shuffle, in which every block sends data to every destination.

    Per-row overhead limits how many pieces a block can usefully be split into, so a large number of destinations is
    reached in several hops with the same fan-out. Returns the number of candidate destinations at the start and
    after each hop: ``[100, 1]`` for a direct shuffle, ``[100, 10, 1]`` for two hops. By default one hop handles
    32 GiB of text, and two handle 256 TiB.
    """
    num_hops = count_chunks(
        math.log(num_destinations),
        math.log(max(2, block_bytes(spark) // _BLOCK_BYTES_PER_RECEIVER)),
    )
    fan_out = max(2, math.ceil(num_destinations ** (1 / num_hops)))
    return [fan_out**remaining_hops for remaining_hops in range(num_hops, -1, -1)]


@dataclass(frozen=True)
class Block:
    """Whole documents held in one task's memory, sorted by id so that their order is the same in every pass."""

    doc_ids: np.ndarray
    texts: TextBuffer

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        """Build a block from an Arrow table with ``doc_id`` and ``text`` columns."""
        sorted_table = table.sort_by("doc_id")
        return cls(
            sorted_table["doc_id"].to_numpy(), TextBuffer.of(sorted_table["text"])
        )


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus hash-partitioned into blocks by id, to avoid skew from a single source or group of duplicates."""

    docs: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> BlockedCorpus:
        """Build a blocked corpus, choosing the number of blocks from the total size of the documents."""
        texts = get_document_texts(docs)
        return cls(
            texts,
            count_chunks(
                total(texts, octet_length("text") + 8), block_bytes(docs.sparkSession)
            ),
        )

    def grouped(self, df: DataFrame | None = None) -> GroupedData:
        """Group the documents, or another DataFrame with a ``doc_id`` column, by ``block``."""
        block_id = pmod(xxhash64("doc_id"), lit(self.count))
        return (
            (self.docs if df is None else df)
            .withColumn("block", block_id)
            .groupBy("block")
        )

    def with_spans(
        self, spans: DataFrame, func: Callable[[Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the documents with ``spans`` (``doc_id``, ``start``, ``length``) and apply ``func`` to each block."""
        cogrouped = self.grouped().cogroup(
            self.grouped(spans.select("doc_id", "start", "length"))
        )
        return cogrouped.applyInArrow(
            lambda block_docs, block_spans: func(Block.of(block_docs), block_spans),
            schema,
        )


@dataclass(frozen=True)
class RemovalSpans:
    """Sorted, disjoint spans of items (bytes or words) to remove from a block. ``offsets`` marks document boundaries."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, block: Block, offsets: np.ndarray, spans: pa.Table) -> RemovalSpans:
        """Merge overlapping or adjacent spans within each document."""
        doc_idx = np.searchsorted(block.doc_ids, spans["doc_id"].to_numpy())
        starts = offsets[doc_idx] + spans["start"].to_numpy()
        starts, ends, doc_idx = (
            np.sort(starts),
            np.sort(starts + spans["length"].to_numpy()),
            np.sort(doc_idx),
        )
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        return cls(offsets, starts[is_boundary[:-1]], ends[is_boundary[1:]])

    def by_document(self) -> pa.Array:
        """Return each document's spans, relative to the start of that document."""
        doc_starts = self.offsets[find_segment_indices(self.offsets, self.starts)]
        spans = pa.StructArray.from_arrays(
            [self.starts - doc_starts, self.ends - doc_starts], ["start", "end"]
        )
        return split_lists(spans, np.searchsorted(self.starts, self.offsets))

    def remainder(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the items to keep, and the document offsets after removal."""
        lengths = np.diff(
            np.r_[0, np.c_[self.starts, self.ends].ravel(), self.offsets[-1]]
        )
        cumulative_removed = np.r_[0, np.cumsum(self.ends - self.starts)][
            np.searchsorted(self.starts, self.offsets)
        ]
        return (
            np.repeat(np.arange(len(lengths)) % 2 == 0, lengths),
            self.offsets - cumulative_removed,
        )


def sum_span_lengths(spans_col: str) -> Column:
    """Return the total length of the spans in the array column ``spans_col``."""
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
