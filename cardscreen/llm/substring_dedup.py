"""Word-level substring deduplication with a count-min sketch prefilter.

The sketch never underestimates how often a window of words occurs, so a window with an estimate of one is unique.
The second pass groups all other windows by their actual words: first within each block, so that a very frequent
window is shuffled only once per block, and then across blocks.

Shuffling windows individually would inflate the text twentyfold. Instead, each window is partitioned by its
minimizer (smallest n-gram hash). Adjacent windows usually share one, so they are shuffled as a single text segment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)

from cardscreen.llm.arrays import (
    TextBuffer,
    mix64,
    lengths_to_offsets,
    find_segment_indices,
    concat_ranges,
    run_offsets,
    split_lists,
    window_hashes,
    window_minima,
    window_starts,
)
from cardscreen.llm.corpus import (
    SPANS_TYPE,
    Block,
    BlockedCorpus,
    RemovalSpans,
    block_bytes,
    count_chunks,
    total,
)
from cardscreen.llm.count_min import with_repeat_estimates
from cardscreen.llm.workspace import Workspace, workspace
from cardscreen.operators.joins import lookup_join
from cardscreen.store.scratch import materialize

_SPANS_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT"
_BLOCK_BYTES_PER_WINDOW = 16


def remove_repeated_windows(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by position. Windows are matched against the original input.
    Returns one row per document: ``doc_id``, ``n_words``, the maximal ``removed`` spans of word positions, and
    ``text``, the remaining words joined by single spaces.

    Null and empty texts have no words, texts shorter than a window keep all words, and no text is truncated. Among
    duplicate texts, the smallest id is kept. Null and duplicate ids are handled as in ``deduplicate_by_doc_id``.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    blocks = BlockedCorpus.of(docs)
    processor = _WindowProcessor(window_words)
    with workspace(docs.sparkSession) as work:
        schema = f"{_SPANS_SCHEMA}, route BIGINT, text STRING"
        block_results = work.store(
            with_repeat_estimates(
                blocks, processor.scan, processor.group_in_block, schema
            )
        )
        buckets = _assign_buckets(
            block_results.filter("route IS NOT NULL"), window_words, work
        )
        cross_block = buckets.groupBy("bucket").applyInArrow(
            lambda table: processor.group_in_bucket(table), _SPANS_SCHEMA
        )
        spans = materialize(
            block_results.filter("route IS NULL")
            .select(*cross_block.columns)
            .union(cross_block)
        )
    return blocks.with_spans(
        spans, _cut, f"doc_id BIGINT, n_words BIGINT, removed {SPANS_TYPE}, text STRING"
    )


@dataclass(frozen=True)
class _WordIndex:
    """The words of a batch of texts and the start positions of all full windows."""

    words: pa.Array
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side duplicate detection for windows of ``width`` words."""

    width: int

    def scan(self, block: Block) -> tuple[_WordIndex, np.ndarray]:
        """Return a block's word index and window hashes."""
        words, offsets = block.texts.words()
        word_index = _WordIndex(
            words,
            offsets,
            TextBuffer.of(words).hashes(),
            window_starts(offsets, self.width),
        )
        return (
            word_index,
            window_hashes(word_index.hashes, self.width)[word_index.starts],
        )

    def group_in_block(
        self, block: Block, word_index: _WordIndex, candidate_mask: np.ndarray
    ) -> pa.Table:
        """Return spans for duplicates within the block, and text segments with routing keys for other candidates."""
        candidates = word_index.starts[candidate_mask]
        is_duplicate = self._seen_before(word_index.words, candidates)
        ngram_size = (self.width + 2) // 3
        minimizers = window_minima(
            mix64(window_hashes(word_index.hashes, ngram_size)),
            self.width - ngram_size + 1,
        )
        routing_keys = np.where(is_duplicate, 0, minimizers[candidates].view(np.int64))
        run_starts, doc_idx, lengths = self._join_neighbours(
            candidates, word_index.offsets, routing_keys, is_duplicate
        )

        segment_lengths = lengths * ~is_duplicate[run_starts]
        words = split_lists(
            word_index.words.take(
                concat_ranges(candidates[run_starts], segment_lengths)
            ),
            lengths_to_offsets(segment_lengths),
        )
        return pa.table(
            {
                "doc_id": block.doc_ids[doc_idx],
                "start": candidates[run_starts] - word_index.offsets[doc_idx],
                "length": lengths,
                "route": pa.array(
                    routing_keys[run_starts], mask=is_duplicate[run_starts]
                ),
                "text": pc.binary_join(words, b" ").view(pa.string()),
            }
        )

    def group_in_bucket(self, segments: pa.Table) -> pa.Table:
        """Return spans for duplicate windows in a bucket's segments, excluding each first occurrence."""
        segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        words, offsets = TextBuffer.of(segments["text"]).words()
        starts = window_starts(offsets, self.width)
        duplicate_starts = starts[self._seen_before(words, starts)]
        run_starts, segment_idx, lengths = self._join_neighbours(
            duplicate_starts, offsets
        )
        span_starts = (
            segments["start"].to_numpy()[segment_idx]
            + duplicate_starts[run_starts]
            - offsets[segment_idx]
        )
        return pa.table(
            {
                "doc_id": segments["doc_id"].to_numpy()[segment_idx],
                "start": span_starts,
                "length": lengths,
            }
        )

    def _seen_before(self, words: pa.Array, starts: np.ndarray) -> np.ndarray:
        """Flag windows that duplicate an earlier one. Relies on Arrow assigning dictionary ids in first-seen order."""
        if not len(starts):
            return np.zeros(0, bool)
        rows = sliding_window_view(
            words.dictionary_encode().indices.to_numpy(), self.width
        )[starts]
        windows = pa.Array.from_buffers(
            pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows.ravel())]
        )
        window_ids = windows.dictionary_encode().indices.to_numpy()
        return np.r_[False, window_ids[1:] <= np.maximum.accumulate(window_ids)[:-1]]

    def _join_neighbours(
        self, starts: np.ndarray, offsets: np.ndarray, *keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge consecutive windows with equal keys and return each run's first index, text index and word count."""
        text_idx = find_segment_indices(offsets, starts)
        run_bounds = run_offsets(starts - np.arange(len(starts)), text_idx, *keys)
        return (
            run_bounds[:-1],
            text_idx[run_bounds[:-1]],
            np.diff(run_bounds) + self.width - 1,
        )


def _assign_buckets(segments: DataFrame, width: int, work: Workspace) -> DataFrame:
    """Give equal windows the same ``bucket``. A bucket that a common phrase overfills is dealt window by window."""
    target_size = block_bytes(segments.sparkSession) / _BLOCK_BYTES_PER_WINDOW
    n_windows = col("length") - width + 1
    n_buckets = lit(count_chunks(total(segments, n_windows), target_size))
    bucketed = segments.withColumn("bucket", pmod("route", n_buckets))
    bucket_sizes = bucketed.groupBy("bucket").agg(F.sum(n_windows).alias("load"))
    skewed_buckets = work.store(
        bucket_sizes.filter(col("load") > 2 * target_size).select("bucket")
    )

    skewed_rows = lookup_join(
        bucketed, skewed_buckets, "bucket", how="semi"
    ).withColumn("words", split("text", " "))
    exploded = skewed_rows.withColumn(
        "at", explode(sequence(lit(0), n_windows.cast("int") - 1))
    )
    window = array_join(F.slice("words", col("at") + 1, width), " ")
    rehashed = exploded.select(
        pmod(xxhash64(window), n_buckets), "doc_id", col("start") + col("at"), window
    )
    return (
        lookup_join(bucketed, skewed_buckets, "bucket", how="anti")
        .select("bucket", "doc_id", "start", "text")
        .union(rehashed)
    )


def _cut(block: Block, spans: pa.Table) -> pa.Table:
    words, offsets = block.texts.words()
    removal_spans = RemovalSpans.of(block, offsets, spans)
    keep_mask, kept_offsets = removal_spans.remainder()
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": np.diff(offsets),
            "removed": removal_spans.by_document(),
            "text": pc.binary_join(
                split_lists(words.filter(keep_mask), kept_offsets), b" "
            ).view(pa.string()),
        }
    )
