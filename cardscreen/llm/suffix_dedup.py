"""Cross-document exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts its suffixes, range-partitions the sorted runs at sampled splitters and shuffles them front-coded.
The reducer for each key range merges its runs with LCP-aware loser trees, producing a slice of the suffix array
and its longest common prefix (LCP) array, in which duplicates are adjacent. Emitting one suffix per byte would
take fifty times the corpus size, so candidates are narrowed down in three stages, with no false negatives:

1. Each window of the match length has an *anchor* (minimizer): its half-length substring with the smallest hash.
   Equal windows have equal anchors. Consecutive windows that share an anchor form a *stretch*. A count-min sketch
   filters out stretches whose anchor occurs only once in the corpus.
2. The suffixes at the remaining anchors are sorted. A stretch that duplicates one in an earlier document is removed.
   A window of any other stretch remains a candidate only if a neighbour in sort order matches up to its end.
3. The suffixes of all remaining candidate windows are sorted, which resolves them exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from cardscreen.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    join_bytes,
    lengths_to_offsets,
    find_segment_indices,
    rebatch_by_bytes,
    concat_ranges,
    run_offsets,
    split_bytes,
    window_hashes,
    window_minima,
)
from cardscreen.llm.corpus import (
    SPANS_TYPE,
    Block,
    BlockedCorpus,
    RemovalSpans,
    block_bytes,
    plan_shuffle_hops,
    count_chunks,
    get_shuffle_partitions,
    total,
)
from cardscreen.llm.count_min import with_repeat_estimates
from cardscreen.llm.sorted_runs import (
    to_sort_keys,
    common_prefix_lengths,
    front_code,
    front_decode,
    merge_runs,
)
from cardscreen.llm.workspace import workspace
from cardscreen.store.scratch import materialize

# A passage with non-null text is an unresolved candidate; null text marks a confirmed duplicate to remove.
_PASSAGES_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, text BINARY"
_RUNS_SCHEMA = "part BIGINT, lcp BINARY, tails BINARY, doc_ids BINARY, starts BINARY, lengths BINARY"
_BLOCK_BYTES_PER_SUFFIX = 16
_MIN_SUFFIXES_PER_PART = 1024
_MAX_SPLITTERS = 8192
_SAMPLES_PER_RANGE = 32
_WINDOWS_IN_CACHE = 1 << 15


def remove_repeated_passages(
    docs: DataFrame, match_bytes: int = 50, whole_characters: bool = False
) -> DataFrame:
    """Remove every byte covered by a ``match_bytes`` substring that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans of its UTF-8 bytes, and the
    ``kept`` bytes. Matches are computed on the original input and never cross document boundaries; duplicates
    within a single document are retained. With ``whole_characters``, partially covered characters are retained so
    that ``kept`` is valid UTF-8.

    Nothing is removed from texts that are null, empty or shorter than ``match_bytes``, and long texts are matched
    without truncation. Among identical texts, the one with the smallest id is retained. Null and duplicate ids are
    handled as in ``deduplicate_by_doc_id``.
    """
    if not 2 <= match_bytes <= 4096:
        raise ValueError("match_bytes must be between 2 and 4096")
    blocks = BlockedCorpus.of(docs)
    sparse_sampler = AnchorSampler(match_bytes, match_bytes // 2)
    dense_sampler = AnchorSampler(match_bytes, match_bytes)
    with workspace(docs.sparkSession) as scratch:
        candidates = scratch.store(
            with_repeat_estimates(
                blocks,
                sparse_sampler.scan,
                _build_candidate_passages,
                _PASSAGES_SCHEMA,
                blocks_per_shard=2,
            )
        )
        stretch_matches = scratch.store(_sort_suffixes(candidates, sparse_sampler))
        window_matches = _sort_suffixes(
            stretch_matches.filter("text IS NOT NULL"), dense_sampler
        )
        spans = materialize(
            stretch_matches.filter("text IS NULL").union(window_matches).drop("text")
        )

    def remove_spans(block: Block, block_spans: pa.Table) -> pa.Table:
        removal = RemovalSpans.of(block, block.texts.offsets, block_spans)
        removal = (
            _align_to_char_boundaries(removal, block.texts.data)
            if whole_characters
            else removal
        )
        keep_mask, offsets = removal.remainder()
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.texts.offsets),
                "removed": removal.by_document(),
                "kept": split_bytes(block.texts.data[keep_mask], offsets),
            }
        )

    return blocks.with_spans(
        spans,
        remove_spans,
        f"doc_id BIGINT, n_bytes BIGINT, removed {SPANS_TYPE}, kept BINARY",
    )


@dataclass(frozen=True)
class AnchorSampler:
    """Selects the suffixes to sort. When the anchor is as long as the window, each window is its own stretch.

    A stretch is represented as a (start, anchor, end) row. Its sort key is the suffix starting at the anchor, then
    the bytes before the anchor, both zero-padded, followed by their two lengths.
    """

    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.window - self.anchor

    @property
    def key_bytes(self) -> int:
        """Width of a sort key in bytes."""
        return self.window + self.reach + 4

    def scan(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's stretches and their anchor hashes."""
        return self.stretches(block.texts)

    def stretches(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the stretches of all texts, as offsets into the buffer, and their anchor hashes."""
        anchors = np.empty(len(texts.data), np.int32)
        hashes = np.empty(len(texts.data), np.uint64)
        for start in range(0, len(texts.data), _WINDOWS_IN_CACHE):
            data = texts.data[start : start + _WINDOWS_IN_CACHE + self.window - 1]
            chunk_hashes = (
                window_hashes(data.astype(np.uint64), self.anchor) * GOLDEN_GAMMA
            )
            packed = (chunk_hashes >> np.uint64(48)).astype(
                np.uint32
            ) << 16 | np.arange(len(chunk_hashes), dtype=np.uint32)
            min_idx = window_minima(packed, self.reach + 1) & 0xFFFF
            (
                anchors[start : start + len(min_idx)],
                hashes[start : start + len(chunk_hashes)],
            ) = (min_idx + start, chunk_hashes)
        tail_lengths = np.minimum(np.diff(texts.offsets), self.window - 1)
        anchors[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = -1
        runs = run_offsets(anchors)
        stretches = np.c_[runs[:-1], anchors[runs[:-1]], runs[1:] - 1 + self.window][
            anchors[runs[:-1]] >= 0
        ]
        return stretches, hashes[stretches[:, 1]]

    def keys(self, data: np.ndarray, stretches: np.ndarray) -> np.ndarray:
        """Build the sort key of each stretch."""
        lengths = np.ascontiguousarray(np.diff(stretches), np.uint16)
        context = sliding_window_view(
            np.pad(data, (self.reach, self.window)), self.reach + self.window
        )
        masked = context[stretches[:, 1]] * self._inside(*lengths.T)
        return np.hstack(
            [masked[:, self.reach :], masked[:, : self.reach], lengths.view(np.uint8)]
        )

    def in_question(
        self, keys: np.ndarray, match_lengths: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Find candidate windows that end within the first ``match_lengths`` bytes of their stretch's key.

        Returns the indices of the stretches that have such windows, and the text those windows cover.
        """
        before, after = keys[:, -4:].copy().view(np.uint16).T
        after = np.minimum(after, match_lengths.astype(np.uint16))
        candidate_idx = np.flatnonzero(before + after >= self.window)
        before = before[candidate_idx]
        after = after[candidate_idx]
        context = np.roll(keys[candidate_idx, :-4], self.reach, axis=1)
        return candidate_idx, split_bytes(
            context[self._inside(before, after)], lengths_to_offsets(before + after)
        )

    def _inside(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        column = np.arange(self.reach + self.window, dtype=np.uint16)
        return (column >= self.reach - before[:, None]) & (
            column < self.reach + after[:, None]
        )


def _build_candidate_passages(
    block: Block, stretches: np.ndarray, repeated: np.ndarray
) -> pa.Table:
    """Select stretches whose anchor may be duplicated, and merge adjacent ones into passages of bounded length."""
    candidate_idx = np.flatnonzero(repeated)
    starts, _, ends = stretches[candidate_idx].T
    doc_idx = find_segment_indices(block.texts.offsets, starts)
    runs = run_offsets(
        candidate_idx - np.arange(len(candidate_idx)),
        doc_idx,
        stretches[candidate_idx, 1] // _WINDOWS_IN_CACHE,
    )
    starts = starts[runs[:-1]]
    ends = ends[runs[1:] - 1]
    doc_idx = doc_idx[runs[:-1]]
    texts = split_bytes(
        block.texts.data[concat_ranges(starts, ends - starts)],
        lengths_to_offsets(ends - starts),
    )
    return _extract_passages(
        np.c_[
            block.doc_ids[doc_idx], starts - block.texts.offsets[doc_idx], ends - starts
        ],
        texts,
    )


def _extract_passages(locations: np.ndarray, texts: pa.Array | None = None) -> pa.Table:
    """Build a ``_PASSAGES_SCHEMA`` table from (doc_id, start, length) rows."""
    texts = pa.nulls(len(locations), pa.binary()) if texts is None else texts
    return pa.table(
        [*np.ascontiguousarray(locations.T), texts],
        ["doc_id", "start", "length", "text"],
    )


def _sort_suffixes(passages: DataFrame, sampler: AnchorSampler) -> DataFrame:
    """Sort the passages' suffixes and return the duplicate stretches along with the unresolved candidates."""
    block_size = block_bytes(passages.sparkSession)
    window_count = length("text") - sampler.window + 1
    total_windows = total(passages, window_count)
    n_suffixes = total_windows / (1 + sampler.reach / 2)
    min_partitions = min(
        get_shuffle_partitions(passages.sparkSession),
        count_chunks(n_suffixes, _MIN_SUFFIXES_PER_PART),
    )
    n_partitions = max(
        count_chunks(n_suffixes, block_size / _BLOCK_BYTES_PER_SUFFIX), min_partitions
    )

    step = count_chunks(
        total_windows, _SAMPLES_PER_RANGE * min(n_partitions, _MAX_SPLITTERS)
    )
    first_pos = pmod(xxhash64("doc_id", "start"), lit(step)) + 1
    sampled = passages.filter(first_pos <= window_count).select(
        "text", explode(sequence(first_pos, window_count, lit(step)))
    )
    sample = sampled.select(
        substring("text", col("col").cast("int"), sampler.window)
    ).toArrow()[0]
    splitters = np.sort(np.array(sample.to_pylist(), f"S{sampler.key_bytes}"))[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]

    slices = count_chunks(n_partitions, _MAX_SPLITTERS)
    first_hop, *relay_hops = (
        _RangePartitioner(sampler, splitters, slices, span, block_size)
        for span in plan_shuffle_hops(passages.sparkSession, n_partitions)[1:]
    )
    runs = passages.mapInArrow(first_hop.runs, _RUNS_SCHEMA)
    for hop in relay_hops:
        runs = hop.relay(runs)
    return runs.groupBy("part").applyInArrow(
        lambda group: _find_repeats_in_range(group, sampler), _PASSAGES_SCHEMA
    )


@dataclass(frozen=True)
class _RangePartitioner:
    """Map-side partitioner for one shuffle hop of the sort.

    The number of splitters is capped. If that leaves a range too large for one task, it is hash-partitioned by
    anchor into ``slices``, which co-locates all keys that could match. Before the last hop, a run is split only
    every ``span`` partitions, and the senders are distributed across the ``span`` tasks of each such group.
    """

    anchoring: AnchorSampler
    splitters: np.ndarray
    slices: int
    span: int
    block_bytes: int

    def runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield sorted, front-coded runs of the passages' suffixes, one row per target partition."""
        run_size = count_chunks(self.block_bytes, _BLOCK_BYTES_PER_SUFFIX)
        for batch in rebatch_by_bytes(batches, self.block_bytes):
            texts = TextBuffer.of(batch["text"])
            all_stretches, _ = self.anchoring.stretches(texts)
            for stretches in np.array_split(
                all_stretches, count_chunks(len(all_stretches), run_size)
            ):
                row_idx = find_segment_indices(texts.offsets, stretches[:, 0])
                starts = (
                    batch["start"].to_numpy()[row_idx]
                    + stretches[:, 0]
                    - texts.offsets[row_idx]
                )
                locations = np.c_[
                    batch["doc_id"].to_numpy()[row_idx],
                    starts,
                    stretches[:, 2] - stretches[:, 0],
                ]
                keys = self.anchoring.keys(texts.data, stretches)
                order = np.argsort(to_sort_keys(keys))
                yield from self._cut(
                    keys[order],
                    locations[order],
                    sender=zlib.crc32(locations[0].tobytes()),
                )

    def relay(self, runs: DataFrame) -> DataFrame:
        """Merge each partition's runs into one, then split it into finer partitions."""

        def merge_and_split(group: pa.Table) -> pa.Table:
            part = group["part"][0].as_py()
            if part < 0:
                return group
            keys, key_idx, rank, _ = _merge(group, self.anchoring.key_bytes)
            order = np.argsort(rank)
            return pa.Table.from_batches(
                self._cut(
                    keys[key_idx[order]], _decode_locations(group)[order], sender=part
                )
            )

        return runs.groupBy("part").applyInArrow(merge_and_split, _RUNS_SCHEMA)

    def _cut(
        self, keys: np.ndarray, locations: np.ndarray, sender: int
    ) -> Iterator[pa.RecordBatch]:
        """Partition and encode a sorted run, resolving its duplicates map-side so that hot keys cause no skew.

        Those duplicates are emitted without their keys, under a negative partition id specific to the sender.
        """
        is_duplicate = _in_later_document(
            locations[:, 0],
            np.cumsum(np.r_[0, to_sort_keys(keys)[1:] != to_sort_keys(keys)[:-1]]),
        )
        if is_duplicate.any():
            lcp = np.full(is_duplicate.sum(), keys.shape[1], np.uint16)
            yield _encode_runs(
                np.full(len(lcp), -1 - sender),
                keys[is_duplicate],
                lcp,
                locations[is_duplicate],
            )

        keys = keys[~is_duplicate]
        locations = locations[~is_duplicate]
        sizes = np.diff(
            np.searchsorted(to_sort_keys(keys), self.splitters),
            prepend=0,
            append=len(keys),
        )
        part = np.repeat(np.arange(len(sizes)), sizes)
        if self.slices > 1:
            width = self.anchoring.anchor
            hashes = TextBuffer(
                keys[:, :width].ravel(), np.arange(len(keys) + 1) * width
            ).hashes()
            part = part * self.slices + (hashes % np.uint64(self.slices)).astype(
                np.int64
            )
        part += sender % self.span - part % self.span
        order = np.argsort(part, kind="stable")
        part = part[order]
        keys = keys[order]
        locations = locations[order]
        lcp = np.r_[
            0, common_prefix_lengths(keys[:-1], keys[1:]) * (part[1:] == part[:-1])
        ]
        yield _encode_runs(part, keys, lcp.astype(np.uint16), locations)


def _encode_runs(
    part: np.ndarray, keys: np.ndarray, lcp: np.ndarray, locations: np.ndarray
) -> pa.RecordBatch:
    runs = run_offsets(part)
    return pa.record_batch(
        {
            "part": part[runs[:-1]],
            "lcp": split_bytes(lcp, runs),
            "tails": split_bytes(
                front_code(keys, lcp), lengths_to_offsets(keys.shape[1] - lcp)[runs]
            ),
            "doc_ids": split_bytes(locations[:, 0], runs),
            "starts": split_bytes(locations[:, 1].astype(np.int32), runs),
            "lengths": split_bytes(locations[:, 2].astype(np.uint16), runs),
        }
    )


def _decode_locations(runs: pa.Table) -> np.ndarray:
    columns = {"doc_ids": np.int64, "starts": np.int32, "lengths": np.uint16}
    return np.column_stack(
        [join_bytes(runs[name], dtype) for name, dtype in columns.items()]
    )


def _merge(runs: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """Decode and merge sorted runs.

    Returns the decoded keys, each entry's key index, each entry's rank among the distinct keys, and each rank's
    LCP length with the previous rank.
    """
    lcp_buffer = TextBuffer.of(runs["lcp"])
    lcp = lcp_buffer.data.view(np.uint16)
    run_ids = np.repeat(np.arange(len(runs)), np.diff(lcp_buffer.offsets) // 2)
    is_new = lcp < width
    keys = front_decode(join_bytes(runs["tails"], np.uint8), lcp[is_new], width)
    order, merged_lcp = merge_runs(keys, lcp[is_new], run_ids[is_new])
    key_idx = np.cumsum(is_new) - 1
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(merged_lcp < width) - 1
    return keys, key_idx, rank[key_idx], merged_lcp[merged_lcp < width]


def _find_repeats_in_range(runs: pa.Table, sampler: AnchorSampler) -> pa.Table:
    """Merge the runs of one range partition and find duplicates and remaining candidates from the LCP array."""
    locations = _decode_locations(runs)
    width = sampler.key_bytes
    if runs["part"][0].as_py() < 0:
        return _extract_passages(locations)
    keys, key_idx, rank, lcp = _merge(runs, width)
    is_duplicate = _in_later_document(locations[:, 0], rank)
    if not sampler.reach:
        return _extract_passages(locations[is_duplicate])

    # Neighbours across the partition boundaries are unknown, so assume they match in full.
    padded_lcp = np.r_[width, lcp[1:], width]
    match_lengths = np.maximum(padded_lcp[:-1], padded_lcp[1:])[rank]
    unresolved_idx = np.flatnonzero(~is_duplicate & (match_lengths >= sampler.anchor))
    results = [_extract_passages(locations[is_duplicate])]
    for chunk in np.array_split(
        unresolved_idx, count_chunks(len(unresolved_idx), _WINDOWS_IN_CACHE)
    ):
        candidate_idx, texts = sampler.in_question(
            keys[key_idx[chunk]], match_lengths[chunk]
        )
        results.append(_extract_passages(locations[chunk[candidate_idx]], texts))
    return pa.concat_tables(results)


def _in_later_document(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(group_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _align_to_char_boundaries(removal: RemovalSpans, data: np.ndarray) -> RemovalSpans:
    is_continuation = np.r_[data & 0xC0 == 0x80, False]
    starts, ends = removal.starts, removal.ends
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return RemovalSpans(removal.offsets, starts[starts < ends], ends[starts < ends])
