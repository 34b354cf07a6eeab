"""Vectorised NumPy and Arrow helpers for processing batches of text without looping over bytes or words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings stored contiguously in ``data``. Text ``i`` runs from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty strings."""
        array = pc.fill_null(column.cast(pa.large_binary()), b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def words(self) -> tuple[pa.Array, np.ndarray]:
        """Split on ASCII whitespace and return a flat array of words with each text's offsets into it."""
        in_word = np.r_[
            False,
            (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09),
            False,
        ]
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        words = split_bytes(self.data[in_word[1:-1]], lengths_to_offsets(ends - starts))
        return words, np.searchsorted(starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each text. Texts must be non-empty."""
        lengths = np.diff(self.offsets)
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[positions] << (
                64 - 8 * np.minimum(remaining, 8)
            ).astype(np.uint64)
            return mix64(chunks + remaining.astype(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(self.offsets[:-1], lengths)
        long_text_idx = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_text_idx] - 1) // 8
        text_idx = np.repeat(long_text_idx, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        np.add.at(
            hashes,
            text_idx,
            hash_chunks(
                self.offsets[text_idx] + chunk_offsets,
                lengths[text_idx] - chunk_offsets,
            ),
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudo-random permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the window size."""
    for step in _doubling_steps(width):
        hashes = (
            hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))
        ) * GOLDEN_GAMMA + hashes[step:]
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start position of every window of ``width`` items that fits between two adjacent offsets."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive items that are equal in all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def split_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` and return each segment's raw bytes as a binary column."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.ravel())],
    )


def join_bytes(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate a binary column into a flat array of ``dtype``. The inverse of ``split_bytes``."""
    return TextBuffer.of(column).data.view(dtype)


def split_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into a list column."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` in each exceeds ``target_bytes`` by less than one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2
