"""Tokenise a corpus with a per-task word cache, so each distinct word is encoded once and then looked up."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from cardscreen.llm.arrays import TextBuffer, rebatch_by_bytes, split_bytes, split_lists
from cardscreen.llm.corpus import count_chunks, total

Encode = Callable[[list[str]], list[list[int]]]

_TASK_BYTES = 256 << 20
_CHUNK_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 4096
# UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3]


def coalesce_small_partitions(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions to improve per-task cache reuse, without shuffling or leaving cores idle."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.coalesce(
        cores * count_chunks(total(docs, octet_length("text")), cores * _TASK_BYTES)
    )


def find_word_boundaries(texts: TextBuffer) -> np.ndarray:
    """Return offsets that the usual BPE split patterns never match or look across, including the text boundaries.

    A word boundary falls before a space or line feed that follows a non-whitespace character, and between an ASCII
    letter and a comma or full stop.
    """
    data = texts.data
    before_space = np.flatnonzero((data[1:] == 0x20) | (data[1:] == 0x0A))
    lead_idx = before_space.copy()
    for _ in range(3):
        lead_idx -= (data[lead_idx] & 0xC0 == 0x80) & (lead_idx > 0)
    before_punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[before_space[~np.isin(data[lead_idx], _WHITESPACE_LEAD_BYTES)] + 1] = (
        True
    )
    is_boundary[
        before_punct[(data[before_punct] | 0x20) - np.uint8(ord("a")) < 26] + 1
    ] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def encode_by_word(
    batches: Iterable[pa.RecordBatch], encode: Encode
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield batches of rows with their texts' token ids. ``encode`` receives the cache misses in sorted order."""
    cached_words, cached_ids = pa.array([], pa.binary()), pa.array(
        [], pa.list_(pa.int32())
    )
    for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
        texts = TextBuffer.of(batch["text"])
        boundaries = find_word_boundaries(texts)
        words = split_bytes(texts.data, boundaries).dictionary_encode()

        cache_idx = np.full(len(words.dictionary), -1)
        dict_idx = pc.fill_null(
            pc.index_in(cached_words, words.dictionary), -1
        ).to_numpy()
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        misses = misses[pc.sort_indices(words.dictionary.take(misses)).to_numpy()]
        cache_idx[misses] = len(cached_words) + np.arange(len(misses))

        new_words = words.dictionary.take(misses)
        chunks = (
            new_words.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = [
            pa.array(
                encode([w.decode(errors="replace") for w in chunk]), cached_ids.type
            )
            for chunk in chunks
        ]
        cached_words, cached_ids = pa.concat_arrays(
            [cached_words, new_words]
        ), pa.concat_arrays([cached_ids, *new_ids])

        token_ids = cached_ids.take(cache_idx[words.indices.to_numpy()])
        yield batch, split_lists(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        while cached_words.nbytes + cached_ids.nbytes > _CACHE_BYTES:
            cached_words, cached_ids = (
                cached_words[: len(cached_words) // 2],
                cached_ids[: len(cached_words) // 2],
            )
        # Every batch allocates a larger cache, and Arrow's memory pool would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
