"""Byte-level BPE using dynamic programming over prefixes, producing the same ids as rank-based merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that it
is unchanged when re-encoded in isolation. Each prefix of a text therefore has exactly one valid last token: the one
that ends there and is compatible with the last token of the preceding prefix. Appending bytes only extends the table
of last tokens, and the encoding is recovered by backtracking through it. See van Antwerpen and Neubeck, "So many
tokens, so little time", 2024.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from cardscreen.llm.arrays import TextBuffer, lengths_to_offsets, split_bytes
from cardscreen.llm.word_cache import (
    encode_by_word,
    coalesce_small_partitions,
    find_word_boundaries,
)

# The pre-tokenisation pattern used with GPT-2 family rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PAIR_CACHE_SIZE = 1 << 17


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode documents with a ``.tiktoken`` rank file, returning ``doc_id`` and token ``ids`` without special tokens.

    Rows are encoded independently, so null ids, duplicate ids and duplicate rows are preserved. Null or empty text
    produces no tokens. Running time is linear in the length of the text, even if it is one long word.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(ranks_path)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(*broadcast_vocab.value)
        for batch, ids in encode_by_word(
            batches, lambda words: [encoder.encode(word) for word in words]
        ):
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return coalesce_small_partitions(texts).mapInArrow(
        encode_batches, "doc_id BIGINT, ids ARRAY<INT>"
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes. Null ids decode to empty bytes; unknown ids raise an error."""
    tokens = pa.array(load_vocabulary(ranks_path)[0], pa.binary())

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_bytes = TextBuffer.of(tokens.take(batch["ids"].flatten()))
            row_offsets = lengths_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            yield batch.append_column(
                "decoded",
                split_bytes(token_bytes.data, token_bytes.offsets[row_offsets]),
            )

    input_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return input_df.mapInArrow(
        decode_batches, "doc_id BIGINT, ids ARRAY<INT>, decoded BINARY"
    )


def apply_edits(edits: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the bytes from ``start`` to ``end`` with ``replacement``, returning ``doc_id`` and the updated ``ids``.

    The result matches a full encoding of the edited text, but only the words around the edit are re-encoded. A null
    offset means the end of the text, so two null offsets append; a null replacement deletes. Out-of-range offsets are
    clamped, and an offset inside a character moves to the start of that character. An ``end`` before ``start`` inserts.
    """
    broadcast_vocab = edits.sparkSession.sparkContext.broadcast(
        load_vocabulary(ranks_path)
    )

    def edit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(*broadcast_vocab.value)
        for batch in batches:
            ids = [
                encoder.edit(**row) for row in batch.drop_columns("doc_id").to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32()))}
            )

    ids = coalesce("ids", array())
    replacement = coalesce("replacement", lit(""))
    input_df = edits.select(
        col("doc_id").cast("long"),
        ids.alias("ids"),
        "start",
        "end",
        replacement.alias("text"),
    )
    return input_df.mapInArrow(edit_batches, "doc_id BIGINT, ids ARRAY<INT>")


@cache
def load_vocabulary(ranks_path: str) -> tuple[list[bytes], dict[int, tuple[int, int]]]:
    """Load the bytes of each token id, and the merge pair of each id that is reachable by merging.

    Each line of the file holds a base64-encoded token and its rank. The file is read on the driver and broadcast,
    since its size does not depend on the corpus.
    """
    lines = (
        line.rpartition(b" ")
        for line in Path(ranks_path).read_bytes().splitlines()
        if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    tokens = sorted(ranks, key=ranks.get)
    if (
        ranks[tokens[-1]] != len(tokens) - 1
        or [len(token) for token in tokens[:256]] != [1] * 256
    ):
        raise ValueError(
            f"{ranks_path} must rank the 256 single bytes first, and leave no gaps"
        )
    merge_pairs = {
        ranks[token]: pair
        for token in tokens[256:]
        if (pair := _find_last_merge(token, ranks))
    }
    if any(max(pair) > token for token, pair in merge_pairs.items()):
        raise ValueError(
            f"{ranks_path} ranks a token before one that it is merged from"
        )
    return tokens, merge_pairs


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """Return the pair of ids that merge into ``token``, or None if merging its bytes never produces it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(parts[i] + parts[i + 1], math.inf), i)
            for i in range(len(parts) - 1)
        )
        if rank == math.inf:
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if parts else None


def _find_character_start(data: bytes, offset: int | None) -> int:
    """Clamp ``offset`` to the data and round it down to a UTF-8 character boundary. None means the end of the data."""
    offset = len(data) if offset is None else min(max(offset, 0), len(data))
    while 0 < offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset


def make_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits text into the matches of a pre-tokenisation pattern.

    Letter and digit classes depend on the Unicode version, and ``regex`` uses a newer one than model-serving
    libraries do. ``regex`` is faster, so it is used for ASCII text; all other text uses the ``tokenizers`` engine.
    """
    split_ascii = regex.compile(pattern).findall
    split_unicode = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(pattern), "isolated"
    ).pre_tokenize_str
    return lambda text: (
        split_ascii(text)
        if text.isascii()
        else [match for match, _ in split_unicode(text)]
    )


class PrefixEncoder:
    """Incremental BPE encoder that reuses its last-token table for the common prefix of consecutive pieces of text."""

    def __init__(
        self, tokens: list[bytes], merge_pairs: dict[int, tuple[int, int]]
    ) -> None:
        self._tokens, self._halves = tokens, merge_pairs
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._merges = {pair: token for token, pair in merge_pairs.items()}
        # Maps every token prefix to the tokens that are suffixes of it. Values are computed lazily.
        self._endings = dict.fromkeys(
            token[:end] for token in tokens for end in range(1, len(token) + 1)
        )
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._split = make_splitter(SPLIT_PATTERN)
        self._piece = b""
        self._last_tokens = []
        self._tails = [b""]

    def encode(self, text: str) -> list[int]:
        """Return the token ids of ``text``. Each match of the split pattern is encoded separately."""
        ids = []
        for match in self._split(text):
            piece = match.encode()
            if piece in self._ranks:
                ids.append(self._ranks[piece])
                continue
            common_prefix_len = 0
            for old_byte, new_byte in zip(self._piece, piece):
                if old_byte != new_byte:
                    break
                common_prefix_len += 1
            self.truncate(common_prefix_len)
            self.append(piece[common_prefix_len:])
            ids += self.ids()
        return ids

    def append(self, data: bytes) -> None:
        """Append bytes to the current piece, adding one table entry per byte. Existing entries are unchanged."""
        last_tokens = self._last_tokens
        suffixes = self._tails
        suffix_tokens = self._endings
        can_follow = self._can_follow
        self._piece += data
        piece, suffix = self._piece, suffixes[-1]
        for end in range(len(last_tokens) + 1, len(piece) + 1):
            suffix = piece[end - len(suffix) - 1 : end]
            while suffix not in suffix_tokens:
                suffix = suffix[1:]
            for token, length in suffix_tokens[suffix] or self._find_endings(suffix):
                if length == end or can_follow(last_tokens[-length], token):
                    break
            last_tokens.append(token)
            suffixes.append(suffix)

    def truncate(self, length: int) -> None:
        """Truncate the current piece to its first ``length`` bytes. The remaining table entries stay valid."""
        self._piece = self._piece[:length]
        del self._last_tokens[length:], self._tails[length + 1 :]

    def ids(self) -> list[int]:
        """Return the token ids of the current piece."""
        ids = []
        last_tokens = self._last_tokens
        tokens = self._tokens
        end = len(self._piece)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(tokens[ids[-1]])
        return ids[::-1]

    def edit(
        self, ids: list[int], start: int | None, end: int | None, text: str
    ) -> list[int]:
        """Replace a span of the encoded bytes with ``text``, reusing the ids outside the nearest word boundaries."""
        token_bytes = [self._tokens[token] for token in ids]
        data = b"".join(token_bytes)
        offsets = lengths_to_offsets([len(token) for token in token_bytes])
        start = _find_character_start(data, start)
        end = max(start, _find_character_start(data, end))
        boundaries = find_word_boundaries(
            TextBuffer(np.frombuffer(data, np.uint8), offsets[[0, -1]])
        )
        left = boundaries[boundaries < start].max(initial=0)
        right = boundaries[boundaries > end].min(initial=len(data))
        reencoded_ids = self.encode(
            data[left:start].decode() + text + data[end:right].decode()
        )
        return (
            ids[: np.searchsorted(offsets, left)]
            + reencoded_ids
            + ids[np.searchsorted(offsets, right) :]
        )

    def _find_endings(self, suffix: bytes) -> list[tuple[int, int]]:
        candidates = (
            (self._ranks.get(suffix[-length:]), length)
            for length in range(len(suffix), 0, -1)
        )
        self._endings[suffix] = [
            (token, length)
            for token, length in candidates
            if length == 1 or token in self._halves
        ]
        return self._endings[suffix]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible.

        Undoes their merges in reverse order, checking that no merge across the boundary would have applied first.
        """
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Rank ties go to the leftmost merge, which is the one across the boundary.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False
