"""Best-fit packing of tokenised documents into training sequences, splitting only those longer than a sequence.

Packing is hierarchical. Each group of pieces is packed independently with best-fit decreasing and emits its nearly
full bins. The underfull bins of several groups become the items of the next level of a merge tree, until one
group is left. Packing uses only the lengths, so token ids are not shuffled between levels.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from cardscreen.llm.arrays import lengths_to_offsets, concat_ranges, split_bytes
from cardscreen.llm.corpus import get_document_texts, count_chunks
from cardscreen.llm.word_cache import Encode, encode_by_word, coalesce_small_partitions
from cardscreen.llm.workspace import workspace
from cardscreen.store.scratch import materialize

_PLACEMENT_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT, group BIGINT, bin BIGINT, offset BIGINT, closed BOOLEAN"
_PROBE_TEXT = "Two words,  it's 1234 Éléments.\nNext.\n\n\tline , end. "


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and merge tree settings."""

    capacity: int = 4096
    nearly_full: float = 0.999
    group_pieces: int = 50_000
    fan_in: int = 4

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError("capacity must be positive, and fan_in at least 2")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into sequence-length pieces plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length``, and ``ids`` as little-endian 32-bit integers.
    The tokenizer file must be in the ``tokenizers`` format and must split on whitespace and punctuation.

    Null or empty text yields only the EOS token. Texts are never truncated, and duplicate texts are all packed.
    Null and duplicate document ids are handled as in ``deduplicate_by_doc_id``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = _make_encoder(tokenizer_json)
    ((_, probe_ids),) = encode_by_word(
        [pa.record_batch({"text": [_PROBE_TEXT]})], encode
    )
    if probe_ids.to_pylist() != encode([_PROBE_TEXT]):
        raise ValueError(
            f"{tokenizer_path} does not encode words independently of each other"
        )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch, ids in encode_by_word(
            batches, _make_encoder(tokenizer_broadcast.value)
        ):
            offsets = ids.offsets.to_numpy().astype(np.int64)
            ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // config.capacity)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                np.repeat(doc_lengths, piece_counts) - piece_idx * config.capacity,
                config.capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * config.capacity,
                    "length": lengths,
                    "ids": split_bytes(
                        ids_with_eos.astype("<u4"), lengths_to_offsets(lengths)
                    ),
                }
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return coalesce_small_partitions(get_document_texts(docs)).mapInArrow(
        tokenize_partition, schema
    )


def place_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_into_pieces``, preserving other columns.

    Every sequence is filled contiguously from offset 0. Ties are broken by ``doc_id`` and ``piece``, so the result
    does not depend on the partitioning.
    """
    with workspace(pieces.sparkSession) as work:
        pieces = materialize(pieces.drop("sequence_id", "offset"))
        n_groups = count_chunks(pieces.count(), config.group_pieces)
        group_id = pmod(xxhash64("doc_id", "piece"), lit(n_groups))
        pending, emitted, group_offset = (
            pieces.select("doc_id", "piece", "length", group_id.alias("group")),
            [],
            0,
        )
        while True:
            packed = work.store(
                _pack_level(pending, config, group_offset, is_last=n_groups == 1)
            )
            emitted.append(
                packed.filter("closed").select("doc_id", "piece", "bin", "offset")
            )
            if n_groups == 1:
                break
            pending = packed.filter("NOT closed").withColumn(
                "group", floor(col("group") / config.fan_in)
            )
            group_offset, n_groups = group_offset + n_groups, count_chunks(
                n_groups, config.fan_in
            )
        placements = materialize(
            reduce(lambda a, b: a.union(b), emitted).withColumnRenamed(
                "bin", "sequence_id"
            )
        )
    return pieces.join(placements, ["doc_id", "piece"])


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    boundary_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", ids.alias("ids"), *boundary_cols)


def pack_best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items largest first into the fullest bin that fits them."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        idx = bisect_left(free_spaces, size)
        if idx == len(free_spaces):
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_spaces[idx]].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


def _pack_level(
    pending: DataFrame, config: PackingConfig, group_offset: int, is_last: bool
) -> DataFrame:
    """Pack each group's items: single pieces at the first level, and the previous level's bins after that.

    A group forwards its least-filled bins, up to its share of the next group's piece limit, and emits the rest
    unchanged. This bounds the size of every group, even when no two pieces fit in one bin.
    """

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        item_idx = np.arange(len(table))
        offsets = 0
        if lengths.max() > config.capacity:
            raise ValueError("a piece is longer than a sequence")
        if group_offset:
            item_idx = np.unique(table["bin"].to_numpy(), return_inverse=True)[1]
            offsets = table["offset"].to_numpy()
        item_bins, item_offsets = pack_best_fit_decreasing(
            np.bincount(item_idx, lengths).astype(np.int64), config.capacity
        )
        bins = item_bins[item_idx]

        bin_sizes = np.bincount(bins, lengths)
        closed = (bin_sizes >= config.nearly_full * config.capacity) | is_last
        open_bins = np.flatnonzero(~closed)[
            np.argsort(bin_sizes[~closed], kind="stable")
        ]
        closed[
            open_bins[
                np.cumsum(np.bincount(bins)[open_bins])
                > config.group_pieces / config.fan_in
            ]
        ] = True
        first_bin_id = (group_offset + table["group"][0].as_py()) << 32
        placements = {
            "bin": first_bin_id + bins,
            "offset": item_offsets[item_idx] + offsets,
            "closed": closed[bins],
        }
        return pa.table(
            {
                **{
                    name: table[name] for name in ("doc_id", "piece", "length", "group")
                },
                **placements,
            }
        )

    return pending.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def _make_encoder(tokenizer_json: str) -> Encode:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
