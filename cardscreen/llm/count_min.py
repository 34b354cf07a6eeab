"""A corpus-wide count-min sketch (Cormode and Muthukrishnan, 2005) for filtering out items that occur once.

The sketch width must scale with the number of items in the corpus, so it is neither collected nor broadcast. It is
sharded so that all counters of an item are in one shard. Each block sketches its own items and sends every shard a
sparse partial sketch: 32-bit codes, each identifying one counter per row, and the counts to add. The shard's task
merges the partial sketches and responds to each with one bit per code. An item therefore costs about four bytes of
shuffle, and a very frequent item is sent once per block.

With very many shards, partial sketches would shrink to single items. They are then routed through relays, each of
which merges the partial sketches of many blocks and forwards the result in the same way as a block.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from cardscreen.llm.arrays import (
    TextBuffer,
    join_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_bytes,
)
from cardscreen.llm.corpus import Block, BlockedCorpus, plan_shuffle_hops, count_chunks

Items = TypeVar("Items")

# These settings limit the false positive rate for items that occur once to about 1 in 400.
_SKETCH_DEPTH = 4
_COUNTERS_PER_CODE = 4
_MAX_COUNT = 2
_REQUEST_SCHEMA = "block BIGINT, sender BIGINT, codes BINARY, counts BINARY"
_RESPONSE_SCHEMA = "block BIGINT, sender BIGINT, repeated BINARY"


def with_repeat_estimates(
    blocks: BlockedCorpus,
    scan_fn: Callable[[Block], tuple[Items, np.ndarray]],
    finalize_fn: Callable[[Block, Items, np.ndarray], pa.Table],
    schema: str,
    blocks_per_shard: int = 1,
) -> DataFrame:
    """Scan the blocks twice, first to sketch their items and then to pass them to ``finalize_fn``.

    ``scan_fn`` returns a block's items and their 64-bit hashes. ``finalize_fn`` also receives a mask of the items
    whose estimated count exceeds one. The mask has no false negatives.
    """
    spans = plan_shuffle_hops(
        blocks.docs.sparkSession, count_chunks(blocks.count, blocks_per_shard)
    )

    def read_block(rows: pa.Table) -> tuple[tuple[Block, Items], np.ndarray]:
        block = Block.of(rows)
        items, hashes = scan_fn(block)
        return (block, items), mix64(hashes) % np.uint64(spans[0] << 32)

    return _query_shards(
        blocks.grouped(),
        read_block,
        lambda scanned, repeated: finalize_fn(*scanned, repeated),
        schema,
        spans,
        hop=1,
    )


def estimate_counts(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the sketch row by row and return each code's minimum counter as its estimated count."""
    width_bits = (_COUNTERS_PER_CODE * len(codes)).bit_length()
    hashes = mix64(codes.astype(np.uint64))
    estimates = np.full(len(codes), np.inf)
    for multiplier in mix64(
        np.arange(1, _SKETCH_DEPTH + 1, dtype=np.uint64)
    ) | np.uint64(1):
        counter_idx = (hashes * multiplier >> np.uint64(64 - width_bits)).view(np.int64)
        np.minimum(
            estimates, np.bincount(counter_idx, counts)[counter_idx], out=estimates
        )
    return estimates


def _query_shards(
    senders: GroupedData,
    read_fn: Callable[[pa.Table], tuple[Items, np.ndarray]],
    finalize_fn: Callable[[Items, np.ndarray], pa.Table],
    schema: str,
    spans: list[int],
    hop: int,
) -> DataFrame:
    """Run the request and response shuffles for one hop, recursing until the shards are reached.

    ``read_fn`` returns a group's items and their addresses, each a shard id followed by a code. The receiver id
    combines the leading digit of the address with all but one digit of the sender id. Every hop therefore has the
    same number of receivers, and after the last hop the receiver ids are shard ids.
    """
    is_last_hop = spans[hop] == 1
    digit_size = np.uint64(spans[hop] << 32)

    def build_requests(rows: pa.Table) -> pa.Table:
        entries, counts = np.unique(read_fn(rows)[1], return_counts=True)
        digit = (entries // digit_size).astype(np.int64)
        sender = rows["block"][0].as_py()
        offsets = run_offsets(digit)
        return pa.table(
            {
                "block": sender % spans[1] * spans[-2] + digit[offsets[:-1]],
                "sender": np.full(len(offsets) - 1, sender),
                "codes": split_bytes(
                    entries.astype(np.uint32) if is_last_hop else entries % digit_size,
                    offsets,
                ),
                "counts": split_bytes(
                    np.minimum(counts, _MAX_COUNT).astype(np.uint8), offsets
                ),
            }
        )

    def apply_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        items, addresses = read_fn(rows)
        entries, _ = np.unique(addresses, return_counts=True)
        _, bit_positions = _bit_layout(np.diff(run_offsets(entries // digit_size)))
        repeated = np.unpackbits(
            join_bytes(responses.sort_by("sender")["repeated"], np.uint8)
        )[bit_positions].view(bool)
        return finalize_fn(
            items,
            pc.is_in(addresses, pa.array(entries[repeated])).to_numpy(
                zero_copy_only=False
            ),
        )

    receivers = senders.applyInArrow(build_requests, _REQUEST_SCHEMA).groupBy("block")
    if is_last_hop:
        responses = receivers.applyInArrow(_merge_shard, _RESPONSE_SCHEMA)
    else:
        responses = _query_shards(
            receivers,
            _read_relayed,
            _build_relayed_response,
            _RESPONSE_SCHEMA,
            spans,
            hop + 1,
        )
    return senders.cogroup(responses.groupBy("block")).applyInArrow(
        apply_responses, schema
    )


def _merge_shard(parts: pa.Table) -> pa.Table:
    estimates = estimate_counts(
        join_bytes(parts["codes"], np.uint32), join_bytes(parts["counts"], np.uint8)
    )
    return _build_response(parts, estimates > 1)


def _read_relayed(parts: pa.Table) -> tuple[pa.Table, np.ndarray]:
    return parts, np.repeat(
        join_bytes(parts["codes"], np.uint64), join_bytes(parts["counts"], np.uint8)
    )


def _build_relayed_response(parts: pa.Table, repeated: np.ndarray) -> pa.Table:
    return _build_response(
        parts, repeated[lengths_to_offsets(join_bytes(parts["counts"], np.uint8))[:-1]]
    )


def _build_response(parts: pa.Table, repeated: np.ndarray) -> pa.Table:
    offsets, bit_positions = _bit_layout(
        np.diff(TextBuffer.of(parts["counts"]).offsets)
    )
    bits = np.zeros(8 * offsets[-1], bool)
    bits[bit_positions] = repeated
    bitmaps = split_bytes(np.packbits(bits), offsets)
    return pa.table(
        {"block": parts["sender"], "sender": parts["block"], "repeated": bitmaps}
    )


def _bit_layout(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets and bit positions of byte-aligned bitmaps with the given sizes."""
    offsets = lengths_to_offsets((sizes + 7) // 8)
    return offsets, concat_ranges(8 * offsets[:-1], sizes)
