"""Stateful recurrences over each key's ordered rows, where a row's result depends on the previous results.

Window functions cannot express these. Rows are shuffled by key, sorted, and streamed through a ``Recurrence``
in Arrow batches, so memory usage does not grow with the number of rows per key.

A hot key is split into blocks that are processed in parallel, each from a speculative initial state. Blocks are
rerun from their predecessor's end state until every block has been run with its correct initial state. Most
recurrences depend little on older rows, so a wrong initial state still yields the right end state and two passes
suffice. When state is long-lived, as when a card is in constant use in many cities and stays associated with one,
the last resolved state is the better estimate. The worst case is one pass per block; the result is always exact.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, xxhash64
from pyspark.sql.types import StructType

from cardscreen.operators.skew import BLOCK, SkewSplits
from cardscreen.operators.walks import IS_SEQUENCE_START, Recurrence, RecurrenceRunner
from cardscreen.store.scratch import checkpoint_partitions

BlockId = tuple[int, int]
"""Identifies one block of a hot key as (key hash, block number)."""

_BLOCK_ID_COLUMNS = ("_key", BLOCK)


@dataclass(frozen=True)
class KeyedSequences:
    """Input rows for a recurrence, split into hot keys (``busy``) and non-skewed keys (``ordinary``)."""

    key: str
    order: Sequence[str]
    cuts: SkewSplits | None
    ordinary: DataFrame
    busy: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        census: DataFrame | None = None,
    ) -> KeyedSequences:
        """Build per-key sequences ordered by ``order``. See ``Timeline.of`` for ``census``."""
        splits = SkewSplits.find(rows if census is None else census, [key], order)
        if splits is None:
            return cls(key, order, None, rows, None)
        return cls(
            key,
            order,
            splits,
            rows.filter(~splits.is_busy),
            rows.filter(splits.is_busy),
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> KeyedSequences:
        """Apply a row-wise transformation."""
        return replace(
            self,
            ordinary=transform(self.ordinary),
            busy=transform(self.busy) if self.cuts else None,
        )

    def join(self, table: DataFrame) -> KeyedSequences:
        """Left-join a lookup table with one row per key, without an extra shuffle of the input rows.

        The join for non-skewed keys shares its shuffle with ``fold``. Lookup rows for hot keys are broadcast, since
        ``SkewSplits`` bounds their number. It identifies them by hash, so the join key is cast to the same type.
        """
        table = table.withColumn(
            self.key, col(self.key).cast(self.ordinary.schema[self.key].dataType)
        )
        hot_df = (
            self.busy.join(broadcast(table.filter(self.cuts.is_busy)), self.key, "left")
            if self.cuts
            else None
        )
        return replace(
            self, ordinary=self.ordinary.join(table, self.key, "left"), busy=hot_df
        )

    def fold(self, recurrences: Sequence[Recurrence], keep: Sequence[str]) -> DataFrame:
        """Run the recurrences together and return the ``keep`` columns plus the recurrences' output columns."""
        runner = RecurrenceRunner(recurrences, keep)
        schema = StructType([*self.ordinary.select(*keep).schema, *runner.produces])
        result = (
            self._arranged(self.ordinary, [self.key])
            .select(runner.needs)
            .mapInArrow(runner.rows, schema)
        )
        if self.cuts is None:
            return result

        partitioned_df = self.cuts.assign(self.busy).repartitionById(
            self.cuts.block_count, BLOCK
        )
        sorted_df = self._arranged(partitioned_df, [self.key, BLOCK]).withColumn(
            "_key", xxhash64(self.key)
        )
        blocks = checkpoint_partitions(
            sorted_df.select(*runner.needs, *_BLOCK_ID_COLUMNS)
        )
        block_runner = RecurrenceRunner(
            recurrences,
            keep,
            _BLOCK_ID_COLUMNS,
            _resolve_initial_states(blocks, recurrences),
        )
        return result.union(blocks.mapInArrow(block_runner.rows, schema))

    def _arranged(self, rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Sort each group and flag its first row.

        The window forces Spark to keep each group in one task, which a repartition after a join does not guarantee.
        """
        is_first_row = (
            row_number().over(Window.partitionBy(*group_cols).orderBy(*self.order)) == 1
        )
        return rows.withColumn(IS_SEQUENCE_START, is_first_row).sortWithinPartitions(
            *group_cols, *self.order
        )


def _resolve_initial_states(
    blocks: DataFrame, recurrences: Sequence[Recurrence]
) -> dict[BlockId, str]:
    """Compute each block's initial state, as JSON, matching a sequential pass over the whole key.

    Only one small state per block and pass is collected to the driver.
    """
    fresh = json.dumps([None] * len(recurrences))
    ends: dict[tuple[BlockId, str], str] = {}
    guesses: dict[BlockId, str] = {}

    def run_pass(
        rows: DataFrame,
        initial_states: dict[BlockId, str],
        approximate_blocks: frozenset[BlockId] = frozenset(),
    ) -> None:
        runner = RecurrenceRunner(
            recurrences,
            _BLOCK_ID_COLUMNS,
            _BLOCK_ID_COLUMNS,
            initial_states,
            approximate_blocks,
        )
        results = rows.select(runner.needs).mapInArrow(
            runner.end_states, "key BIGINT, block INT, state STRING"
        )
        for key, block, state in results.collect():
            guesses[key, block] = state
            if (key, block) not in approximate_blocks:
                ends[(key, block), initial_states.get((key, block), fresh)] = state

    run_pass(blocks, {})
    prev_unresolved_count = math.inf
    while True:
        initial_states = _chain(ends, guesses, fresh)
        unresolved = [
            block_id
            for block_id, state in initial_states.items()
            if (block_id, state) not in ends
        ]
        if not unresolved:
            return initial_states
        if len(unresolved) > prev_unresolved_count / 2:
            run_pass(
                blocks, *_propagate_last_resolved_state(initial_states, unresolved)
            )
            prev_unresolved_count = math.inf
        else:
            run_pass(
                blocks.filter(col(BLOCK).isin([block for _, block in unresolved])),
                initial_states,
            )
            prev_unresolved_count = len(unresolved)


def _chain(
    ends: dict[tuple[BlockId, str], str], guesses: dict[BlockId, str], fresh: str
) -> dict[BlockId, str]:
    """Propagate each key's state through its blocks, falling back to ``guesses`` when an end state is unknown."""
    initial_states: dict[BlockId, str] = {}
    state_by_key: dict[int, str] = {}
    for block_id in sorted(guesses):
        key, _ = block_id
        initial_states[block_id] = state_by_key.get(key, fresh)
        state_by_key[key] = ends.get(
            (block_id, initial_states[block_id]), guesses[block_id]
        )
    return initial_states


def _propagate_last_resolved_state(
    initial_states: dict[BlockId, str], unresolved: list[BlockId]
) -> tuple[dict[BlockId, str], frozenset[BlockId]]:
    """Copy the initial state of each key's first unresolved block to all of that key's later blocks.

    Returns the updated initial states and the ids of the overridden blocks.
    """
    first_unresolved = {
        key: (key, block) for key, block in sorted(unresolved, reverse=True)
    }
    overrides = {
        block_id: initial_states[first_unresolved[block_id[0]]]
        for block_id in initial_states
        if block_id > first_unresolved.get(block_id[0], block_id)
    }
    return initial_states | overrides, frozenset(overrides)
