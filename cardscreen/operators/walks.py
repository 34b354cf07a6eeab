"""Executor-side recurrence logic, operating on Arrow batches sorted by key and ordering columns.

This module is serialized with each task and imports nothing else from the package, so executors need only
NumPy and PyArrow.
"""

from __future__ import annotations

import json
import math
import statistics
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from operator import add
from types import ModuleType
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.types import BooleanType, DoubleType, StructField

cloudpickle.register_pickle_by_value(sys.modules[__name__])

State = list[float] | None
"""Per-key recurrence state, whose first element is its timestamp in epoch seconds; None if there is no state yet."""

IS_SEQUENCE_START = "_opens"
"""The column that marks the first row of a key or block."""

# A position is epoch seconds, latitude and longitude. NaN means a missing timestamp or an ungeocoded postcode.
POSITION_COLUMNS = ("seconds", "lat", "lon")
START_POSITION_COLUMNS = ("start_seconds", "start_lat", "start_lon")

# Safety margin for the approximate speed checks, so that only the full formula decides borderline cases.
_SAFETY_FACTOR = 1.001
_MIN_CARDS_TOGETHER = 24


class Recurrence(Protocol):
    """A stateful computation, defined by its input columns, output columns and per-batch step."""

    reads: Sequence[str]
    produces: Sequence[StructField]

    def step(
        self, batch: pa.RecordBatch, group_ids: np.ndarray, state: State
    ) -> tuple[list[np.ndarray], State]:
        """Return the output columns and the last key's state.

        ``group_ids`` numbers the batch's keys from 0, and ``state`` belongs to group 0.
        """


@dataclass(frozen=True)
class RecurrenceRunner:
    """Runs recurrences over the batches of one task, carrying their states from each batch to the next.

    For blocks of hot keys, ``piece`` names the block key columns, and ``entries`` maps each block key to its
    initial states (as JSON). For blocks in ``rough``, the initial state is approximate: an older state that is
    assumed to remain valid until the block begins.
    """

    walks: Sequence[Recurrence]
    keep: Sequence[str]
    piece: Sequence[str] = ()
    entries: Mapping[tuple, str] = field(default_factory=dict)
    rough: frozenset[tuple] = frozenset()

    @property
    def needs(self) -> list[str]:
        """The required input columns."""
        return list(
            dict.fromkeys(
                [
                    *self.keep,
                    IS_SEQUENCE_START,
                    *(
                        column
                        for recurrence in self.walks
                        for column in recurrence.reads
                    ),
                ]
            )
        )

    @property
    def produces(self) -> list[StructField]:
        """The columns added by the recurrences."""
        return [column for recurrence in self.walks for column in recurrence.produces]

    def rows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with the ``keep`` columns followed by the recurrences' output columns."""
        column_names = [*self.keep, *(column.name for column in self.produces)]
        for batch, output_columns, _ in self._steps(batches):
            yield pa.record_batch(
                [*(batch[column] for column in self.keep), *output_columns],
                column_names,
            )

    def end_states(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per block with the recurrences' final states."""
        final_states = {
            self._piece_of(batch): json.dumps(states)
            for batch, _, states in self._steps(batches)
        }
        for (key, block), states_json in final_states.items():
            yield pa.record_batch(
                {
                    "key": [key],
                    "block": pa.array([block], pa.int32()),
                    "state": [states_json],
                }
            )

    def _steps(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list]]:
        states = []
        for batch in self._slices(batches):
            is_start = _to_bool_array(batch, IS_SEQUENCE_START)
            if is_start[0]:
                states = self._entry_states(batch)
            group_ids = is_start.cumsum() - is_start[0]
            results = [
                recurrence.step(batch, group_ids, state)
                for recurrence, state in zip(self.walks, states, strict=True)
            ]
            states = [state for _, state in results]
            yield batch, [
                column for columns, _ in results for column in columns
            ], states

    def _entry_states(self, batch: pa.RecordBatch) -> list[State]:
        block_key = self._piece_of(batch)
        states = (
            json.loads(self.entries[block_key])
            if block_key in self.entries
            else [None] * len(self.walks)
        )
        if block_key not in self.rough:
            return states
        # Use the median of the first few timestamps, since any single one may be affected by clock skew.
        block_start_seconds = statistics.median(
            batch[POSITION_COLUMNS[0]].drop_null()[:5].to_pylist() or [-math.inf]
        )
        return [
            state and [max(state[0], block_start_seconds), *state[1:]]
            for state in states
        ]

    def _slices(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split batches at block boundaries, since only a batch's first group can receive an initial state."""
        for batch in batches:
            block_starts = (
                np.flatnonzero(_to_bool_array(batch, IS_SEQUENCE_START)).tolist()
                if self.piece
                else []
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *block_starts, len(batch)])
                if end > start
            )

    def _piece_of(self, batch: pa.RecordBatch) -> tuple:
        return tuple(batch[column][0].as_py() for column in self.piece)


@dataclass(frozen=True)
class SpeedLimit:
    """The maximum plausible travel speed between two positions."""

    max_kmh: float
    km_per_degree: float

    def broken(
        self, origin: Sequence[float], seconds: float, lat: float, lon: float
    ) -> bool:
        """Check whether both endpoints have coordinates and the trip is too fast or has a non-positive duration."""
        hours = (seconds - origin[0]) / 3600
        if (
            abs(lat - origin[1]) * self.km_per_degree
            > self.max_kmh * hours * _SAFETY_FACTOR
        ):
            return True
        lat_term = math.sin(math.radians(lat - origin[1]) / 2) ** 2
        lon_term = math.sin(math.radians(lon - origin[2]) / 2) ** 2
        haversine = (
            lat_term
            + math.cos(math.radians(origin[1])) * math.cos(math.radians(lat)) * lon_term
        )
        if math.isnan(haversine):
            return False
        km = self.km_per_degree * math.degrees(
            2 * math.asin(math.sqrt(min(haversine, 1.0)))
        )
        return hours <= 0 or km / hours > self.max_kmh

    def maybe_broken(self, origins: np.ndarray, destinations: np.ndarray) -> np.ndarray:
        """Prefilter trips for ``broken``. Manhattan distance is an upper bound, so there are no false negatives."""
        elapsed_seconds, delta_lat, delta_lon = destinations - origins
        return (
            (np.abs(delta_lat) + np.abs(delta_lon))
            * self.km_per_degree
            * _SAFETY_FACTOR
            >= self.max_kmh * elapsed_seconds / 3600
        )


@dataclass(frozen=True)
class SpeedRecurrence:
    """Sets ``flag`` on ``eligible`` rows that violate the speed limit from the card's last eligible, unflagged row.

    The optional ``skipped`` column marks rows where the rule could not be applied because a postcode has no
    coordinates. The state is the last genuine position.
    """

    limit: SpeedLimit
    eligible: str = "eligible"
    flag: str = "too_fast"
    skipped: str | None = None

    @property
    def reads(self) -> list[str]:
        return [self.eligible, *POSITION_COLUMNS, *START_POSITION_COLUMNS]

    @property
    def produces(self) -> list[StructField]:
        return [
            StructField(name, BooleanType())
            for name in (self.flag, self.skipped)
            if name
        ]

    def step(
        self, batch: pa.RecordBatch, group_ids: np.ndarray, state: State
    ) -> tuple[list[np.ndarray], State]:
        eligible_indices = np.flatnonzero(_to_bool_array(batch, self.eligible))
        positions = _to_float_matrix(batch, POSITION_COLUMNS)[:, eligible_indices]
        is_start = np.diff(group_ids[eligible_indices], prepend=-1) > 0
        prev_positions = np.roll(positions, 1, axis=1)
        prev_positions[:, is_start] = _to_float_matrix(batch, START_POSITION_COLUMNS)[
            :, eligible_indices[is_start]
        ]
        if (
            state is not None
            and len(eligible_indices)
            and group_ids[eligible_indices[0]] == 0
        ):
            prev_positions[:, 0] = state

        too_fast, skipped = np.zeros((2, len(group_ids)), bool)
        too_fast[eligible_indices] = flagged = self._flagged(
            prev_positions, positions, is_start
        )
        skipped[eligible_indices] = ~np.isnan(prev_positions[0]) & np.isnan(
            prev_positions[1] + positions[1]
        )
        genuine_indices = np.flatnonzero(
            ~flagged & (group_ids[eligible_indices] == group_ids[-1])
        )
        if len(genuine_indices):
            state = positions[:, genuine_indices[-1]].tolist()
        elif group_ids[-1] > 0:
            state = None
        return [too_fast, skipped] if self.skipped else [too_fast], state

    def _flagged(
        self, prev_positions: np.ndarray, positions: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Return a mask of speed violations.

        Most rows follow a genuine row and pass the vectorized prefilter. Only the remaining candidates and runs
        of flagged rows are checked row by row.
        """
        flagged = np.zeros(len(is_start), bool)
        (seconds, lat, lon), is_end = positions.tolist(), [*is_start[1:].tolist(), True]
        candidate_indices = np.flatnonzero(
            self.limit.maybe_broken(prev_positions, positions)
        ).tolist()
        row_index = -1
        for candidate_index in candidate_indices:
            if candidate_index <= row_index:
                continue
            origin = prev_positions[:, candidate_index].tolist()
            row_index = candidate_index
            while self.limit.broken(
                origin, seconds[row_index], lat[row_index], lon[row_index]
            ):
                flagged[row_index] = True
                if is_end[row_index]:
                    break
                row_index += 1
        return flagged


@dataclass(frozen=True)
class AdaptiveLimitRecurrence:
    """Applies the speed rule together with a rolling limit over the card's last ``window`` genuine amounts.

    Produces ``ucl_used``, the limit before each row, and ``too_fast``. The window starts as ``recent_amounts``,
    and until it is full the limit is ``start_ucl``. The state is the last genuine position and the window.
    Processing is vectorized across the cards in a batch, one row per card at a time.
    """

    limit: SpeedLimit
    window: int
    deviations: float

    reads = (
        "eligible",
        "amount",
        "start_ucl",
        "recent_amounts",
        *POSITION_COLUMNS,
        *START_POSITION_COLUMNS,
    )
    produces = (
        StructField("ucl_used", DoubleType()),
        StructField("too_fast", BooleanType()),
    )

    def step(
        self, batch: pa.RecordBatch, group_ids: np.ndarray, state: State
    ) -> tuple[list[np.ndarray], State]:
        group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        group_sizes = np.diff(group_starts, append=len(group_ids))
        states = np.vstack(
            [
                _to_float_matrix(batch, START_POSITION_COLUMNS)[:, group_starts],
                self._windows(batch["recent_amounts"], group_starts),
            ]
        )
        if state is not None:
            states[:, 0] = state
        amounts, limits = _to_float_matrix(batch, ("amount", "start_ucl"))
        arrays = _AdaptiveLimitBatch(
            _to_bool_array(batch, "eligible"),
            amounts,
            _to_float_matrix(batch, POSITION_COLUMNS),
            limits,
            np.zeros(len(group_ids), bool),
        )

        offset = 0
        active_cards = np.arange(len(group_starts))
        with np.errstate(all="ignore"):
            while len(active_cards) >= _MIN_CARDS_TOGETHER:
                states[:, active_cards] = self._step_cards(
                    arrays, group_starts[active_cards] + offset, states[:, active_cards]
                )
                offset += 1
                active_cards = active_cards[group_sizes[active_cards] > offset]
            for card in active_cards:
                remaining_rows = slice(
                    group_starts[card] + offset, group_starts[card] + group_sizes[card]
                )
                states[:, card] = self._finish_card(
                    arrays, remaining_rows, states[:, card].tolist()
                )
        return [arrays.limits, arrays.too_fast], states[:, -1].tolist()

    def _step_cards(
        self, arrays: _AdaptiveLimitBatch, row_indices: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        """Score one row per card in a single vectorized step. ``states`` has one column per card."""
        origins, recent_amounts = np.split(states, [len(POSITION_COLUMNS)])
        positions = arrays.here[:, row_indices]
        amounts = arrays.amounts[row_indices]
        arrays.limits[row_indices] = np.where(
            np.isnan(recent_amounts[0]),
            arrays.limits[row_indices],
            self._control_limit(recent_amounts, np),
        )
        passes_prechecks = arrays.eligible[row_indices] & ~(
            amounts > arrays.limits[row_indices]
        )
        candidate_indices = np.flatnonzero(
            passes_prechecks & self.limit.maybe_broken(origins, positions)
        )
        violations = list(
            map(
                self.limit.broken,
                origins[:, candidate_indices].T.tolist(),
                *positions[:, candidate_indices].tolist(),
            )
        )
        arrays.too_fast[row_indices[candidate_indices]] = violations
        return np.where(
            passes_prechecks & ~arrays.too_fast[row_indices],
            np.vstack([positions, recent_amounts[1:], amounts]),
            states,
        )

    def _finish_card(
        self, arrays: _AdaptiveLimitBatch, remaining_rows: slice, state: list[float]
    ) -> list[float]:
        """Score a card's remaining rows in a scalar loop, once too few cards remain to benefit from vectorization."""
        origin = state[: len(POSITION_COLUMNS)]
        recent_amounts = state[len(POSITION_COLUMNS) :]
        limit = arrays.limits[remaining_rows.start].item()
        limits = []
        is_limit_stale = True
        inputs = zip(
            arrays.eligible[remaining_rows].tolist(),
            arrays.amounts[remaining_rows].tolist(),
            zip(*arrays.here[:, remaining_rows].tolist()),
        )
        for row_index, (eligible, amount, position) in enumerate(
            inputs, remaining_rows.start
        ):
            if is_limit_stale and not math.isnan(recent_amounts[0]):
                limit = self._control_limit(recent_amounts, math)
                is_limit_stale = False
            limits.append(limit)
            if not eligible or amount > limit:
                continue
            if self.limit.broken(origin, *position):
                arrays.too_fast[row_index] = True
            else:
                origin = position
                recent_amounts = [*recent_amounts[1:], amount]
                is_limit_stale = True
        arrays.limits[remaining_rows] = limits
        return [*origin, *recent_amounts]

    def _control_limit(
        self, amounts: Sequence, math_module: ModuleType
    ) -> float | np.ndarray:
        """Compute the upper control limit, rounded to the cent.

        Floats (with ``math``) and arrays (with NumPy) use the same operations, so the results are bit-identical.
        """
        mean = reduce(add, amounts) / self.window
        variance = (
            reduce(add, [(amount - mean) * (amount - mean) for amount in amounts])
            / self.window
        )
        limit_cents = (mean + self.deviations * math_module.sqrt(variance)) * 100
        return (
            math_module.modf(limit_cents + math_module.copysign(0.5, limit_cents))[1]
            / 100
        )

    def _windows(self, recent_amounts: pa.Array, row_indices: np.ndarray) -> np.ndarray:
        """Return the windows at ``row_indices`` as matrix columns, left-padding incomplete windows with NaN."""
        amount_lists = recent_amounts.take(row_indices).cast(pa.list_(pa.float64()))
        sizes = amount_lists.value_lengths().fill_null(0).to_numpy()
        windows = np.full((len(row_indices), self.window), np.nan)
        windows[np.arange(self.window) >= self.window - sizes[:, None]] = (
            amount_lists.flatten().to_numpy()
        )
        return windows.T


class _AdaptiveLimitBatch(NamedTuple):
    """A batch's column arrays for adaptive scoring. ``limits`` and ``too_fast`` are updated in place."""

    eligible: np.ndarray
    amounts: np.ndarray
    here: np.ndarray
    limits: np.ndarray
    too_fast: np.ndarray


def _to_float_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return a float matrix with one row per column, converting nulls to NaN."""
    return np.array(
        [batch[column].to_numpy(zero_copy_only=False) for column in columns], float
    )


def _to_bool_array(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].to_numpy(zero_copy_only=False)
