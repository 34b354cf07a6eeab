"""Front coding and prefix-aware merging of sorted runs of strings (Bingmann, Eberle and Sanders, 2017).

Strings are the rows of a byte matrix. A run's ``lcp`` array holds the length of each string's longest common
prefix (LCP) with the previous string, and 0 for the first.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cardscreen.llm.arrays import concat_ranges, run_offsets

_FAN_IN = 16
_SAMPLE_STEP = 32
_SAMPLES_PER_LANE = 4
_EXHAUSTED = -1


def to_sort_keys(strings: np.ndarray) -> np.ndarray:
    """View the rows as fixed-width byte strings, which NumPy sorts and searches in byte order."""
    return strings.view(f"S{strings.shape[1]}").ravel()


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of rows."""
    differs = left != right
    first_diff = differs.argmax(axis=1)
    return np.where(
        differs[np.arange(len(first_diff)), first_diff], first_diff, left.shape[1]
    )


def front_code(strings: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Strip each string's common prefix and concatenate the remaining suffixes."""
    return strings[np.arange(strings.shape[1], dtype=lcp.dtype) >= lcp[:, None]]


def front_decode(suffixes: np.ndarray, lcp: np.ndarray, width: int) -> np.ndarray:
    """Reconstruct the strings encoded by ``front_code``."""
    strings = np.empty((len(lcp), width), np.uint8)
    strings[np.arange(width, dtype=lcp.dtype) >= lcp[:, None]] = suffixes
    target_rows = np.arange(len(lcp))
    for column in range(lcp.max(initial=0)):
        target_rows = target_rows[lcp[target_rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(np.diff(target_rows, prepend=-1) > 1, target_rows - 1, 0)
        )
        strings[target_rows, column] = strings[source_rows, column]
    return strings


def merge_runs(
    strings: np.ndarray, lcp: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated sorted runs, identified by ``run_ids``. Returns the sort order and its ``lcp``.

    A loser tree yields one string at a time, which would be slow in Python. The key range is therefore partitioned
    into lanes of roughly a hundred strings, and the trees of all lanes advance in lockstep with vectorised comparisons.
    Lanes with more runs than a tree has leaves take several passes.
    """
    keys = to_sort_keys(strings)
    lane_ids = np.searchsorted(
        np.sort(keys[::_SAMPLE_STEP])[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE], keys
    )
    order = np.argsort(lane_ids, kind="stable")
    lane_ids = lane_ids[order]
    lcp = lcp[order].astype(np.int64)
    lane_bounds = run_offsets(lane_ids)
    run_bounds = run_offsets(lane_ids, run_ids[order])
    byte_windows = sliding_window_view(
        np.pad(strings.ravel(), (0, strings.shape[1])), strings.shape[1]
    )
    while len(run_bounds) > len(lane_bounds):
        leaf_idx = (
            concat_ranges(0, np.diff(run_offsets(lane_ids[run_bounds[:-1]]))) % _FAN_IN
        )
        order, lcp = _LoserTrees(byte_windows, order).merge(lcp, run_bounds, leaf_idx)
        run_bounds = run_bounds[np.r_[leaf_idx == 0, True]]
    lane_starts = lane_bounds[1:-1]
    lcp[lane_starts] = common_prefix_lengths(
        strings[order[lane_starts - 1]], strings[order[lane_starts]]
    )
    return order, lcp


class _LoserTrees:
    """One merge pass over many loser trees. Entries index into ``order``; ``len(order)`` marks an exhausted run.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. On the path of the string
    just emitted, all of these LCPs are relative to that string, as is the ``lcp`` of its successor.
    """

    def __init__(self, byte_windows: np.ndarray, order: np.ndarray) -> None:
        self.from_byte, self.order = byte_windows, order

    def merge(
        self, lcp: np.ndarray, run_bounds: np.ndarray, leaf_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge adjacent runs, starting a new tree at each run whose ``leaf_idx`` is 0."""
        n_strings = len(self.order)
        tree_bounds = run_bounds[np.r_[leaf_idx == 0, True]]
        leaves = np.full((len(tree_bounds) - 1, _FAN_IN), n_strings)
        leaves[np.cumsum(leaf_idx == 0) - 1, leaf_idx] = run_bounds[:-1]
        largest_first = np.argsort(-np.diff(tree_bounds))
        sizes = np.diff(tree_bounds)[largest_first]
        offsets = tree_bounds[largest_first]
        winner, winner_lcp, losers, losers_lcp = self._first_games(
            leaves[largest_first]
        )

        successor = np.arange(1, n_strings + 1)
        successor[run_bounds[1:] - 1] = n_strings
        lcp = np.r_[lcp, _EXHAUSTED]
        leaf_node = np.repeat(leaf_idx + _FAN_IN, np.diff(run_bounds))
        merged = np.empty(n_strings, np.int64)
        merged_lcp = np.empty(n_strings, np.int64)
        for step, n_active in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]))):
            emitted = winner[:n_active]
            roots = np.arange(n_active) * _FAN_IN
            merged[offsets[:n_active] + step], merged_lcp[offsets[:n_active] + step] = (
                emitted,
                winner_lcp[:n_active],
            )
            node = leaf_node[emitted]
            winner = successor[emitted]
            winner_lcp = lcp[winner]
            for height in range(1, _FAN_IN.bit_length()):
                idx = roots + (node >> height)
                winner, winner_lcp, losers[idx], losers_lcp[idx] = self._play(
                    winner, winner_lcp, losers[idx], losers_lcp[idx]
                )
        return self.order[merged], merged_lcp

    def _first_games(self, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
        losers = np.empty_like(leaves)
        losers_lcp = np.empty_like(leaves)
        winner = leaves.ravel()
        winner_lcp = np.where(winner < len(self.order), 0, _EXHAUSTED)
        for height in range(1, _FAN_IN.bit_length()):
            n_nodes = _FAN_IN >> height
            winner, winner_lcp, loser, loser_lcp = self._play(
                winner[::2], winner_lcp[::2], winner[1::2], winner_lcp[1::2]
            )
            losers[:, n_nodes : 2 * n_nodes] = loser.reshape(-1, n_nodes)
            losers_lcp[:, n_nodes : 2 * n_nodes] = loser_lcp.reshape(-1, n_nodes)
        return winner, winner_lcp, losers.ravel(), losers_lcp.ravel()

    def _play(
        self, a: np.ndarray, a_lcp: np.ndarray, b: np.ndarray, b_lcp: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compare entries pairwise and return the winner, its LCP, the loser, and the loser's LCP with the winner.

        The string with the longer LCP with the last emitted string is the smaller, so neither needs to be read.
        Bytes are compared only on a tie, starting after the known common prefix.
        """
        width = self.from_byte.shape[1]
        a_wins = a_lcp >= b_lcp
        pair_lcp = np.minimum(a_lcp, b_lcp)
        ties = np.flatnonzero(
            (a_lcp == b_lcp) & (pair_lcp != _EXHAUSTED) & (pair_lcp < width)
        )
        if len(ties):
            known_lcp = pair_lcp[ties]
            rows = np.arange(len(ties))
            a_suffix, b_suffix = (
                self.from_byte[self.order[side[ties]] * width + known_lcp]
                for side in (a, b)
            )
            first_diff = (a_suffix != b_suffix).argmax(axis=1)
            a_byte = a_suffix[rows, first_diff]
            b_byte = b_suffix[rows, first_diff]
            pair_lcp[ties] = np.where(
                a_byte == b_byte, width, np.minimum(known_lcp + first_diff, width)
            )
            a_wins[ties] = a_byte <= b_byte
        return (
            np.where(a_wins, a, b),
            np.maximum(a_lcp, b_lcp),
            np.where(a_wins, b, a),
            pair_lcp,
        )
