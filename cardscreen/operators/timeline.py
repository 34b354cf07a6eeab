"""Skew-aware running aggregates over each key's ordered rows, with hot keys spread across tasks.

Regular keys use a plain window. A hot key is split into blocks; the same window is applied to each block,
and one-row block summaries supply the values that lie beyond the block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from cardscreen.functions.values import all_not_null
from cardscreen.operators.skew import BLOCK, SkewSplits


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that is computed per block, then merged with results from the key's other blocks."""

    within: Callable[[WindowSpec, Sequence[str]], Column]
    """Computes the block-local value, given the block's window and its ordering columns."""
    summary: Callable[[Column, Column], Column]
    """Aggregates a whole block, given the ``within`` value and the rows' sort positions."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the value a block inherits from the other blocks' summaries."""
    merge: Callable[[Column, Column], Column] = coalesce
    """Combines the ``within`` value and the inherited value into the final result."""


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_row(*columns: Column | str) -> RunningAggregate:
    """Return the previous row's ``columns`` as a struct; null on a key's first row."""
    row = struct(*columns)
    return RunningAggregate(
        within=lambda window, _: lag(row).over(window),
        summary=lambda _, position: max_by(row, position),
        across=lambda summary, window: lag(summary).over(window),
    )


def next_row(*columns: Column | str) -> RunningAggregate:
    """Return the next row's ``columns`` as a struct; null on a key's last row."""
    row = struct(*columns)
    return RunningAggregate(
        within=lambda window, _: lead(row).over(window),
        summary=lambda _, position: min_by(row, position),
        across=lambda summary, window: lead(summary).over(window),
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Return the latest non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(
        within=lambda window, _: last(value, ignorenulls=True).over(
            _through_current_row(window)
        ),
        summary=lambda _, position: max_by(value, when(value.isNotNull(), position)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _before_current_row(window)
        ),
    )


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum including the current row; null until the first non-null value."""
    return _running_aggregate(F.sum, value, _null_safe_add)


def remaining_sum(value: Column) -> RunningAggregate:
    """Sum the following rows; null if none has a value. Accumulates in reverse order to avoid subtraction."""

    def sum_following(
        column: Column, window: WindowSpec, order_columns: Sequence[str]
    ) -> Column:
        return F.sum(column).over(
            _before_current_row(window.orderBy(*map(desc, order_columns)))
        )

    return RunningAggregate(
        within=lambda window, order_columns: sum_following(
            value, window, order_columns
        ),
        summary=lambda *_: F.sum(value),
        across=lambda summary, window: sum_following(summary, window, [BLOCK]),
        merge=_null_safe_add,
    )


def _null_safe_add(own: Column, inherited: Column) -> Column:
    return coalesce(own + inherited, own, inherited)


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum non-null value up to and including the current row."""
    return _running_aggregate(F.max, value, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return the minimum non-null value up to and including the current row."""
    return _running_aggregate(F.min, value, least)


def _running_aggregate(
    agg_func: Callable[[Column], Column], value: Column, merge_func: Callable
) -> RunningAggregate:
    return RunningAggregate(
        within=lambda window, _: agg_func(value).over(_through_current_row(window)),
        summary=lambda *_: agg_func(value),
        across=lambda summary, window: agg_func(summary).over(
            _before_current_row(window)
        ),
        merge=merge_func,
    )


def values_before(value: Column, count: int) -> RunningAggregate:
    """Return an array of the last ``count`` non-null values before the current row, oldest first."""

    def take_latest(*arrays: Column) -> Column:
        values = concat(*(coalesce(array, F.array()) for array in arrays))
        return F.slice(values, greatest(size(values) - count + 1, lit(1)), lit(count))

    def collect_within_block(
        window: WindowSpec, order_columns: Sequence[str]
    ) -> Column:
        # Sorting nulls last makes the non-null values contiguous, so a small window frame is enough.
        trailing_values = collect_list(value).over(
            window.orderBy(value.isNull(), *order_columns).rowsBetween(1 - count, 0)
        )
        preceding_values = last(
            when(value.isNotNull(), trailing_values), ignorenulls=True
        ).over(_before_current_row(window))
        return coalesce(preceding_values, F.array())

    def collect_across_blocks(summary: Column, window: WindowSpec) -> Column:
        non_empty_summary = when(size(summary) > 0, summary)
        return take_latest(
            flatten(values_before(non_empty_summary, count).within(window, [BLOCK]))
        )

    return RunningAggregate(
        within=collect_within_block,
        summary=lambda own, position: max_by(
            take_latest(own, array_compact(F.array(value))), position
        ),
        across=collect_across_blocks,
        merge=lambda own, inherited: when(inherited.isNull(), own).otherwise(
            take_latest(inherited, own)
        ),
    )


@dataclass(frozen=True)
class Timeline:
    """A builder that adds running aggregates to rows ordered within each key.

    All steps share one shuffle::

        Timeline.of(txns, ["card_id"], ["seq"]).add(spent=running_sum(F.col("amount"))).rows()
    """

    key: Sequence[str]
    order: Sequence[str]
    cuts: SkewSplits | None
    frame: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_columns: Sequence[str],
        order_columns: Sequence[str],
        census: DataFrame | None = None,
    ) -> Timeline:
        """Create a timeline ordered by ``order_columns``, ascending with nulls first.

        Detecting hot keys takes an extra pass. If ``df`` is expensive to compute, materialize it first, or pass
        as ``census`` a cheaper DataFrame with a similar distribution of the key and ordering columns.
        """
        splits = SkewSplits.find(
            df if census is None else census, key_columns, order_columns
        )
        return cls(
            key_columns, order_columns, splits, splits.assign(df) if splits else df
        )

    def add(self, **aggregates: RunningAggregate) -> Timeline:
        """Add one column per running aggregate. Later calls may reference columns added by earlier ones."""
        window = Window.partitionBy(*self.key, *([BLOCK] if self.cuts else [])).orderBy(
            *self.order
        )
        windowed_df = self.frame.withColumns(
            {name: agg.within(window, self.order) for name, agg in aggregates.items()}
        )
        return replace(
            self,
            frame=self._stitched(windowed_df, aggregates) if self.cuts else windowed_df,
        )

    def rows(self) -> DataFrame:
        """Return all rows with the added columns."""
        return self.frame.drop(BLOCK) if self.cuts else self.frame

    def _stitched(
        self, own: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        block_key_columns = [*self.key, BLOCK]
        position = struct(*self.order)
        blocks = own.filter(self.cuts.is_busy).groupBy(*block_key_columns)
        summaries_df = blocks.agg(
            *(
                agg.summary(col(name), position).alias(name)
                for name, agg in aggregates.items()
            )
        )
        cross_block_window = Window.partitionBy(*self.key).orderBy(BLOCK)
        inherited_df = summaries_df.select(
            *(col(column).alias(f"_of_{column}") for column in block_key_columns),
            *(
                agg.across(col(name), cross_block_window).alias(f"_inherited_{name}")
                for name, agg in aggregates.items()
            ),
        )
        # Safe to broadcast: one row per hot key and block, and SkewSplits bounds both by the task count.
        joined_df = own.join(
            broadcast(inherited_df),
            [col(c).eqNullSafe(col(f"_of_{c}")) for c in block_key_columns],
            "left",
        )
        merged_columns = {
            name: agg.merge(col(name), col(f"_inherited_{name}"))
            for name, agg in aggregates.items()
        }
        return joined_df.withColumns(merged_columns).drop(*inherited_df.columns)


def as_of_join(
    df: DataFrame,
    changes_df: DataFrame,
    join_key: str,
    time_column: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the settings in effect for its key at the row's timestamp.

    Both sides have ``join_key`` and ``time_column``, and ``df`` has ``seq``. Every other column of ``changes_df``
    is a struct whose first field determines precedence. For each such column, a row gets the highest-precedence
    change at or before its timestamp; a change with a null timestamp is treated as effective from the start.
    """
    setting_columns = [
        column for column in changes_df.columns if column not in (join_key, time_column)
    ]
    combined_df = df.unionByName(
        changes_df.filter(all_not_null(join_key)), allowMissingColumns=True
    )
    timeline = Timeline.of(combined_df, [join_key], [time_column, "seq"], census)
    effective_df = timeline.add(
        **{f"_{name}": running_max(col(name)) for name in setting_columns}
    ).rows()
    return effective_df.filter(all_not_null("seq")).select(
        *df.columns, *(col(f"_{name}").alias(name) for name in setting_columns)
    )
