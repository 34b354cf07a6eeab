"""Tables with one current row per key, updated by upserts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    bool_or,
    col,
    explode,
    lit,
    max_by,
    size,
    when,
)

from cardscreen.functions.values import all_not_null
from cardscreen.operators.picks import last_row_per_key
from cardscreen.store import files
from cardscreen.store.table import PART, TableSnapshot, Table

_WRITTEN_COLUMNS = "_written"
_TIER_RATIO = 2
_MAX_MERGE_BYTES = 1 << 30
_MAX_PUSHED_RANGES = 256


class KeyedTable:
    """A merge-on-read table with last-write-wins semantics per key and column. Keys are never deleted.

    An upsert appends at most one row per key, along with the names of the columns it sets. Its cost therefore
    scales with the update rather than the table, and jobs that set different columns can write concurrently.
    Reads merge those rows in a single aggregation.

    Once there are more than ``compact_after`` parts, an upsert runs a size-tiered compaction of the newest ones.
    It includes an older part only if that part is at most 1 GiB and not much larger than the newer ones combined,
    so it never rewrites a large table. Use ``compact`` for a full compaction, which can run alongside writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | Sequence[str],
        compact_after: int = 24,
    ):
        self.spark = spark
        self.key = [key] if isinstance(key, str) else list(key)
        self._writes = Table(spark, path)
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._writes.exists()

    def has(self, name: str) -> bool:
        """Return whether the named upsert has been committed."""
        return self._writes.has(name)

    def create(self, column_types: Mapping[str, str]) -> bool:
        """Create an empty table from ``{name: SQL type}``. If it already exists, do nothing and return False."""
        if self.exists():
            return False
        self.upsert_rows(empty_dataframe(self.spark, column_types))
        return True

    def upsert_rows(
        self, rows: DataFrame, order_by: str | None = None, name: str | None = None
    ) -> bool:
        """Upsert full rows, including null values. Rows with a null key are dropped.

        Rows are deduplicated by key, keeping the highest ``order_by`` value; without ``order_by``, keys must be
        unique. If the upsert ``name`` is already committed, skip the write and return False.
        """
        full_row_marker = lit(None).cast("array<string>")
        return self._append(
            self._one_per_key(rows, order_by).withColumn(
                _WRITTEN_COLUMNS, full_row_marker
            ),
            name,
        )

    def upsert_columns(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        order_by: str | None = None,
        name: str | None = None,
    ) -> bool:
        """Like ``upsert_rows``, but set only ``columns``. The other columns are null for new keys."""
        updates_df = self._one_per_key(
            rows.select(*self.key, *columns, *([order_by] if order_by else [])),
            order_by,
        )
        return self._append(
            updates_df.withColumn(_WRITTEN_COLUMNS, lit(list(columns))), name
        )

    def upsert_cells(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        update_mask: str,
        order_by: str,
        name: str | None = None,
    ) -> bool:
        """Like ``upsert_columns``, but each row sets only the ``columns`` in its ``update_mask`` array column."""
        value_aggs, written_columns = _last_value_aggregates(
            {column: array_contains(update_mask, column) for column in columns},
            order_by,
        )
        updates_df = (
            rows.filter(all_not_null(*self.key))
            .groupBy(*self.key)
            .agg(*value_aggs, written_columns.alias(_WRITTEN_COLUMNS))
        )
        return self._append(updates_df.filter(size(_WRITTEN_COLUMNS) > 0), name)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows. ``only`` holds some or all key columns and filters to those keys before merging."""
        return self.read_together([self], only)

    @staticmethod
    def read_together(
        tables: Sequence[KeyedTable], only: DataFrame | None = None
    ) -> DataFrame:
        """Read several tables in one aggregation. They must have the same key columns and disjoint keys."""
        parts_per_table = [table._writes.listing().live for table in tables]
        dfs = [table._numbered(parts) for table, parts in zip(tables, parts_per_table)]
        updates_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        key = tables[0].key
        value_columns = [
            column
            for column in updates_df.columns
            if column not in (*key, _WRITTEN_COLUMNS, PART)
        ]
        if only is not None:
            # Spark pushes a semi join into every branch of a union, where each would shuffle and sort all the keys
            # again, possibly in a single task. An inner join on distinct keys is equivalent and runs only once.
            updates_df = updates_df.join(
                only.distinct(),
                only.columns,
                "inner" if len(tables) > 1 else "left_semi",
            )
        return (
            updates_df
            if max(map(len, parts_per_table)) == 1
            else _merge_writes(updates_df, key)
        ).select(*key, *value_columns)

    def scan(self, *columns: str, **aliases: str) -> DataFrame:
        """Select columns from the current rows. Keywords set aliases: ``limit="ucl"`` selects ``ucl`` as ``limit``."""
        return self.read().select(
            *columns, *(col(column).alias(alias) for alias, column in aliases.items())
        )

    def fetch(self, ids: Iterable[int]) -> DataFrame:
        """Return one row per distinct ID, with a ``found`` flag and its current values.

        The ID filter is pushed down to the Parquet scan. Files are sorted by key and compaction gives them
        disjoint key ranges, so min/max statistics prune nearly all files, and nearly all pages in the rest.
        """
        (key,), sorted_ids = self.key, sorted(set(ids))
        ids_df = self.spark.range(0, 1, 1, 1).select(
            explode(lit(sorted_ids).cast("array<bigint>")).alias(key)
        )
        id_filter = col(key).isin(sorted_ids) & _build_range_filter(
            col(key), sorted_ids, _MAX_PUSHED_RANGES
        )
        matched_df = self.read().filter(id_filter).select(lit(True).alias("found"), "*")
        return ids_df.join(matched_df, key, "left").fillna({"found": False})

    def compact(self) -> list[str]:
        """Compact the table into one part sorted by key. Returns the obsolete directories for retention cleanup."""
        self._merge(self._writes.listing(), 0)
        return [
            f"{self._writes.path}/{part}" for part in self._writes.listing().obsolete
        ]

    def _one_per_key(self, rows: DataFrame, order_by: str | None) -> DataFrame:
        valid_df = rows.filter(all_not_null(*self.key))
        return (
            last_row_per_key(valid_df, self.key, order_by).drop(order_by)
            if order_by
            else valid_df
        )

    def _numbered(self, parts: Sequence[str]) -> DataFrame:
        """Read the given parts, replacing the ``part`` column with an index that increases in write order."""
        part_names = lit([part.removeprefix(f"{PART}=") for part in parts])
        return self._writes.read_parts(parts).withColumn(
            PART, array_position(part_names, col(PART))
        )

    def _append(self, updates_df: DataFrame, name: str | None) -> bool:
        appended = self._writes.append(updates_df.sortWithinPartitions(*self.key), name)
        snapshot = self._writes.listing()
        if len(snapshot.live) > self._compact_after:
            sizes = [
                files.size(self.spark, f"{self._writes.path}/{part}")
                for part in snapshot.live
            ]
            start_index = self._compact_after // 2
            while start_index and sizes[start_index - 1] <= min(
                _TIER_RATIO * sum(sizes[start_index:]), _MAX_MERGE_BYTES
            ):
                start_index -= 1
            self._merge(snapshot, start_index)
        return appended

    def _merge(self, snapshot: TableSnapshot, start_index: int) -> None:
        merged_df = _merge_writes(self._numbered(snapshot.live[start_index:]), self.key)
        sorted_df = merged_df.repartitionByRange(*self.key).sortWithinPartitions(
            *self.key
        )
        self._writes.replace_newest(sorted_df, snapshot, start_index)


def empty_dataframe(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame from ``{name: SQL type}``."""
    return (
        spark.range(0)
        .select(
            [
                lit(None).cast(data_type).alias(name)
                for name, data_type in column_types.items()
            ]
        )
        .limit(0)
    )


def _build_range_filter(key: Column, ids: Sequence[int], max_ranges: int) -> Column:
    """Build a predicate that covers the sorted ``ids`` with at most ``max_ranges`` ranges.

    For a long IN list, Parquet pushdown would use only the minimum and maximum.
    """
    if len(ids) <= 1 or max_ranges == 1:
        return key.between(ids[0], ids[-1]) if ids else lit(False)
    mid = len(ids) // 2
    return _build_range_filter(key, ids[:mid], max_ranges // 2) | _build_range_filter(
        key, ids[mid:], max_ranges // 2
    )


def _merge_writes(updates_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge all writes for each key into one equivalent write."""
    is_full_row = col(_WRITTEN_COLUMNS).isNull()
    value_columns = [
        column
        for column in updates_df.columns
        if column not in (*key, _WRITTEN_COLUMNS, PART)
    ]
    value_aggs, written_columns = _last_value_aggregates(
        {
            column: is_full_row | array_contains(_WRITTEN_COLUMNS, column)
            for column in value_columns
        },
        PART,
    )
    return updates_df.groupBy(*key).agg(
        *value_aggs,
        when(~bool_or(is_full_row), written_columns).alias(_WRITTEN_COLUMNS),
    )


def _last_value_aggregates(
    update_conditions: Mapping[str, Column], order_by: str
) -> tuple[list[Column], Column]:
    """Build aggregates for each column's last written value, and for the names of the columns that any row sets."""
    value_aggs = [
        max_by(column, when(is_set, col(order_by))).alias(column)
        for column, is_set in update_conditions.items()
    ]
    written_columns = array(
        *(when(bool_or(is_set), column) for column, is_set in update_conditions.items())
    )
    return value_aggs, array_compact(written_columns.cast("array<string>"))
