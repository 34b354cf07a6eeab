"""Keyed tables partitioned by day, used as state stores by streaming jobs that must not drop late data.

A watermark bounds a job's state by dropping rows that arrive too late. These tables drop nothing: a micro-batch
reads and writes only the partitions its rows belong to, so other partitions add no cost.
"""

from __future__ import annotations

from collections.abc import Collection, Container, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from cardscreen.functions.times import DAY, period_number
from cardscreen.session import run_concurrently
from cardscreen.store import files
from cardscreen.store.keyed import KeyedTable, empty_dataframe
from cardscreen.store.scratch import cached


class DailyTable:
    """A table partitioned by the UTC day of ``time_column``, with one ``KeyedTable`` per partition.

    The key must determine the partition. Days are numbered from the Unix epoch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column_types: Mapping[str, str],
        time_column: str,
        key: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.day = period_number(time_column, DAY)
        self._columns = column_types
        self._tables: dict[int, KeyedTable] = {}

    def days_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct epoch days in ``rows``."""
        return rows.agg(collect_set(self.day)).first()[0]

    def read(
        self, days: Container[int] | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows for ``days`` (default all), optionally filtered to those matching ``only``.

        The columns of ``only`` must be functionally dependent on the key.
        """
        listed_days = [
            int(directory.removeprefix("day="))
            for directory in files.glob(self.spark, self.path, "day=*")
        ]
        tables = [
            self._table(day)
            for day in listed_days
            if (days is None or day in days) and self._table(day).exists()
        ]
        df = (
            KeyedTable.read_together(tables, only)
            if tables
            else empty_dataframe(self.spark, self._columns)
        )
        return df.select(*self._columns)

    def upsert_rows(self, rows: DataFrame, days: Collection[int], name: str) -> None:
        """Upsert rows into the partitions for ``days``, skipping any that already committed the write ``name``."""
        with cached(rows.select(*self._columns)) as cached_df:
            updates = {
                self._table(day): cached_df.filter(self.day == day).hint("rebalance")
                for day in days
            }
            run_concurrently(
                self.spark,
                *(
                    partial(table.upsert_rows, df, name=name)
                    for table, df in updates.items()
                ),
            )

    def accumulate(
        self, rows: DataFrame, days: Collection[int], name: str, **aggregates: Column
    ) -> None:
        """Compute ``aggregates`` over each key's new rows and its stored row, then upsert the result."""
        combined_df = rows.unionByName(self.read(days, rows.select(*self.key)))
        aggregated_df = combined_df.groupBy(*self.key).agg(
            *(expr.alias(column) for column, expr in aggregates.items())
        )
        self.upsert_rows(aggregated_df, days, name)

    def _table(self, day: int) -> KeyedTable:
        return self._tables.setdefault(
            day, KeyedTable(self.spark, f"{self.path}/day={day}", self.key)
        )
