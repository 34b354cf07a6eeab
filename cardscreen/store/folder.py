"""A catalog of one job's tables, stored under a common directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cardscreen.store.daily import DailyTable
from cardscreen.store.keyed import KeyedTable
from cardscreen.store.scratch import scratch_path
from cardscreen.store.table import Log, SiftedTable, Table


@dataclass(frozen=True)
class Folder:
    """Opens tables by name under ``path``, whether or not they exist yet."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None = None) -> Folder:
        """Open the catalog at ``path``, defaulting to a new scratch directory."""
        return cls(spark, path or scratch_path(spark, "tables"))

    def table(self, name: str) -> Table:
        """Open a table that is overwritten in full."""
        return Table(self.spark, f"{self.path}/{name}")

    def log(self, name: str) -> Log:
        """Open an append-only table."""
        return Log(self.spark, f"{self.path}/{name}")

    def keyed(self, name: str, *key_columns: str) -> KeyedTable:
        """Open a table with one current row per key."""
        return KeyedTable(self.spark, f"{self.path}/{name}", key_columns)

    def daily(
        self,
        name: str,
        column_types: Mapping[str, str],
        time_column: str,
        *key_columns: str,
    ) -> DailyTable:
        """Open a keyed table partitioned by the day of ``time_column``."""
        return DailyTable(
            self.spark, f"{self.path}/{name}", column_types, time_column, key_columns
        )

    def sifted(self, name: str, raw: str) -> SiftedTable:
        """Open a table that quarantines rejected rows. Only those rows retain the column named by ``raw``."""
        return SiftedTable(self.spark, f"{self.path}/{name}", raw)
