"""Readers for the issuer's relational tables: card members and member scores."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class RelationalSource(Protocol):
    """A source that supports full table reads."""

    def read_table(
        self, spark: SparkSession, table: str, partition_column: str
    ) -> DataFrame:
        """Read the full table, preserving source types. ``partition_column`` must be an integer column."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC source. ``properties`` holds the credentials and any other Spark reader options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read_table(
        self, spark: SparkSession, table: str, partition_column: str
    ) -> DataFrame:
        """Read the table in parallel, range-partitioned on ``partition_column``. Rows where it is null are included."""
        properties = {"fetchsize": "10000", **self.properties}
        df = spark.read.jdbc(self.url, table, properties=properties)
        column = next(
            (name for name in df.columns if name.lower() == partition_column.lower()),
            None,
        )
        if column is None:
            raise ValueError(f"the table {table} has no column {partition_column}")
        quoted_column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)
        bounds_query = f"(SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}) bounds"
        lower_bound, upper_bound = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        if lower_bound is not None:
            df = spark.read.jdbc(
                self.url,
                table,
                column,
                lower_bound,
                upper_bound,
                self.connections,
                properties=properties,
            )
        return df.toDF(
            *(name.lower() if name.isupper() else name for name in df.columns)
        )


@dataclass(frozen=True)
class ParquetExport:
    """A database snapshot exported to ``folder`` as one ``<table>.parquet`` per table."""

    folder: str

    def read_table(
        self, spark: SparkSession, table: str, partition_column: str
    ) -> DataFrame:
        """Read the table's Parquet files. ``partition_column`` is unused because Spark splits the files itself."""
        return spark.read.parquet(f"{self.folder}/{table}.parquet")
