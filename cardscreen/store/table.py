"""Output tables with atomic, idempotent writes.

Each write creates a new directory of Parquet files, called a *part*, which becomes visible only once committed.
Readers therefore never see a partial write, and a failed job cannot corrupt the table. A write whose name is
already committed is skipped, which makes micro-batch retries safe.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from cardscreen.store import files

PART = "part"
_ENTRY = "entry"
_WRITE_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_PART_FOLDER_PATTERN = re.compile(
    rf"{PART}=(?P<number>[0-9]+)\+(?P<kind>append|replace)\+.+"
)
_READER_RETENTION_COUNT = 8


class _PartStorage:
    """Base class for reading and writing parts, each identified by its path relative to the table root."""

    _FOLDER_COLUMNS: tuple[str, ...] = (PART,)

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Parts are immutable, so cache their schemas to avoid repeating schema inference.
        self._schemas: dict[str, StructType] = {}

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the given parts, including the ``part`` partition column."""
        if not parts:
            raise FileNotFoundError(
                f"nothing has been written to the table at {self.path}"
            )
        paths = [files.escape_glob(f"{self.path}/{part}") for part in parts]
        if uncached_parts := [part for part in parts if part not in self._schemas]:
            inferred_df = self.spark.read.options(
                mergeSchema=True, basePath=self.path
            ).parquet(*paths)
            self._schemas |= dict.fromkeys(
                uncached_parts, inferred_df.drop(*self._FOLDER_COLUMNS).schema
            )
        fields = {field.name: field for part in parts for field in self._schemas[part]}
        schema = StructType(list(fields.values()))
        for column in self._FOLDER_COLUMNS:
            schema.add(column, "string")
        reader = self.spark.read.option("basePath", self.path).schema(schema)
        return reader.parquet(*paths).select(*fields, PART)

    def _write(self, rows: DataFrame, part: str, partition_by: Sequence[str]) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(f"{self.path}/{part}")
        previous_schema = next(reversed(self._schemas.values()), None)
        self._schemas[part] = (
            previous_schema if previous_schema == rows.schema else rows.schema
        )


class Log(_PartStorage):
    """An append-only table. The cost of a write, or of reading it back, is independent of earlier writes."""

    _FOLDER_COLUMNS = (_ENTRY, PART)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.has("*")

    def has(self, name: str) -> bool:
        """Return whether the named write has been committed."""
        return bool(self._complete_parts(name))

    def append(
        self, rows: DataFrame, name: str | None = None, partition_by: Sequence[str] = ()
    ) -> bool:
        """Append the rows. If the named write is already committed, do nothing and return False."""
        name = _resolve_write_name(name)
        if self.has(name):
            return False
        self._write(
            rows, f"{_ENTRY}={name}/{PART}={uuid.uuid4().hex[:8]}", partition_by
        )
        return True

    def read(self, name: str | None = None) -> DataFrame:
        """Read all rows, or only those from the named write."""
        return self.read_parts(self._complete_parts(name or "*")).drop(PART)

    def _complete_parts(self, name: str) -> list[str]:
        success_markers = files.glob(
            self.spark, self.path, f"{_ENTRY}={name}/{PART}=*/_SUCCESS"
        )
        return [marker.removesuffix("/_SUCCESS") for marker in success_markers]


@dataclass(frozen=True)
class TableSnapshot:
    """A point-in-time view of a table's parts."""

    live: list[str]
    """Parts that make up the current table, oldest first."""
    obsolete: list[str]
    """Parts that have been superseded but not yet deleted."""
    next_number: int


class Table(_PartStorage):
    """A table of ordered parts, where the newest parts can be replaced by a single one.

    A replacement is committed by writing a manifest, which lists the parts it supersedes and the older ones it
    retains. All other appends stay live, so a concurrent append from another job is never lost.

    Each instance deletes its own obsolete parts a few replacements later, so that in-flight reads can finish.
    It leaves an empty tombstone file for each deleted named write, so retries of that write are still skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own: dict[str, str | None] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.listing().live)

    def has(self, name: str) -> bool:
        """Return whether the named write has been committed."""
        attempts = files.glob(self.spark, self.path, f"{PART}=*+{name}")
        return any(map(self._is_complete, attempts)) or files.exists(
            self.spark, f"{self.path}/_removed/{name}"
        )

    def append(self, rows: DataFrame, name: str | None = None) -> bool:
        """Append the rows. If the named write is already committed, do nothing and return False."""
        if name is not None and self.has(_resolve_write_name(name)):
            return False
        self._write_numbered(rows, self.listing(), "append", name)
        return True

    def replace(
        self, rows: DataFrame, name: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        if name is None or not self.has(_resolve_write_name(name)):
            self.replace_newest(rows, self.listing(), 0, name, partition_by)
        return self.read()

    def replace_newest(
        self,
        rows: DataFrame,
        snapshot: TableSnapshot,
        start_index: int,
        name: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the parts ``snapshot.live[start_index:]`` with ``rows``."""
        part = self._write_numbered(rows, snapshot, "replace", name, partition_by)
        manifest = {
            "keeps": snapshot.live[:start_index],
            "covers": snapshot.obsolete + snapshot.live[start_index:],
        }
        files.write_text(
            self.spark, f"{self.path}/{part}/_MANIFEST", json.dumps(manifest)
        )
        for obsolete_part in snapshot.obsolete[:-_READER_RETENTION_COUNT]:
            if obsolete_part in self._own:
                self._remove_own(obsolete_part)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.read_parts(self.listing().live).drop(PART)

    def listing(self) -> TableSnapshot:
        """Build a snapshot of the table from a single directory listing."""
        parsed_parts = {
            part: _PART_FOLDER_PATTERN.fullmatch(part)
            for part in files.glob(self.spark, self.path, f"{PART}=*")
        }
        replacements = (
            part
            for part in reversed(parsed_parts)
            if parsed_parts[part]["kind"] == "replace"
        )
        live_parts, superseded_parts = [], set()
        if latest_replacement := next(filter(self._is_complete, replacements), None):
            manifest = json.loads(
                files.read_text(
                    self.spark, f"{self.path}/{latest_replacement}/_MANIFEST"
                )
            )
            live_parts, superseded_parts = [
                *manifest["keeps"],
                latest_replacement,
            ], set(manifest["covers"])
        appends = [
            part
            for part in parsed_parts
            if parsed_parts[part]["kind"] == "append" and part not in superseded_parts
        ]
        live_parts += [
            part
            for part in appends
            if part not in live_parts and self._is_complete(part)
        ]
        max_part_number = max(
            (int(match["number"]) for match in parsed_parts.values()), default=-1
        )
        return TableSnapshot(
            live_parts,
            [part for part in parsed_parts if part in superseded_parts],
            max_part_number + 1,
        )

    def _is_complete(self, part: str) -> bool:
        if _PART_FOLDER_PATTERN.fullmatch(part)["kind"] == "replace":
            return files.exists(self.spark, f"{self.path}/{part}/_MANIFEST")
        return part in self._schemas or files.exists(
            self.spark, f"{self.path}/{part}/_SUCCESS"
        )

    def _write_numbered(
        self,
        rows: DataFrame,
        snapshot: TableSnapshot,
        mode: str,
        name: str | None,
        partition_by: Sequence[str] = (),
    ) -> str:
        part = f"{PART}={snapshot.next_number:010d}+{mode}+{_resolve_write_name(name)}"
        self._write(rows, part, partition_by)
        self._own[part] = name
        return part

    def _remove_own(self, part: str) -> None:
        if name := self._own.pop(part):
            files.write_text(self.spark, f"{self.path}/_removed/{name}", "")
        files.remove_folder(self.spark, f"{self.path}/{part}")
        del self._schemas[part]


class SiftedTable:
    """An append-only table that writes accepted and quarantined rows to separate partitions in one pass.

    ``raw`` names the column holding the original input, which is retained only for quarantined rows.
    """

    def __init__(self, spark: SparkSession, path: str, raw: str):
        self._log = Log(spark, path)
        self._raw = raw

    def append(self, rows: DataFrame, refused: Column, name: str | None = None) -> bool:
        """Append the rows, quarantining those where ``refused`` is true and accepting the rest."""
        routed_df = rows.withColumns(
            {
                self._raw: when(refused, col(self._raw)),
                "destination": when(refused, "quarantine").otherwise("accepted"),
            }
        )
        return self._log.append(routed_df, name, partition_by=["destination"])

    def read(self) -> DataFrame:
        """Read both accepted and quarantined rows."""
        return self._log.read().drop("destination")

    def accepted(self, name: str | None = None) -> DataFrame:
        """Read all accepted rows, or only those from the named write."""
        return (
            self._log.read(name)
            .filter(col("destination") == "accepted")
            .drop("destination", self._raw)
        )

    def quarantine(self) -> DataFrame:
        """Read the quarantined rows, including their original input."""
        return (
            self._log.read()
            .filter(col("destination") == "quarantine")
            .drop("destination")
        )


def _resolve_write_name(name: str | None) -> str:
    """Validate and return the write name, or generate a random one if it is None."""
    if name is not None and not _WRITE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a write's name may hold only letters, digits, '_', '.' and '-': {name!r}"
        )
    return name or uuid.uuid4().hex[:12]
