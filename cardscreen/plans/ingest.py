"""Load the transaction history, member tables and postcode file into the store."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    first,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from cardscreen import schemas
from cardscreen.operators.travel import postcode_directory
from cardscreen.session import run_concurrently
from cardscreen.sources.csv_files import read_history_csv, read_postcodes
from cardscreen.sources.relational import RelationalSource
from cardscreen.store.card_store import CardStore
from cardscreen.store.keyed import KeyedTable
from cardscreen.store.scratch import materialize_with_metrics
from cardscreen.store.table import Log

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one load. Rows that had a key and were not overwritten were stored, one per key."""

    rows_read: int
    rows_without_key: int
    rows_overwritten: int


def load_rows(
    df: DataFrame,
    target: KeyedTable,
    order: str | None = None,
    quarantine: Log | None = None,
) -> LoadReport:
    """Upsert full rows in a single pass over the source, and return the row counts.

    Keeps the row with the highest ``order`` per key; without ``order``, keys are expected to be unique. Null-key rows
    are appended to ``quarantine``, if given, under a fingerprint of the input, so reloading it adds no duplicates.
    """
    (key,) = target.key
    row = struct(*(column for column in df.columns if column != order))
    is_null_key = col(key).isNull()
    # Group null-key rows only with their exact duplicates, so that all of them can be quarantined.
    deduplicated = df.groupBy(key, when(is_null_key, row)).agg(
        (max_by(row, order) if order else first(row)).alias("row"),
        F.count("*").alias("copies"),
    )
    materialized, metrics = materialize_with_metrics(
        deduplicated.select(key, "row", "copies"),
        rows_read=F.sum("copies"),
        rows_without_key=F.sum(when(is_null_key, col("copies"))),
        rows_overwritten=F.sum(when(~is_null_key, col("copies") - 1)),
        fingerprint=bit_xor(xxhash64(to_json("row"), "copies")),
    )
    fingerprint = metrics.pop("fingerprint")
    report = LoadReport(**{name: count or 0 for name, count in metrics.items()})
    target.upsert_rows(materialized.select("row.*"))
    if quarantine is not None and report.rows_without_key:
        quarantine.append(
            materialized.select("row.*", "copies").filter(is_null_key),
            f"delivery_{fingerprint}",
        )
    return report


def reconcile_load(report: LoadReport, expected_rows: int | None, source: str) -> bool:
    """Log the actual and expected row counts, and return whether they match. A mismatch is only a warning."""
    counts_match = expected_rows in (None, report.rows_read)
    level = logging.INFO if counts_match else logging.WARNING
    log.log(
        level,
        "read %d rows from %s, expected %s",
        report.rows_read,
        source,
        expected_rows,
    )
    return counts_match


def load_history(
    path: str,
    target: KeyedTable,
    quarantine: Log,
    expected_rows: int | None = None,
    multiline: bool = False,
) -> LoadReport:
    """Load a history CSV into a table keyed by card, keeping each card's last row in file order regardless of date."""
    report = load_rows(
        read_history_csv(target.spark, path, multiline), target, "seq", quarantine
    )
    reconcile_load(report, expected_rows, path)
    return report


def load_postcodes(
    store: CardStore, path: str, multiline: bool = False, line_end: str | None = None
) -> DataFrame:
    """Build the postcode directory from a file, store it for downstream jobs, and return it."""
    return store.postcode_directory.replace(
        postcode_directory(read_postcodes(store.spark, path, multiline, line_end))
    )


def import_table(
    source: RelationalSource,
    table: str,
    target: KeyedTable,
    order: str | None = None,
    project: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LoadReport:
    """Upsert a relational table into a keyed table on the target's key. Without ``project``, every column is kept.

    For an incremental extract, ``order`` names the column that determines the latest change per key.
    """
    return load_rows(
        project(source.read_table(target.spark, table, target.key[0])), target, order
    )


def project_member_scores(scores: DataFrame, *extra_columns: str) -> DataFrame:
    """Rename and cast the source's score columns to the store's schema, also keeping ``extra_columns``."""
    renamed = scores.withColumnRenamed("score", "credit_score")
    require_limits(renamed)
    return renamed.select(
        *(col(name).cast(dtype) for name, dtype in schemas.MEMBER_SCORE.items()),
        *extra_columns,
    )


def require_limits(scores: DataFrame) -> None:
    """Raise if the ``ucl`` column is missing. Screening would otherwise treat every limit as 0 and flag all spending."""
    if "ucl" not in scores.columns:
        raise ValueError(
            f"member scores need a ucl column (the upper control limit), but have only {scores.columns}"
        )


def import_members(
    store: CardStore, source: RelationalSource, table: str, order: str | None = None
) -> LoadReport:
    """Import the card member table. With ``order``, import an incremental extract and drop its ``changed_at``."""
    metadata_columns = ["changed_at"] if order else []
    return import_table(
        source, table, store.card_member, order, lambda df: df.drop(*metadata_columns)
    )


def import_scores(
    store: CardStore, source: RelationalSource, table: str, order: str | None = None
) -> LoadReport:
    """Import member scores and limits. With ``order``, import an incremental extract."""
    extra_columns = [order] if order else []
    return import_table(
        source,
        table,
        store.member_score,
        order,
        lambda df: project_member_scores(df, *extra_columns),
    )


def ingest(
    store: CardStore,
    history_path: str,
    source: RelationalSource,
    expected_rows: int | None = None,
    multiline: bool = False,
    member_table: str = "card_member",
    score_table: str = "member_score",
) -> dict[str, LoadReport]:
    """Load the history and both member tables concurrently, and return a report for each target table."""
    history_tables = store.card_transactions, store.rows_without_card
    loads = {
        "card_transactions": lambda: load_history(
            history_path, *history_tables, expected_rows, multiline
        ),
        "card_member": lambda: import_members(store, source, member_table),
        "member_score": lambda: import_scores(store, source, score_table),
    }
    return dict(zip(loads, run_concurrently(store.spark, *loads.values())))


def load_summary(store: CardStore, reports: Mapping[str, LoadReport]) -> DataFrame:
    """Return the load reports as a DataFrame, with each table's current key count."""
    rows = [
        {
            "table_name": name,
            **asdict(report),
            "keys_stored": getattr(store, name).read().count(),
        }
        for name, report in reports.items()
    ]
    return store.spark.createDataFrame(pa.Table.from_pylist(rows))
