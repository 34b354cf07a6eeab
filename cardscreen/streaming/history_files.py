"""Incremental merge of history CSV files into ``card_transactions`` as they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cardscreen.operators.picks import last_row_per_key
from cardscreen.plans.deliveries import store_lines
from cardscreen.schemas import TRANSACTION
from cardscreen.sources.csv_files import number_lines
from cardscreen.store.keyed import KeyedTable
from cardscreen.store.table import SiftedTable
from cardscreen.streaming.runner import StreamRun


def merge_delivered_files(
    lines: DataFrame,
    parsed: SiftedTable,
    target: KeyedTable,
    run: StreamRun,
    sequence_column: str | None = None,
) -> StreamingQuery:
    """Start parsing lines from ``read_line_stream`` into ``parsed`` and upserting the latest valid row per card.

    Rows are ordered by file path and line number, or by ``sequence_column`` if the sender provides one, rather
    than by delivery time. ``target`` stores each row's ``file_name`` and ``position``, so a late-arriving file
    cannot overwrite a newer row.
    """
    position = col(sequence_column or "seq").alias("position")

    def process_batch(batch: DataFrame, name: str) -> None:
        store_lines(number_lines(batch), parsed, name, sequence_column)
        valid_rows = parsed.accepted(name).select(*TRANSACTION, "file_name", position)
        latest = last_row_per_key(valid_rows, ["card_id"], "position")
        if target.exists():
            latest = _drop_stale_rows(
                latest, target.read(only=valid_rows.select("card_id"))
            )
        target.upsert_rows(latest, name=name)

    return run.for_each_batch(lines, process_batch)


def _drop_stale_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    if "position" not in existing.columns:
        return incoming
    joined = incoming.join(
        existing.select("card_id", col("position").alias("stored")), "card_id", "left"
    )
    return joined.filter("stored IS NULL OR position > stored").drop("stored")
