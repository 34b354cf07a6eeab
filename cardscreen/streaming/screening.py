"""Streaming fraud screening for the transaction topic.

Micro-batches are scored by the same code as batch runs. Card positions are kept in the store's lookup table
rather than Spark's state store, so a hot key (such as a card with a third of the traffic) is still split across
tasks, other jobs can read and seed the positions, and every micro-batch sees the current scores and limits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from pyspark.sql.streaming import StreamingQuery

from cardscreen.plans.screening import Screener, VerdictWriter
from cardscreen.sources.messages import decode_transactions
from cardscreen.store.table import Log
from cardscreen.streaming.runner import StreamRun, inject_failure_and_restart


def score_stream(
    raw: DataFrame,
    screener: Screener,
    run: StreamRun,
    status_only: bool = False,
    raw_copy: Log | None = None,
    monitors: Sequence[VerdictWriter] = (),
) -> StreamingQuery:
    """Start a query that screens raw messages.

    Every message is written to the audit log, and genuine transactions update their card's position. Each card's
    latest fraud or genuine transaction is stored in ``card_transactions`` (just its status if ``status_only``).
    ``raw_copy`` receives the undecoded messages and ``monitors`` each batch's verdicts, without rereading the topic.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if raw_copy:
            raw_copy.append(raw_text(batch_df), batch_name)
        screener.screen(batch_df, batch_name, status_only, monitors)

    decoded_df = decode_transactions(raw)
    return run.for_each_batch(
        decoded_df if raw_copy else decoded_df.drop("payload"), process_batch
    )


def score_stream_with_restart(
    raw: DataFrame, screener: Screener, run: StreamRun
) -> StreamingQuery:
    """Run ``score_stream`` through ``inject_failure_and_restart`` to exercise recovery."""
    return inject_failure_and_restart(
        lambda handlers: score_stream(raw, screener, run, monitors=handlers)
    )


def tap_raw_stream(
    raw: DataFrame, run: StreamRun, target: Log | None = None
) -> StreamingQuery:
    """Start copying undecoded messages to ``target``, or to the console if no target is given."""
    if target is None:
        return run.start(
            raw_text(raw),
            lambda writer: writer.format("console").option("truncate", False),
        )
    return run.write_each_batch(raw_text(raw), target.append)


def raw_text(raw: DataFrame) -> DataFrame:
    """Return raw messages with the full payload as a ``raw_value`` string, plus its length in bytes."""
    payload_text = col("payload").cast("string")
    n_bytes = octet_length("payload")
    return raw.select(
        "seq",
        "topic_partition",
        "arrived_at",
        payload_text.alias("raw_value"),
        n_bytes.alias("n_bytes"),
    )
