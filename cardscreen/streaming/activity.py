"""Burst detection and sessionization of timely messages, based on transaction time.

Partial aggregates are partitioned by day and merged with each micro-batch. Alerts are therefore emitted
immediately, and a message is counted no matter how far its topic partition lags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, window

from cardscreen.functions.times import (
    DAY,
    MINUTE,
    period_number,
    period_start,
    seconds_between,
)
from cardscreen.functions.values import round_to_cents, finite_or_null, all_not_null
from cardscreen.operators.picks import last_row_per_key
from cardscreen.store.folder import Folder
from cardscreen.streaming.feed import timely_messages
from cardscreen.streaming.runner import StreamJob, StreamRun

_CARD_WINDOW = {"card_id": "BIGINT", "window_start": "TIMESTAMP"}
_TERMINAL_WINDOW = {"pos_id": "BIGINT", "window_start": "TIMESTAMP"}
_SESSION_KEY = {"card_id": "BIGINT", "start_ts": "TIMESTAMP"}


def alert_on_velocity(
    raw: DataFrame, output: Folder, run: StreamRun, min_messages: int = 3
) -> StreamJob:
    """Start alerting on cards with at least ``min_messages`` messages in a 10-minute window with a 5-minute slide.

    A row is appended to ``velocity_alerts`` when a window first reaches the threshold, and on every later update.
    """
    schema = {
        **_CARD_WINDOW,
        "messages": "BIGINT",
        "total_amount": "DOUBLE",
        "max_amount": "DOUBLE",
    }
    aggs = {
        "messages": F.sum("messages"),
        "total_amount": F.sum("total_amount"),
        "max_amount": F.max("max_amount"),
    }
    windows = output.daily("card_windows", schema, "window_start", *_CARD_WINDOW)
    alerts = output.log("velocity_alerts")

    def process_batch(batch: DataFrame, name: str) -> None:
        days = windows.days_of(batch)
        windows.accumulate(batch, days, name, **aggs)
        flagged = windows.read(days, batch.select(*_CARD_WINDOW)).filter(
            col("messages") >= min_messages
        )
        alerts.append(
            flagged.withColumn("total_amount", round_to_cents("total_amount")), name
        )

    windowed = timely_messages(raw).withColumn(
        "window", window("txn_ts", "10 minutes", "5 minutes")
    )
    txns = windowed.select(
        "card_id",
        "window.start",
        lit(1),
        finite_or_null("amount"),
        finite_or_null("amount"),
    ).toDF(*schema)
    return StreamJob(
        run.for_each_batch(txns, process_batch),
        lambda: last_row_per_key(alerts.read(), windows.key, "messages"),
    )


def alert_on_card_testing(
    raw: DataFrame,
    output: Folder,
    run: StreamRun,
    max_probe: float = 2,
    min_cards: int = 4,
) -> StreamJob:
    """Start alerting on terminals that charge small amounts (*probes*) to many cards in a 10-minute tumbling window.

    Collecting the cards into a set would produce one huge value for a high-volume terminal. Instead, each probed
    card is stored as a separate row, and new rows increment the window's distinct count. Alerts are appended to
    ``card_testing_alerts`` in the same way as to ``velocity_alerts``.
    """
    count_columns = dict.fromkeys(("probe_cards", "probes", "messages"), "BIGINT")
    probe_key = {**_TERMINAL_WINDOW, "card_id": "BIGINT"}
    windows = output.daily(
        "terminal_windows",
        {**_TERMINAL_WINDOW, **count_columns},
        "window_start",
        *_TERMINAL_WINDOW,
    )
    probed_cards = output.daily("probed_cards", probe_key, "window_start", *probe_key)
    alerts = output.log("card_testing_alerts")

    def process_batch(batch: DataFrame, name: str) -> None:
        days = windows.days_of(batch)
        cards = batch.filter("probes = 1").select(*probe_key).distinct()
        new_cards = cards.join(
            probed_cards.read(days, cards), probed_cards.key, "left_anti"
        )
        increments = batch.unionByName(
            new_cards.withColumn("probe_cards", lit(1)), allowMissingColumns=True
        )
        # Write the cards after the counts, so that a retried batch identifies the same cards as new.
        windows.accumulate(
            increments.drop("card_id"),
            days,
            name,
            **{column: F.sum(column) for column in count_columns},
        )
        probed_cards.upsert_rows(cards, days, name)
        alerts.append(
            windows.read(days, batch.select(*windows.key)).filter(
                col("probe_cards") >= min_cards
            ),
            name,
        )

    is_probe = (col("amount") > 0) & (col("amount") <= max_probe)
    timely = timely_messages(raw).filter(all_not_null("pos_id"))
    windowed = timely.withColumn("window_start", period_start("txn_ts", 10 * MINUTE))
    txns = windowed.select(
        *probe_key, is_probe.cast("int").alias("probes"), lit(1).alias("messages")
    )
    return StreamJob(
        run.for_each_batch(txns, process_batch),
        lambda: last_row_per_key(alerts.read(), windows.key, "messages"),
    )


def track_sessions(
    raw: DataFrame, output: Folder, run: StreamRun, idle_seconds: int = 30 * MINUTE
) -> StreamJob:
    """Start maintaining a table of spending sessions per card, with an inactivity gap of ``idle_seconds``.

    Spark's session windows emit a session only after it closes. This job also exposes open sessions, and a late
    message can extend a session or merge two. A session merged into another remains as a tombstone with zero
    messages. A session that spans midnight is stored as one row per day, and those rows are merged on read.
    """
    schema = {
        **_SESSION_KEY,
        "end_ts": "TIMESTAMP",
        "messages": "BIGINT",
        "amount": "DOUBLE",
    }
    sessions = output.daily("card_sessions", schema, "start_ts", *_SESSION_KEY)

    def process_batch(batch: DataFrame, name: str) -> None:
        # Messages in the same idle_seconds bucket always share a session, so pre-aggregate to shrink hot keys.
        spans = batch.groupBy(
            "card_id",
            sessions.day,
            period_number("start_ts", idle_seconds).alias("period"),
        ).agg(
            F.min("start_ts").alias("start_ts"),
            F.max("start_ts").alias("end_ts"),
            count("*").alias("messages"),
            F.sum(finite_or_null("amount")).alias("amount"),
        )
        days = sessions.days_of(batch)
        existing = sessions.read(days, batch.select("card_id")).filter(
            col("messages") > 0
        )
        combined = spans.select(*schema, "period").unionByName(
            existing, allowMissingColumns=True
        )
        sessions.upsert_rows(_merge_spans(combined, idle_seconds), days, name)

    def read_sessions() -> DataFrame:
        daily_spans = _sessionize(
            sessions.read().filter(col("messages") > 0),
            ["card_id"],
            ["start_ts"],
            idle_seconds,
        )
        return daily_spans.groupBy(
            "card_id", col("session_start").alias("start_ts")
        ).agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("messages").alias("messages"),
            round_to_cents(F.sum("amount")).alias("total_amount"),
        )

    messages = timely_messages(raw).select(
        "card_id", col("txn_ts").alias("start_ts"), "amount"
    )
    return StreamJob(run.for_each_batch(messages, process_batch), read_sessions)


def _sessionize(
    spans: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[str],
    idle_seconds: int,
) -> DataFrame:
    """Add each span's ``session_start`` and an ``opens`` flag that marks the first span of a session."""
    ordered_window = Window.partitionBy(*partition_by).orderBy(*order_by)
    max_prior_end = F.max("end_ts").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens",
        coalesce(seconds_between(max_prior_end, "start_ts") > idle_seconds, lit(True)),
    )
    return flagged.withColumn(
        "session_start", F.max(when(col("opens"), col("start_ts"))).over(ordered_window)
    )


def _merge_spans(spans: DataFrame, idle_seconds: int) -> DataFrame:
    """Return the sessions changed by new spans (non-null ``period``), plus a tombstone for each superseded session."""
    with_day = spans.withColumn("day", period_number("start_ts", DAY))
    sessionized = _sessionize(
        with_day, ["card_id", "day"], ["start_ts", "period"], idle_seconds
    )
    session_window = Window.partitionBy("card_id", "day", "session_start")
    is_superseded = col("period").isNull() & (col("start_ts") > col("session_start"))
    totals = sessionized.select(
        *_SESSION_KEY,
        F.max("end_ts").over(session_window).alias("end_ts"),
        when(col("opens"), F.sum("messages").over(session_window))
        .otherwise(0)
        .alias("messages"),
        F.sum("amount").over(session_window).alias("amount"),
        (count("period").over(session_window) > 0).alias("changed"),
        (col("opens") | is_superseded).alias("has_row"),
    )
    return totals.filter("changed AND has_row").drop("changed", "has_row")
