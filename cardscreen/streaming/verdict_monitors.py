"""Monitors that process each micro-batch of verdicts. Pass their ``update`` method to ``score_stream``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from cardscreen.functions.times import HOUR, period_start
from cardscreen.functions.values import (
    REJECTED,
    round_to_cents,
    finite_or_null,
    is_fraud,
    all_not_null,
)
from cardscreen.operators.rules import verdict
from cardscreen.operators.timeline import (
    Timeline,
    last_non_null,
    next_row,
    previous_row,
    running_sum,
)
from cardscreen.store.folder import Folder
from cardscreen.store.scratch import cached

_ALERT_COLUMNS = ("seq", "card_id", "alert_no", "first_seq", "arrived_at", "reason")
_STREAK_SCHEMA = {
    "card_id": "BIGINT",
    "streak": "BIGINT",
    "first_seq": "BIGINT",
    "alert_no": "BIGINT",
}


class StreakAlerts:
    """Appends a row to ``alerts`` whenever a card reaches ``length`` consecutive fraud verdicts.

    Only a genuine verdict resets a streak. Each card's current streak and alert count are kept in a state table.
    """

    def __init__(self, output: Folder, length: int = 3):
        self.alerts = output.log("streak_alerts")
        self._streaks = output.keyed("open_streaks", "card_id")
        self._streaks.create(_STREAK_SCHEMA)
        self._length = length

    def update(self, verdicts_df: DataFrame, name: str) -> None:
        """Process a batch. Streak state is written last, so a retried batch starts from the same state."""
        valid_df = verdicts_df.filter(col("outcome") != REJECTED)
        streaks_df = _count_streaks(
            valid_df, self._streaks.read(only=valid_df.select("card_id")), self._length
        )
        with cached(streaks_df.filter("alert OR latest")) as updates_df:
            self.alerts.append(
                updates_df.filter("alert").select(*_ALERT_COLUMNS).hint("rebalance"),
                name,
            )
            self._streaks.upsert_rows(
                updates_df.filter("latest").select(*_STREAK_SCHEMA).hint("rebalance"),
                name=name,
            )


class HourlyVerdicts:
    """Maintains a dashboard table of message counts and amounts by arrival hour and verdict."""

    def __init__(self, output: Folder):
        self._totals = output.keyed("hourly_verdicts", "hour_start", "verdict")

    def update(self, verdicts_df: DataFrame, name: str) -> None:
        """Merge a batch into the hourly totals, skipping it if it was already applied."""
        key_columns = self._totals.key
        df = verdicts_df.select(
            period_start("arrived_at", HOUR).alias("hour_start"),
            verdict().alias("verdict"),
            lit(1).alias("messages"),
            finite_or_null("amount").alias("amount"),
        )
        if self._totals.exists():
            df = df.unionByName(self._totals.read(only=df.select(key_columns)))
        totals_df = df.groupBy(key_columns).agg(
            F.sum("messages").alias("messages"), F.sum("amount").alias("amount")
        )
        self._totals.upsert_rows(totals_df, name=name)

    def report(self) -> DataFrame:
        """Return the current totals with each verdict's share of the hour's messages."""
        share = col("messages") / F.sum("messages").over(
            Window.partitionBy("hour_start")
        )
        metrics = [
            "messages",
            round_to_cents("amount").alias("total_amount"),
            share.alias("hour_share"),
        ]
        return self._totals.read().select(*self._totals.key, *metrics)


def _count_streaks(
    verdicts_df: DataFrame, state_df: DataFrame, length: int
) -> DataFrame:
    """Compute the streak length after each verdict, flagging ``alert`` rows and each card's ``latest`` row.

    Each card's stored state is prepended to its verdicts as a seed row, weighted by the stored streak length.
    """
    seed_df = state_df.withColumnsRenamed(
        {"streak": "weight", "alert_no": "earlier_alerts"}
    )
    weighted_df = verdicts_df.withColumns(
        {"weight": is_fraud("outcome").cast("long"), "first_seq": col("seq")}
    )
    weight = col("weight")
    is_streak_start = (weight > 0) & (zeroifnull("before.weight") == 0)
    streak = when(weight > 0, col("frauds") - col("start.frauds")).otherwise(0)
    is_alert = col("seq").isNotNull() & (streak == length)
    timeline = (
        Timeline.of(
            weighted_df.unionByName(seed_df, allowMissingColumns=True),
            ["card_id"],
            ["seq"],
            census=verdicts_df,
        )
        .add(
            frauds=running_sum(weight),
            before=previous_row("weight"),
            after=next_row("seq"),
        )
        .add(
            start=last_non_null(
                when(
                    is_streak_start,
                    struct("first_seq", (col("frauds") - weight).alias("frauds")),
                )
            )
        )
        .add(alert_no=running_sum(coalesce("earlier_alerts", is_alert.cast("long"))))
    )
    columns = {
        "first_seq": col("start.first_seq"),
        "streak": streak,
        "alert": is_alert,
        "latest": ~all_not_null("after"),
    }
    return (
        timeline.rows()
        .filter(all_not_null("seq"))
        .withColumns(columns)
        .select(*_ALERT_COLUMNS, "streak", "alert", "latest")
    )
