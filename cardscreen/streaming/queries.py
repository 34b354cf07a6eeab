"""Entry points that run each streaming job to completion on messages replayed from a directory of Parquet extracts.

Each function returns the final contents of its job's tables, which are written to temporary storage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cardscreen.dataset import Dataset
from cardscreen.functions.values import (
    FRAUD,
    GENUINE,
    REJECTED,
    is_genuine,
    all_not_null,
)
from cardscreen.learning.queries import learn_risk_weights
from cardscreen.operators.bloom import BloomTable
from cardscreen.plans import ingest, profiles
from cardscreen.plans.screening import Screener
from cardscreen.schemas import MESSAGE_FIELDS
from cardscreen.session import run_concurrently
from cardscreen.sources.relational import ParquetExport
from cardscreen.sources.replay import PacedReplay, replay, replay_messages
from cardscreen.store.card_store import CardStore
from cardscreen.store.folder import Folder
from cardscreen.streaming import (
    activity,
    changing_limits,
    feed,
    low_scores,
    screening,
    summaries,
)
from cardscreen.streaming.runner import StreamRun
from cardscreen.streaming.verdict_monitors import HourlyVerdicts, StreakAlerts

_REFRESH_TIMESTAMP = datetime(2024, 3, 8, tzinfo=timezone.utc)


class ReplayContext:
    """Holds the replay source, checkpoint and output catalog for running a job on stored messages."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.data = Dataset(spark, data_dir)
        self.messages = self.data.table("txn_messages")
        self.run = StreamRun.temporary(spark)
        self.output = Folder.at(spark)

    def stream(self) -> DataFrame:
        """Return a stream of the raw messages in arrival order."""
        return replay_messages(self.messages)

    def screening(
        self, stream_factory: Callable[[], DataFrame] | None = None
    ) -> tuple[DataFrame, Screener]:
        """Return the message stream (or a custom one) and a screener on a new store with the dataset's profiles."""
        store = CardStore.temporary(self.data.spark)
        raw, directory, _ = run_concurrently(
            store.spark,
            stream_factory or self.stream,
            lambda: store.postcode_directory.replace(self.data.directory()),
            lambda: store.card_lookup.upsert_rows(self.data.table("card_lookup")),
        )
        return raw, Screener(store, directory)


def screen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the stream and return the audit log: every message with its outcome and reason."""
    ctx = ReplayContext(spark, data_dir)
    raw, screener = ctx.screening()
    screening.score_stream(raw, screener, ctx.run).awaitTermination()
    return screener.store.audit_log.read().select(
        "seq", *MESSAGE_FIELDS, "outcome", "reason"
    )


def screen_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's stored transaction and audit counts after a mid-stream failure and restart."""
    ctx = ReplayContext(spark, data_dir)
    raw, screener = ctx.screening()
    screening.score_stream_with_restart(raw, screener, ctx.run).awaitTermination()
    aggs = [
        count_if(col("outcome") == outcome).alias(f"{outcome}_count")
        for outcome in (GENUINE, FRAUD, REJECTED)
    ]
    audit_counts = screener.store.audit_log.read().groupBy("card_id").agg(*aggs)
    return screener.store.card_transactions.read().join(audit_counts, "card_id")


def refresh_store_while_screening(
    spark: SparkSession, data_dir: str, moment: datetime = _REFRESH_TIMESTAMP
) -> DataFrame:
    """Return the lookup table with per-card verdict counts after another job refreshes it during screening."""
    ctx = ReplayContext(spark, data_dir)
    topic = PacedReplay(spark)
    database = ParquetExport(data_dir)
    raw, screener = ctx.screening(topic.stream)
    store = screener.store
    concurrent_store = CardStore(spark, screener.store.path)
    ingest.import_members(concurrent_store, database, "card_member")
    ingest.import_scores(concurrent_store, database, "member_score")
    cutoff_seq = (
        ctx.messages.filter(col("arrived_at") >= lit(moment))
        .agg(F.min("seq"))
        .first()[0]
    )
    is_after_refresh = lit(False) if cutoff_seq is None else col("seq") >= cutoff_seq

    query = screening.score_stream(
        raw, screener, replace(ctx.run, interval="0 seconds")
    )
    try:
        topic.deliver(ctx.messages.filter(~is_after_refresh))
        query.processAllAvailable()
        profiles.refresh_store(
            concurrent_store, database, "member_updates", "score_updates", order="seq"
        )
        topic.deliver(ctx.messages.filter(is_after_refresh))
        query.processAllAvailable()
    finally:
        query.stop()

    aggs = {
        f"{outcome}_count": count_if(col("outcome") == outcome)
        for outcome in (GENUINE, FRAUD)
    }
    audit_counts = (
        store.audit_log.read()
        .groupBy("card_id")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    return (
        store.card_lookup.read()
        .join(audit_counts, "card_id", "left")
        .fillna(0, list(aggs))
    )


def tap_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an undecoded copy of every message."""
    ctx = ReplayContext(spark, data_dir)
    raw_log = ctx.output.log("raw")
    screening.tap_raw_stream(ctx.stream(), ctx.run, raw_log).awaitTermination()
    return raw_log.read()


def stream_screen_live_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's verdict, using the externally updated score and limit as of its arrival time."""
    ctx = ReplayContext(spark, data_dir)
    writes = ctx.data.table("lookup_writes")
    combined, screener = ctx.screening(
        lambda: changing_limits.replay_with_writes(ctx.messages, writes)
    )
    changing_limits.screen_with_live_profiles(
        combined, screener, ctx.output, ctx.run
    ).awaitTermination()
    return screener.store.audit_log.read().select(
        "seq", "card_id", "credit_score", "ucl", "outcome", "reason"
    )


def stream_adaptive_ucl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's verdict, using a limit derived from its card's last ten genuine amounts."""
    ctx = ReplayContext(spark, data_dir)
    raw, screener = ctx.screening()
    windows = ctx.output.keyed("recent_amounts", "card_id")
    changing_limits.screen_with_adaptive_limits(
        raw, screener, windows, ctx.run
    ).awaitTermination()
    return screener.store.audit_log.read().select(
        "seq", "card_id", col("ucl").alias("ucl_used"), "outcome", "reason"
    )


def stream_fraud_streak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each time a card reaches three consecutive fraud verdicts."""
    ctx = ReplayContext(spark, data_dir)
    monitor = StreakAlerts(ctx.output)
    screening.score_stream(
        *ctx.screening(), ctx.run, monitors=[monitor.update]
    ).awaitTermination()
    return monitor.alerts.read()


def stream_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and amounts by arrival hour and verdict."""
    ctx = ReplayContext(spark, data_dir)
    monitor = HourlyVerdicts(ctx.output)
    screening.score_stream(
        *ctx.screening(), ctx.run, monitors=[monitor.update]
    ).awaitTermination()
    return monitor.report()


def stream_route_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay and route of every message, whether timely or quarantined."""
    ctx = ReplayContext(spark, data_dir)
    routed = feed.route_messages(ctx.stream(), ctx.output, ctx.run).result()
    return routed.select("seq", "card_id", "txn_ts", "delay_seconds", "route")


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated timely messages."""
    ctx = ReplayContext(spark, data_dir)
    return feed.drop_resent_messages(ctx.stream(), ctx.output, ctx.run).result()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume, unusable message counts and delay per topic partition."""
    ctx = ReplayContext(spark, data_dir)
    return feed.watch_feed_health(ctx.stream(), ctx.output, ctx.run).result()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-minute sliding windows in which a card was used at least three times."""
    ctx = ReplayContext(spark, data_dir)
    return activity.alert_on_velocity(ctx.stream(), ctx.output, ctx.run).result()


def stream_card_testing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-minute tumbling windows in which a terminal charged small amounts to at least four cards."""
    ctx = ReplayContext(spark, data_dir)
    return activity.alert_on_card_testing(ctx.stream(), ctx.output, ctx.run).result()


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's spending sessions, using a 30-minute inactivity gap."""
    ctx = ReplayContext(spark, data_dir)
    return activity.track_sessions(ctx.stream(), ctx.output, ctx.run).result()


def stream_spend_after_low_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that arrived within 24 hours after their member's score was set below 200."""
    ctx = ReplayContext(spark, data_dir)
    updates = replay(ctx.data.table("score_updates"))
    return low_scores.match_spend_after_low_score(
        ctx.stream(), updates, ctx.output, ctx.run
    ).result()


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's heavy-hitter cards and terminals, with estimated message counts."""
    ctx = ReplayContext(spark, data_dir)
    return summaries.track_heavy_keys(ctx.stream(), ctx.output, ctx.run).result()


def approx_first_visit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each message's card and terminal pair against a Bloom filter of genuine historical purchases."""
    ctx = ReplayContext(spark, data_dir)
    visits = ctx.data.archive(*summaries.VISIT_KEY, "label").filter(
        is_genuine() & all_not_null("pos_id")
    )
    bloom_table = ctx.output.table("known_visits")
    BloomTable.write(visits, summaries.VISIT_KEY, bloom_table)
    return summaries.check_first_visits(
        ctx.stream(), bloom_table, ctx.output, ctx.run
    ).result()


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable message's fraud probability, using the scorecard trained on historical data."""
    ctx = ReplayContext(spark, data_dir)
    weights = learn_risk_weights(spark, data_dir)
    cards = ctx.data.backgrounds()
    directory = ctx.data.directory()
    scores = summaries.score_with_scorecard(
        ctx.stream(), weights, cards, directory, ctx.output, ctx.run
    ).result()
    return scores.select("seq", "card_id", "fraud_probability")
