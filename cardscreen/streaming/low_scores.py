"""Detection of spending that follows a drop in a member's credit score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr

from cardscreen.functions.times import DAY, period_number
from cardscreen.functions.values import all_not_null
from cardscreen.operators.rules import Rules
from cardscreen.sources.messages import decode_transactions, drop_missing_card
from cardscreen.store.folder import Folder
from cardscreen.streaming.runner import StreamJob, StreamRun

_MATCH_INTERVAL = "INTERVAL 24 HOURS"
_FEED_SCHEMA = {
    "is_update": "BOOLEAN",
    "seq": "BIGINT",
    "member_id": "BIGINT",
    "at": "TIMESTAMP",
    "card_id": "BIGINT",
    "amount": "DOUBLE",
    "score": "INT",
}


def match_spend_after_low_score(
    raw: DataFrame,
    score_updates: DataFrame,
    output: Folder,
    run: StreamRun,
    min_score: int = Rules.min_score,
) -> StreamJob:
    """Start joining each score below ``min_score`` to the member's messages in the next 24 hours, once per pair.

    Updates can arrive arbitrarily late, so messages can never be evicted and a stream-stream join would hold
    them all in executor state. They are stored in daily partitions instead. A micro-batch reads only its own
    members, for its own and adjacent days, and loads stored messages only for members with an update in the batch.
    """
    seen = output.daily("low_score_feed", _FEED_SCHEMA, "at", "is_update", "seq")
    matches = output.log("low_score_spending")
    txns = drop_missing_card(decode_transactions(raw)).select(
        "seq", "member_id", col("arrived_at").alias("at"), "card_id", "amount"
    )
    low_scores = score_updates.filter(col("score") < min_score).select(
        col("seq").alias("update_seq"),
        "member_id",
        col("changed_at").alias("at"),
        "score",
    )
    feed = txns.unionByName(low_scores, allowMissingColumns=True).filter(
        all_not_null("member_id", "at")
    )

    def process_batch(events: DataFrame, name: str) -> None:
        key_columns = {
            "is_update": all_not_null("update_seq"),
            "seq": coalesce("seq", "update_seq"),
        }
        batch = events.withColumns(key_columns).select(*_FEED_SCHEMA)
        days = seen.days_of(batch)
        lookup_days = {day + offset for day in days for offset in (-1, 0, 1)}
        stored_updates = _select_updates(
            seen.read(lookup_days, batch.select("member_id"))
        )
        stored_messages = _select_messages(
            seen.read(lookup_days, batch.filter("is_update").select("member_id"))
        )
        # Write the matches first: until they are committed, a retried batch must not find its own rows in ``seen``.
        matches.append(_find_new_matches(batch, stored_messages, stored_updates), name)
        seen.upsert_rows(batch.distinct(), days, name)

    return StreamJob(run.for_each_batch(feed, process_batch), matches.read)


def _find_new_matches(
    batch: DataFrame, stored_messages: DataFrame, stored_updates: DataFrame
) -> DataFrame:
    """Return the matches in which at least one side is new. Redelivered updates do not count as new."""
    new_updates = _select_updates(batch).join(stored_updates, "update_seq", "left_anti")
    new_message_matches = _match(
        _select_messages(batch), new_updates.unionByName(stored_updates)
    )
    return new_message_matches.union(_match(stored_messages, new_updates))


def _select_messages(feed: DataFrame) -> DataFrame:
    return feed.filter("NOT is_update").selectExpr(
        "seq AS message_seq", "member_id", "at", "card_id", "amount"
    )


def _select_updates(feed: DataFrame) -> DataFrame:
    return (
        feed.filter("is_update")
        .selectExpr("seq AS update_seq", "member_id", "at AS since", "score")
        .distinct()
    )


def _match(messages: DataFrame, updates: DataFrame) -> DataFrame:
    """Range-join messages to updates. Adding the day to the join key avoids a cross product for high-volume members."""
    first_day = period_number("since", DAY)
    updates_by_day = updates.withColumn("day", explode(array(first_day, first_day + 1)))
    candidates = messages.withColumn("day", period_number("at", DAY)).join(
        updates_by_day, ["member_id", "day"]
    )
    in_interval = (col("at") >= col("since")) & (
        col("at") < col("since") + expr(_MATCH_INTERVAL)
    )
    return candidates.filter(in_interval).select(
        "update_seq", "message_seq", "member_id", "score", "card_id", "amount"
    )
