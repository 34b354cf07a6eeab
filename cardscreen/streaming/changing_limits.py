"""Stream screening with limits that can change per message, not just between micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_list,
    concat,
    desc,
    greatest,
    nvl2,
    reverse,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from cardscreen.functions.times import DAY, HOUR, period_number
from cardscreen.functions.values import is_genuine
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.picks import top_rows_per_key
from cardscreen.operators.rules import Rules
from cardscreen.operators.scoring import (
    CONTROL_WINDOW,
    score_card_sequences,
    prepare_card_sequences,
    score_adaptively,
    build_initial_states,
)
from cardscreen.operators.timeline import as_of_join
from cardscreen.plans.profiles import LIMIT_COLUMNS, column_write
from cardscreen.plans.screening import Screener
from cardscreen.schemas import CARD_LOOKUP
from cardscreen.sources.messages import decode_transactions
from cardscreen.sources.replay import replay
from cardscreen.store.folder import Folder
from cardscreen.store.keyed import KeyedTable
from cardscreen.streaming.runner import StreamRun

_NEW_VALUES = {
    f"new_{column}": f"STRUCT<seq: BIGINT, value: {CARD_LOOKUP[column]}>"
    for column in LIMIT_COLUMNS
}
_FIRST_DAY = -(2**31)


def combine_feeds(raw: DataFrame, writes: DataFrame) -> DataFrame:
    """Union raw messages and profile writes into one feed, with each write nested in a ``write`` struct."""
    write_struct = struct(
        "seq", "written_at", "card_id", "written", *LIMIT_COLUMNS
    ).alias("write")
    return raw.unionByName(writes.select(write_struct), allowMissingColumns=True)


def replay_with_writes(raw: DataFrame, writes: DataFrame) -> DataFrame:
    """Replay stored messages and writes as one feed, ordering each write before all messages of its hour or later."""
    hour = period_number(coalesce("arrived_at", "write.written_at"), HOUR)
    feed = combine_feeds(raw, writes).withColumn("hour", hour)
    hourly_min_seq = feed.groupBy("hour").agg(F.min("seq").alias("seq"))
    # The unpartitioned window has only one row per hour. Broadcasting avoids shuffling and sorting the whole feed.
    deadlines = hourly_min_seq.select(
        "hour", F.min("seq").over(Window.orderBy(desc("hour"))).alias("deadline")
    )
    scheduled = lookup_join(feed, broadcast(deadlines), "hour").withColumn(
        "due", coalesce("seq", "deadline")
    )
    return replay(scheduled.drop("hour", "deadline"), "due", "seq", "write.seq").drop(
        "due"
    )


class ProfileWrites:
    """Stores external score and limit updates so that a micro-batch reads recent days instead of the full history.

    The write log is partitioned by day. Writes before a *horizon*, which trails the messages by one day, are also
    compacted into one row per card. Older partitions are read only if a batch has a message from before the horizon.
    """

    def __init__(self, output: Folder):
        compacted_schema = {"card_id": "BIGINT", **_NEW_VALUES}
        log_schema = {**compacted_schema, "seq": "BIGINT", "written_at": "TIMESTAMP"}
        self._log = output.daily("profile_writes", log_schema, "written_at", "seq")
        self._folded = output.keyed("folded_writes", "card_id")
        self._folded.create(compacted_schema)
        self._stored_horizon = output.table("folded_until")
        self._horizon = (
            self._stored_horizon.read().first()[0]
            if self._stored_horizon.exists()
            else _FIRST_DAY
        )

    def add(self, writes: DataFrame, arrival_days: range, name: str) -> None:
        """Store a batch's writes and advance the compaction horizon to the day before its earliest arrival."""
        value_columns = [
            column_write(column).alias(f"new_{column}") for column in LIMIT_COLUMNS
        ]
        updates = writes.select(
            "card_id", *value_columns, "seq", "written_at"
        ).dropDuplicates(["seq"])
        days = self._log.days_of(writes)
        self._log.upsert_rows(updates, days, name)

        horizon = max(self._horizon, arrival_days.start - 1)
        if min([self._horizon, *days]) < horizon:
            to_compact = updates.filter(self._log.day < horizon).union(
                self._log.read(range(self._horizon, horizon))
            )
            combined = to_compact.unionByName(
                self._folded.read(only=to_compact.select("card_id")),
                allowMissingColumns=True,
            )
            self._folded.upsert_rows(_latest_values(combined, "card_id"), name=name)
        if horizon > self._horizon:
            self._stored_horizon.replace(
                writes.sparkSession.range(horizon, horizon + 1, 1, 1)
            )
            self._horizon = horizon

    def visible(self, cards: DataFrame, arrival_days: range) -> DataFrame:
        """Return the writes visible for the given cards and arrival days. Compacted rows have a null ``written_at``."""
        if arrival_days.start < self._horizon:
            return self._log.read(range(_FIRST_DAY, arrival_days.stop), cards)
        recent = self._log.read(range(self._horizon, arrival_days.stop), cards)
        return recent.unionByName(
            self._folded.read(only=cards), allowMissingColumns=True
        )


def screen_with_live_profiles(
    feed: DataFrame, screener: Screener, output: Folder, run: StreamRun
) -> StreamingQuery:
    """Start screening a ``combine_feeds`` stream, scoring each message against the profile as of its arrival time.

    Writes are persisted in ``output`` and must be delivered no later than the messages they apply to.
    """
    writes = ProfileWrites(output)

    def process_batch(batch: DataFrame, name: str) -> None:
        txns = batch.filter("write IS NULL").drop("write")
        arrival_day = period_number("arrived_at", DAY)
        min_day, max_day = txns.agg(F.min(arrival_day), F.max(arrival_day)).first()
        days = (
            range(_FIRST_DAY, _FIRST_DAY)
            if min_day is None
            else range(min_day, max_day + 1)
        )
        writes.add(batch.filter("write IS NOT NULL").select("write.*"), days, name)
        screener.judge(
            txns,
            name,
            partial(
                _score_with_profile_writes, writes.visible(txns.select("card_id"), days)
            ),
        )

    return run.for_each_batch(decode_transactions(feed).drop("payload"), process_batch)


def screen_with_adaptive_limits(
    raw: DataFrame, screener: Screener, windows: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start screening with limits derived from each card's latest genuine amounts, stored per card in ``windows``."""
    windows.create({"card_id": "BIGINT", "recent_amounts": "ARRAY<DOUBLE>"})

    def score_batch(
        txns: DataFrame, profiles: DataFrame, directory: DataFrame, rules: Rules
    ) -> DataFrame:
        enriched_profiles = profiles.join(
            windows.read(only=txns.select("card_id")), "card_id", "full"
        )
        return score_adaptively(txns, enriched_profiles, directory, rules)

    def update_windows(verdicts: DataFrame, name: str) -> None:
        genuine_txns = verdicts.filter(is_genuine("outcome")).select(
            "card_id", "seq", "amount"
        )
        windows.upsert_rows(
            _slide_windows(
                windows.read(only=genuine_txns.select("card_id")), genuine_txns
            ),
            name=name,
        )

    process_batch = partial(
        screener.judge, scorer=score_batch, writers=[update_windows]
    )
    return run.for_each_batch(decode_transactions(raw).drop("payload"), process_batch)


def _score_with_profile_writes(
    writes: DataFrame,
    txns: DataFrame,
    profiles: DataFrame,
    directory: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Score each transaction against the profile values in effect at its arrival time.

    Writes before the batch's first arrival apply to the whole batch, so they are collapsed to one row per card.
    The stored profile goes through the same as-of join as the writes, as a change that has always been in effect.
    Joining it afterwards would make each speed-rule task buffer its messages in two sorts at once.
    """
    first_arrival = txns.agg(F.min("arrived_at")).scalar()
    changes = writes.withColumn("arrived_at", greatest("written_at", first_arrival))
    initial_states = build_initial_states(profiles, directory)
    baseline = initial_states.select(
        "card_id", struct(*initial_states.drop("card_id").columns).alias("stored")
    )
    versions = _latest_values(changes, "card_id", "arrived_at").unionByName(
        baseline, allowMissingColumns=True
    )
    enriched = as_of_join(txns, versions, "card_id", "arrived_at", census=txns).select(
        *txns.columns, *_NEW_VALUES, "stored.*"
    )
    effective_limits = {
        column: nvl2(f"new_{column}", f"new_{column}.value", column)
        for column in LIMIT_COLUMNS
    }
    sequences = prepare_card_sequences(
        enriched.withColumns(effective_limits), None, directory, census=txns
    )
    return score_card_sequences(sequences, rules, [*txns.columns, *LIMIT_COLUMNS])


def _latest_values(writes: DataFrame, *key: str) -> DataFrame:
    return writes.groupBy(*key).agg(
        *(F.max(column).alias(column) for column in _NEW_VALUES)
    )


def _slide_windows(windows: DataFrame, genuine_txns: DataFrame) -> DataFrame:
    latest = top_rows_per_key(
        genuine_txns, ["card_id"], [desc("seq")], CONTROL_WINDOW, "recency"
    )
    new_amounts = latest.groupBy("card_id").agg(
        sort_array(collect_list(struct("seq", "amount"))).amount.alias("added")
    )
    all_amounts = concat(coalesce("recent_amounts", array()), "added")
    recent_amounts = reverse(F.slice(reverse(all_amounts), 1, CONTROL_WINDOW))
    return new_amounts.join(windows, "card_id", "left").select(
        "card_id", recent_amounts.alias("recent_amounts")
    )
