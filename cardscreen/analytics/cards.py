"""Card-level and member-level activity reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from cardscreen.functions.times import DAY, HOUR, seconds_between
from cardscreen.functions.values import (
    round_to_cents,
    finite_or_null,
    is_fraud,
    is_genuine,
    all_not_null,
)
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.timeline import (
    Timeline,
    last_non_null,
    next_row,
    previous_row,
    remaining_sum,
    running_max,
    running_sum,
)
from cardscreen.store.scratch import materialize

_TIME_ORDER = ("txn_ts", "seq")


def compute_card_velocity(clean_txns: DataFrame) -> DataFrame:
    """Compute the card's hourly and daily count, daily spend and daily distinct terminals before each transaction.

    A sliding window is quadratic in a card's transaction rate, so each transaction is exploded into four events
    instead: read the running totals, enter the windows one second later, and expire an hour and a day after that.

    Amounts are never subtracted, because one very large value would destroy the precision of the others. The
    24-hour spend adds two separate sums: amounts that entered since midnight and those that expire before the next.
    """
    txns = clean_txns.select(
        "seq", "card_id", "pos_id", "amount", unix_seconds("txn_ts").alias("at")
    )
    age = col("age")
    events = materialize(_mark_terminal_sessions(txns)).withColumn(
        "age", explode(lit([0, 1, HOUR + 1, DAY + 1]))
    )
    is_entry = age == 1
    is_exit_1h = age == HOUR + 1
    is_exit_24h = age == DAY + 1

    def count_delta(enters: Column, exits: Column) -> Column:
        return when(enters, 1).when(exits, -1).otherwise(0)

    event_time = col("at") + age
    timed_events = events.withColumns(
        {"at": event_time, "reads": age == 0, "day": floor(event_time / DAY)}
    )
    sizing_rows = txns.select(
        "*",
        explode(lit([False, True])).alias("reads"),
        floor(col("at") / DAY).alias("day"),
    )
    order_cols = ["at", "reads", "seq"]
    counts = Timeline.of(timed_events, ["card_id"], order_cols, sizing_rows).add(
        txns_1h=running_sum(count_delta(is_entry, is_exit_1h)),
        txns_24h=running_sum(count_delta(is_entry, is_exit_24h)),
        terminals_24h=running_sum(
            count_delta(is_entry & col("opens_stay"), is_exit_24h & col("closes_stay"))
        ),
        previous=running_max(when(is_entry, col("at") - 1)),
    )
    totals = Timeline.of(
        counts.rows().filter(~is_exit_1h), ["card_id", "day"], order_cols, sizing_rows
    ).add(
        of_today=running_sum(when(is_entry, col("amount"))),
        of_yesterday=remaining_sum(when(is_exit_24h, col("amount"))),
    )
    amount_24h = zeroifnull("of_today") + zeroifnull("of_yesterday")
    read_events = totals.rows().filter("reads")
    return read_events.select(
        "seq",
        "card_id",
        "txns_1h",
        "txns_24h",
        round_to_cents(amount_24h).alias("amount_24h"),
        "terminals_24h",
        (col("at") - col("previous")).alias("seconds_since_prev"),
    )


def double_charges(clean_txns: DataFrame, max_gap_seconds: int = 120) -> DataFrame:
    """Find charges that repeat a card, terminal and amount within ``max_gap_seconds``, with their original charge."""
    key_cols = ["card_id", "pos_id", "amount"]
    charges = clean_txns.filter(col("pos_id").isNotNull() & (col("amount") > 0)).select(
        *key_cols, *_TIME_ORDER
    )
    gap = seconds_between("before.txn_ts", "txn_ts")
    is_duplicate = coalesce(gap <= max_gap_seconds, lit(False))
    timeline = Timeline.of(charges, key_cols, _TIME_ORDER).add(
        before=previous_row(*_TIME_ORDER)
    )
    with_original = timeline.add(
        original_seq=last_non_null(when(~is_duplicate, col("seq")))
    ).rows()
    return with_original.filter(is_duplicate).select(
        "seq",
        *key_cols,
        col("before.seq").alias("prev_seq"),
        gap.alias("gap_seconds"),
        "original_seq",
    )


def find_fraud_episodes(clean_txns: DataFrame) -> DataFrame:
    """Group each card's consecutive fraudulent transactions into episodes. Unlabelled rows do not end an episode."""
    return (
        _assign_fraud_episodes(clean_txns)
        .groupBy("card_id", "episode_no")
        .agg(
            F.min("txn_ts").alias("start_ts"),
            F.max("txn_ts").alias("end_ts"),
            count("*").alias("txns"),
            round_to_cents(F.sum("amount")).alias("loss"),
            count_distinct("pos_id").alias("terminals"),
            F.max(when(is_genuine("before.label"), col("before.txn_ts"))).alias(
                "last_genuine_ts"
            ),
        )
    )


def compute_detection_delays(clean_txns: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute each fraud episode's first triggered rule, detection delay, and approved count and amount.

    A card can be blocked at its first alert, so this measures the rules better than per-transaction recall.
    ``first_rule`` and ``delay_seconds`` are null for undetected episodes.
    """
    alerts = verdicts.filter(is_fraud("outcome")).select("seq", "reason")
    frauds = _assign_fraud_episodes(clean_txns).join(alerts, "seq", "left")
    is_flagged = all_not_null("reason")
    return frauds.groupBy("card_id", "episode_no").agg(
        count("*").alias("txns"),
        min_by("reason", when(is_flagged, struct(*_TIME_ORDER))).alias("first_rule"),
        seconds_between(F.min("txn_ts"), F.min(when(is_flagged, col("txn_ts")))).alias(
            "delay_seconds"
        ),
        count_if(~is_flagged).alias("approved_txns"),
        round_to_cents(F.sum(when(~is_flagged, col("amount")))).alias(
            "approved_amount"
        ),
    )


def find_member_mismatches(clean_txns: DataFrame, members: DataFrame) -> DataFrame:
    """Find cards used with a member id that does not match their registered owner."""
    usage = clean_txns.groupBy(
        "card_id", col("member_id").alias("claimed_member_id")
    ).agg(
        count("*").alias("txns"),
        count_if(is_fraud()).alias("frauds"),
        F.min("txn_ts").alias("first_ts"),
        F.max("txn_ts").alias("last_ts"),
    )
    owners = members.select("card_id", col("member_id").alias("owner_id"))
    mismatches = lookup_join(usage, owners, "card_id", how="inner").filter(
        "claimed_member_id != owner_id"
    )
    registered_ids = members.select(
        col("member_id").alias("claimed_member_id"), lit(True).alias("known")
    ).distinct()
    is_registered = col("known").isNotNull().alias("claimed_is_registered")
    return lookup_join(mismatches, registered_ids, "claimed_member_id").select(
        "card_id",
        "claimed_member_id",
        "owner_id",
        is_registered,
        "txns",
        "frauds",
        "first_ts",
        "last_ts",
    )


def compute_member_exposure(
    verdicts: DataFrame, members: DataFrame, scores: DataFrame
) -> DataFrame:
    """Aggregate approved and flagged spend for each registered member across all of their cards."""
    is_approved = is_genuine("outcome")
    is_flagged = is_fraud("outcome")
    by_card = verdicts.groupBy("card_id").agg(
        count_if(is_approved).alias("genuine_txns"),
        count_if(is_flagged).alias("fraud_txns"),
        F.sum(when(is_approved, finite_or_null("amount"))).alias("genuine_amount"),
        F.sum(when(is_flagged, finite_or_null("amount"))).alias("fraud_amount"),
    )
    agg_exprs = {
        "genuine_txns": zeroifnull(F.sum("genuine_txns")),
        "fraud_txns": zeroifnull(F.sum("fraud_txns")),
        "genuine_amount": round_to_cents(F.sum("genuine_amount")),
        "fraud_amount": round_to_cents(F.sum("fraud_amount")),
        "flagged_cards": count_if(col("fraud_txns") > 0),
    }
    cards = (
        members.select("card_id", "member_id")
        .filter(all_not_null("member_id"))
        .join(by_card, "card_id", "left")
    )
    by_member = cards.groupBy("member_id").agg(
        count("*").alias("cards"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    return by_member.join(scores, "member_id", "left").select(
        "member_id", "cards", "credit_score", *agg_exprs
    )


def _mark_terminal_sessions(txns: DataFrame) -> DataFrame:
    """Flag the first and last transaction of each card-terminal session. A gap of more than a day ends a session.

    The terminal counts for the card from when the first enters the 24-hour window until the last one expires.
    """
    timeline = Timeline.of(txns, ["card_id", "pos_id"], ["at", "seq"])
    visits = timeline.add(before=previous_row("at"), after=next_row("at"))

    def is_session_boundary(adjacent_col: str) -> Column:
        return col("pos_id").isNotNull() & coalesce(
            F.abs(col(adjacent_col).at - col("at")) > DAY, lit(True)
        )

    flags = [
        is_session_boundary("before").alias("opens_stay"),
        is_session_boundary("after").alias("closes_stay"),
    ]
    return visits.rows().select("seq", "card_id", "amount", "at", *flags)


def _assign_fraud_episodes(clean_txns: DataFrame) -> DataFrame:
    """Return the rows labelled as fraud, adding ``episode_no`` and the previous labelled row as ``before``."""
    timeline = Timeline.of(
        clean_txns.filter(all_not_null("label")), ["card_id"], _TIME_ORDER
    )
    is_start = is_fraud() & ~is_fraud("before.label")
    numbered = timeline.add(before=previous_row("label", "txn_ts")).add(
        episode_no=running_sum(is_start.cast("int"))
    )
    return (
        numbered.rows()
        .filter(is_fraud())
        .withColumn("episode_no", col("episode_no").cast("int"))
    )
