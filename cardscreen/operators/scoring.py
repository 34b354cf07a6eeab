"""Transaction scoring against the fraud rules.

The speed rule compares a transaction with its card's last *genuine* one, so each verdict depends on those
before it, and comparing with the previous row would be wrong. The limit and score rules are plain column
expressions; only the speed rule is a recurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when

from cardscreen.functions.geo import KM_PER_DEGREE
from cardscreen.functions.times import parse_time
from cardscreen.operators.fold import KeyedSequences
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.rules import (
    Rules,
    classify,
    first_failure_reason,
    flag_low_score,
    flag_over_limit,
)
from cardscreen.operators.travel import geocode
from cardscreen.operators.walks import (
    START_POSITION_COLUMNS,
    AdaptiveLimitRecurrence,
    SpeedLimit,
    SpeedRecurrence,
)

CONTROL_WINDOW = 10
CONTROL_DEVIATIONS = 3

_LIMIT_COLUMNS = ("credit_score", "ucl", "recent_amounts")
_CLASSIFICATION_COLUMNS = ("card_id", "amount", "txn_ts")


def attach_profile(txns: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each card's ``credit_score`` and ``ucl``, and ``has_profile``. Unmatched cards are kept, with nulls."""
    lookup_df = profiles.select(
        "card_id", "credit_score", "ucl", lit(True).alias("has_profile")
    )
    return lookup_join(txns, lookup_df, "card_id").fillna({"has_profile": False})


def score_batch(
    txns: DataFrame,
    profiles: DataFrame | None,
    directory: DataFrame,
    rules: Rules = Rules(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Score a batch of transactions in ``seq`` order per card. See ``prepare_card_sequences`` for the inputs.

    Every row is returned with ``outcome``, ``reason``, ``geo_skipped`` and the ``keep`` columns, which default
    to the input columns plus ``txn_ts``, ``credit_score`` and ``ucl``. Spark cannot prune columns across the
    recurrence, so keeping fewer columns reduces the cost.
    """
    output_columns = (
        [*txns.columns, "txn_ts", "credit_score", "ucl"] if keep is None else keep
    )
    return score_card_sequences(
        prepare_card_sequences(txns, profiles, directory), rules, output_columns
    )


def prepare_card_sequences(
    txns: DataFrame,
    profiles: DataFrame | None,
    directory: DataFrame,
    order_columns: Sequence[str] = ("seq",),
    census: DataFrame | None = None,
) -> KeyedSequences:
    """Build per-card transaction sequences, enriched with timestamps, coordinates and the card's profile.

    ``txns`` has ``seq``, ``card_id``, ``amount``, ``postcode``, and ``transaction_dt`` or ``txn_ts``.
    ``profiles`` provides ``credit_score`` and ``ucl``. If it has ``postcode`` and ``transaction_dt``, they set each
    card's initial position; otherwise that position is null. If ``profiles`` is None, ``txns`` must include the
    score and limit, and may include the other columns of ``build_initial_states``.
    """
    timestamped_df = (
        txns
        if "txn_ts" in txns.columns
        else txns.withColumn("txn_ts", parse_time("transaction_dt"))
    )
    initial_states_df = (
        None if profiles is None else build_initial_states(profiles, directory)
    )
    available_columns = (
        txns.columns if initial_states_df is None else initial_states_df.columns
    )
    null_defaults = {
        column: lit(None).cast("double")
        for column in START_POSITION_COLUMNS
        if column not in available_columns
    }
    geocoded_df = geocode(timestamped_df, directory).withColumns(
        {"seconds": unix_seconds("txn_ts"), **null_defaults}
    )
    sequences = KeyedSequences.of(
        geocoded_df,
        "card_id",
        order_columns,
        timestamped_df if census is None else census,
    )
    return sequences if initial_states_df is None else sequences.join(initial_states_df)


def score_card_sequences(
    sequences: KeyedSequences, rules: Rules, keep: Sequence[str]
) -> DataFrame:
    """Apply all three rules to the result of ``prepare_card_sequences``."""

    def apply_stateless_rules(df: DataFrame) -> DataFrame:
        flagged_df = flag_low_score(
            flag_over_limit(df, rules.limit_factor), rules.min_score
        )
        return flagged_df.withColumn(
            "eligible",
            first_failure_reason(col("over_limit"), col("low_score")).isNull(),
        )

    recurrence = SpeedRecurrence(speed_limit(rules), skipped="geo_skipped")
    scored_df = sequences.map(apply_stateless_rules).fold(
        [recurrence],
        _unique(*keep, *_CLASSIFICATION_COLUMNS, "over_limit", "low_score"),
    )
    return classify(scored_df).select(
        *_unique(*keep), "outcome", "reason", "geo_skipped"
    )


def score_adaptively(
    txns: DataFrame, profiles: DataFrame, directory: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Score like ``score_batch``, with a rolling limit based on each card's latest genuine amounts.

    ``profiles`` also has ``recent_amounts``, the card's genuine amounts before these transactions, oldest
    first. Once there are ``CONTROL_WINDOW`` of them, the limit is their mean plus ``CONTROL_DEVIATIONS``
    standard deviations, rounded to the cent. The output ``ucl`` is the limit in effect before each row.
    """
    recurrence_inputs = {
        "start_ucl": coalesce("ucl", lit(0.0)) * rules.limit_factor,
        "eligible": first_failure_reason(lit(False), col("low_score")).isNull(),
    }
    sequences = prepare_card_sequences(txns, profiles, directory)
    flagged_sequences = sequences.map(
        lambda df: flag_low_score(df, rules.min_score).withColumns(recurrence_inputs)
    )
    recurrence = AdaptiveLimitRecurrence(
        speed_limit(rules), CONTROL_WINDOW, CONTROL_DEVIATIONS
    )
    scored_df = flagged_sequences.fold(
        [recurrence],
        _unique(*txns.columns, *_CLASSIFICATION_COLUMNS, "credit_score", "low_score"),
    )
    with_ucl_df = scored_df.withColumn(
        "ucl", when(col("card_id").isNotNull(), col("ucl_used"))
    ).drop("ucl_used")
    return classify(flag_over_limit(with_ucl_df))


def speed_limit(rules: Rules) -> SpeedLimit:
    """Build the ``SpeedLimit`` used by the recurrences from the speed rule's threshold."""
    return SpeedLimit(rules.max_kmh, KM_PER_DEGREE)


def build_initial_states(profiles: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each card's limits, plus its initial time and coordinates if the profiles provide them."""
    limit_columns = [column for column in _LIMIT_COLUMNS if column in profiles.columns]
    if "transaction_dt" not in profiles.columns:
        return profiles.select("card_id", *limit_columns)
    start_seconds = unix_seconds(parse_time("transaction_dt")).alias("start_seconds")
    return geocode(profiles, directory, prefix="start_").select(
        "card_id", *limit_columns, start_seconds, "start_lat", "start_lon"
    )


def _unique(*columns: str) -> list[str]:
    return list(dict.fromkeys(columns))
