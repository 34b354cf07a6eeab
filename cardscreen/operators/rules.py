"""The three fraud rules and their order of precedence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, when

from cardscreen.functions.values import FRAUD, GENUINE, REJECTED

FRAUD_REASONS = ("over_limit", "low_score", "too_fast")


@dataclass(frozen=True)
class Rules:
    """Screening thresholds. ``limit_factor`` multiplies every card's upper control limit."""

    min_score: int = 200
    max_kmh: float = 500
    limit_factor: float = 1


def over_limit(limit_factor: float = Rules.limit_factor) -> Column:
    """Check whether ``amount`` exceeds ``ucl``; null for a null or NaN amount.

    A missing limit is treated as 0, so an unknown card cannot spend. A NaN limit is never exceeded.
    """
    return when(
        ~isnan("amount"), col("amount") > coalesce("ucl", lit(0.0)) * limit_factor
    )


def low_score(min_score: int = Rules.min_score) -> Column:
    """Check whether ``credit_score`` is below the minimum. A missing score is treated as 0."""
    return coalesce("credit_score", lit(0)) < min_score


def first_failure_reason(
    is_over_limit: Column, is_low_score: Column, is_too_fast: Column | None = None
) -> Column:
    """Return the reason for the first failed check, or null if all checks pass.

    Without ``is_too_fast``, null means that only the speed rule remains to be checked. The timestamp is validated
    only when the speed rule needs it, so an over-limit purchase with an invalid date is still reported as fraud.
    """
    pre_speed_reason = (
        when(col("card_id").isNull(), "no_card")
        .when(col("amount").isNull() | isnan("amount"), "bad_amount")
        .when(is_over_limit, "over_limit")
        .when(is_low_score, "low_score")
        .when(col("txn_ts").isNull(), "bad_timestamp")
    )
    return (
        pre_speed_reason
        if is_too_fast is None
        else pre_speed_reason.when(is_too_fast, "too_fast")
    )


def reason_before_speed(rules: Rules) -> Column:
    """Return the failure reason from the checks that precede the speed rule, or null. Requires profile columns."""
    return first_failure_reason(
        over_limit(rules.limit_factor), low_score(rules.min_score)
    )


def verdict() -> Column:
    """Return a screened row's reason, or ``genuine`` if it has none."""
    return coalesce("reason", lit(GENUINE))


def flag_over_limit(
    txns: DataFrame, limit_factor: float = Rules.limit_factor
) -> DataFrame:
    """Add the ``over_limit`` column to transactions enriched with their card profile."""
    return txns.withColumn("over_limit", over_limit(limit_factor))


def flag_low_score(txns: DataFrame, min_score: int = Rules.min_score) -> DataFrame:
    """Add the ``low_score`` column to transactions enriched with their card profile."""
    return txns.withColumn("low_score", low_score(min_score))


def flag_too_fast(trips_df: DataFrame, max_kmh: float = Rules.max_kmh) -> DataFrame:
    """Add the ``too_fast`` column to trips that have ``speed_kmh``; false where the speed is null."""
    return trips_df.withColumn(
        "too_fast", coalesce(col("speed_kmh") > max_kmh, lit(False))
    )


def classify(flagged_df: DataFrame) -> DataFrame:
    """Replace the three flag columns with ``outcome`` (genuine, fraud or rejected) and ``reason``."""
    reason = first_failure_reason(*map(col, FRAUD_REASONS))
    outcome = (
        when(reason.isNull(), GENUINE)
        .when(reason.isin(*FRAUD_REASONS), FRAUD)
        .otherwise(REJECTED)
    )
    return flagged_df.withColumns({"outcome": outcome, "reason": reason}).drop(
        *FRAUD_REASONS
    )
