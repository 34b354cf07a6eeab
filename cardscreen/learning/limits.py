"""Estimate a spending limit for every card, including cards with little or no history.

Log amounts follow a hierarchical model: tier, member, card. The mean of a card with few purchases is shrunk
toward its member's other cards and its tier, and its margin is widened to reflect the uncertainty.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    percentile,
    sqrt,
    trim,
    try_divide,
    var_samp,
    zeroifnull,
)

from cardscreen.functions.values import is_genuine
from cardscreen.operators.joins import lookup_join
from cardscreen.store.scratch import materialize, materialize_with_metrics

# Fraction of the between-card variance within a tier that is attributed to members.
_MEMBER_SHARE = 0.8
# Prior strengths: the purchases (card variance) or cards (tier mean) needed to match the global estimate's weight.
_VARIANCE_PRIOR_TXNS = 30
_TIER_PRIOR_CARDS = 3
_MIN_VARIANCE = 0.01
_MAX_LOG_AMOUNT = 700


def filter_genuine_spending(clean_df: DataFrame) -> DataFrame:
    """Return the transactions labelled genuine that have a positive amount."""
    return clean_df.filter(is_genuine() & (col("amount") > 0))


def learn_limits(
    spending_df: DataFrame, members_df: DataFrame, quantile: float = 0.95
) -> DataFrame:
    """Estimate ``learned_ucl``, the given quantile of purchase amounts, for every registered card."""
    cards_df = materialize(
        _estimate_posterior_means(_compute_card_stats(spending_df, members_df))
    )
    # Use an empirical quantile rather than assuming normality. The 1/n corrects for each row's effect on its own mean.
    residual = (log("amount") - col("mean")) / sqrt(
        col("variance") * (1 - 1 / col("train_txns"))
    )
    eligible_txns_df = lookup_join(
        spending_df, cards_df.filter(col("train_txns") > 1), "card_id", how="inner"
    )
    histogram_df = eligible_txns_df.groupBy(
        F.round(residual, 3).alias("residual")
    ).count()
    residual_quantile = histogram_df.agg(
        percentile("residual", quantile, col("count"))
    ).first()[0]
    residual_quantile = (
        NormalDist().inv_cdf(quantile)
        if residual_quantile is None
        else residual_quantile
    )

    log_limit = col("level") + residual_quantile * sqrt(col("variance") + col("doubt"))
    limit = exp(greatest(least(log_limit, lit(_MAX_LOG_AMOUNT)), lit(-_MAX_LOG_AMOUNT)))
    return cards_df.select("card_id", "train_txns", limit.alias("learned_ucl"))


def evaluate_limits(
    test_df: DataFrame, limits_df: DataFrame, quantile: float = 0.95
) -> DataFrame:
    """Return one row of holdout metrics: transaction count, share above the card's limit and mean quantile loss."""
    excess = col("amount") - col("learned_ucl")
    return lookup_join(test_df, limits_df, "card_id", how="inner").agg(
        count("*").alias("test_txns"),
        avg((excess > 0).cast("int")).alias("share_above_limit"),
        avg(greatest(quantile * excess, (quantile - 1) * excess)).alias("mean_loss"),
    )


def _compute_card_stats(spending_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Compute the log-amount ``mean``, smoothed ``variance`` and ``tier_mean`` for each registered card.

    ``mean`` is null for cards with no purchases.
    """
    sample_stats_df = spending_df.groupBy("card_id").agg(
        count("*").alias("train_txns"),
        avg(log("amount")).alias("mean"),
        var_samp(log("amount")).alias("variance"),
    )
    card_members_df = members_df.select(
        "card_id", "member_id", lower(trim("card_tier")).alias("tier")
    )
    cards_df, global_stats = materialize_with_metrics(
        card_members_df.join(sample_stats_df, "card_id", "left").fillna(
            {"train_txns": 0}
        ),
        mean=zeroifnull(avg("mean")),
        variance=greatest(avg("variance"), lit(_MIN_VARIANCE)),
    )
    tier_mean = (F.sum("mean") + _TIER_PRIOR_CARDS * global_stats["mean"]) / (
        count("mean") + _TIER_PRIOR_CARDS
    )
    tiers_df = cards_df.groupBy("tier").agg(tier_mean.alias("tier_mean"))
    degrees_of_freedom = greatest(col("train_txns") - 1, lit(0))
    sum_of_squares = (
        zeroifnull("variance") * degrees_of_freedom
        + _VARIANCE_PRIOR_TXNS * global_stats["variance"]
    )
    smoothed_df = cards_df.withColumn(
        "variance", sum_of_squares / (degrees_of_freedom + _VARIANCE_PRIOR_TXNS)
    )
    return lookup_join(smoothed_df, tiers_df, "tier").fillna(
        {"tier_mean": global_stats["mean"]}
    )


def _estimate_posterior_means(cards_df: DataFrame) -> DataFrame:
    """Add the posterior mean (``level``) and posterior variance (``doubt``) of each card's mean log amount."""
    txn_count = col("train_txns")
    offset = col("mean") - col("tier_mean")
    sampling_var = try_divide("variance", txn_count)
    between_card_var = cards_df.agg(
        greatest(avg(offset**2 - sampling_var), lit(_MIN_VARIANCE))
    ).first()[0]
    member_var = _MEMBER_SHARE * between_card_var
    card_var = (1 - _MEMBER_SHARE) * between_card_var

    weight = 1 / (card_var + sampling_var)
    precision = 1 / member_var + F.sum(weight)
    member_effects_df = cards_df.groupBy("member_id").agg(
        (F.sum(weight * offset) / precision).alias("member_offset"),
        (1 / precision).alias("member_doubt"),
    )
    shrinkage = col("variance") / (col("variance") + txn_count * card_var)
    posterior_mean = (
        col("tier_mean")
        + shrinkage * zeroifnull("member_offset")
        + (1 - shrinkage) * zeroifnull(offset)
    )
    posterior_var = shrinkage * card_var + shrinkage**2 * coalesce(
        "member_doubt", lit(member_var)
    )
    return lookup_join(cards_df, member_effects_df, "member_id").withColumns(
        {"level": posterior_mean, "doubt": posterior_var}
    )
