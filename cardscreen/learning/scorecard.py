"""An interpretable fraud scorecard: logistic regression on four binary signals, each with a learned odds ratio."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, exp, lit

from cardscreen.functions.geo import distance_km
from cardscreen.functions.times import utc_hour
from cardscreen.functions.values import is_fraud, all_not_null
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.rules import low_score, over_limit
from cardscreen.operators.travel import geocode

SIGNALS = ("over_limit", "low_score", "far_from_home", "night")
_FAR_KM = 100
_NIGHT_END_HOUR = 6


def build_card_attributes(
    members: DataFrame, scores: DataFrame, geo_lookup: DataFrame
) -> DataFrame:
    """Return the owner, the owner's credit score and limit, and the home coordinates of each registered card."""
    cards = geocode(
        lookup_join(members, scores, "member_id"), geo_lookup, prefix="home_"
    )
    return cards.select(
        "card_id",
        col("member_id").alias("owner_id"),
        "credit_score",
        "ucl",
        "home_lat",
        "home_lon",
    )


def add_signals(geocoded_txns: DataFrame, card_attributes: DataFrame) -> DataFrame:
    """Add the four signals, ``km_from_home`` and the card attributes. Shared by training and scoring."""
    km_from_home = distance_km(col("home_lat"), col("home_lon"), col("lat"), col("lon"))
    enriched = lookup_join(geocoded_txns, card_attributes, "card_id").withColumn(
        "km_from_home", km_from_home
    )
    return enriched.withColumns(
        {
            "over_limit": over_limit(),
            "low_score": low_score(),
            "far_from_home": coalesce(col("km_from_home") > _FAR_KM, lit(False)),
            "night": utc_hour("txn_ts") < _NIGHT_END_HOUR,
        }
    )


def fit_scorecard(training_df: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Fit the scorecard and return each term's ``odds_factor`` and the number of labelled rows it ``fired`` on.

    The weights minimise the mean log loss plus an L2 term, ``penalty`` times the squared signal weights. Factors are
    null unless both classes are present. Four signals have only 16 combinations, so a single aggregation yields the
    sufficient statistics, regardless of the size of the training set.
    """
    counts = (
        training_df.filter(all_not_null("label"))
        .groupBy(*SIGNALS)
        .agg(count("*"), count_if(is_fraud()))
    )
    patterns = np.array(counts.collect(), float).reshape(-1, len(SIGNALS) + 2)
    design, (row_counts, fraud_counts) = (
        np.insert(patterns[:, :-2], 0, 1, axis=1),
        patterns[:, -2:].T,
    )
    can_fit = 0 < fraud_counts.sum() < row_counts.sum()
    factors = (
        np.exp(_minimise_loss(design, row_counts, fraud_counts, penalty))
        if can_fit
        else [None] * design.shape[1]
    )
    terms = {
        "term": ["intercept", *SIGNALS],
        "odds_factor": pa.array(factors, pa.float64()),
        "fired": (row_counts @ design).astype(np.int64),
    }
    return training_df.sparkSession.createDataFrame(pa.table(terms))


def fraud_probability(scorecard: DataFrame) -> Column:
    """Convert a fitted scorecard to a fraud probability expression over the columns from ``add_signals``."""
    factors = {row.term: row.odds_factor for row in scorecard.collect()}
    if None in factors.values():
        return lit(None).cast("double")
    weights = {term: math.log(factor) for term, factor in factors.items()}
    log_odds = weights["intercept"] + sum(
        weights[name] * col(name).cast("int") for name in SIGNALS
    )
    return 1 / (1 + exp(-log_odds))


def _minimise_loss(
    design: np.ndarray, row_counts: np.ndarray, fraud_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the weights by Newton's method, capping each step's L1 norm at 1 to avoid overshooting from a poor start."""
    ridge = 2 * penalty * row_counts.sum() * (np.arange(design.shape[1]) > 0)
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (row_counts * probs - fraud_counts) + ridge * weights
        hessian = design.T * (row_counts * probs * (1 - probs)) @ design + np.diag(
            ridge
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).sum())
        if np.abs(step).max() < 1e-10:
            return weights
    raise ArithmeticError("the scorecard's weights did not converge")
