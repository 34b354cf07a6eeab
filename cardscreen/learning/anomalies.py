"""Unsupervised anomaly scoring of transactions against each card's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    max_by,
    struct,
    try_divide,
    try_element_at,
    when,
)

from cardscreen.functions.geo import distance_km
from cardscreen.functions.times import MINUTE, seconds_between, utc_date, utc_hour
from cardscreen.functions.values import all_not_null
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.timeline import Timeline, previous_row
from cardscreen.operators.travel import geocode
from cardscreen.store.scratch import materialize

_FEATURES = ("time_band", "pace_band", "place_band", "amount_band")
# Each feature's bins use a separate range of codes, so that one small map holds all of a card's counts.
_CODES_PER_FEATURE = 100
# Prior strength: at this many transactions, a card's own history has the same weight as the global prior.
_PRIOR_TXNS = 60
_SHORT_GAP_SECONDS = 20 * MINUTE
_AWAY_KM = 200
# Bin width on the log scale: each of the five amount bins spans a factor of about 4.5.
_AMOUNT_BAND_STEP = 1.5


def compute_anomaly_scores(clean_df: DataFrame, postcodes_df: DataFrame) -> DataFrame:
    """Score each transaction by its negative log-likelihood in nats. Higher scores are more anomalous for the card.

    Transactions are binned by time of day, time since the card's last use, distance from its home location
    and amount relative to its baseline. The score sums each bin's negative log probability for the card,
    smoothed toward the global prior to handle cards with little history.
    """
    binned_df = materialize(_bin_features(clean_df, postcodes_df))
    bins_df = binned_df.select("card_id", explode(array(*_FEATURES)).alias("band"))
    counts_df = bins_df.filter(all_not_null("band")).groupBy("card_id", "band").count()
    histograms_df = materialize(
        counts_df.groupBy("card_id").agg(
            F.sum(when(col("band") < _CODES_PER_FEATURE, col("count"))).alias("txns"),
            map_from_entries(collect_list(struct("band", "count"))).alias("bands"),
        )
    )
    prior = _compute_prior_shares(histograms_df)

    def score_feature(feature: str) -> Column:
        smoothed_count = (
            try_element_at("bands", feature)
            - 1
            + _PRIOR_TXNS * try_element_at(prior, feature)
        )
        return coalesce(
            -log(smoothed_count / (col("txns") - 1 + _PRIOR_TXNS)), lit(0.0)
        )

    score = F.round(sum(map(score_feature, _FEATURES)), 6)
    return lookup_join(binned_df, histograms_df, "card_id").select(
        "seq", "card_id", score.alias("anomaly_score")
    )


def _bin_features(clean_df: DataFrame, postcodes_df: DataFrame) -> DataFrame:
    """Return each transaction's bin code per feature; null where the location, log amount or time gap is unknown."""
    txns_df = geocode(clean_df, postcodes_df).withColumn(
        "size", when(col("amount") > 0, log("amount"))
    )
    lagged_df = (
        Timeline.of(txns_df, ["card_id"], ["txn_ts", "seq"], census=clean_df)
        .add(before=previous_row("txn_ts"))
        .rows()
    )
    bin_offset = F.round((col("size") - col("usual_size")) / _AMOUNT_BAND_STEP)
    bins = {
        "time_band": floor(utc_hour("txn_ts") / 2),
        "pace_band": seconds_between("before.txn_ts", "txn_ts") < _SHORT_GAP_SECONDS,
        "place_band": distance_km(
            col("home.lat"), col("home.lon"), col("lat"), col("lon")
        )
        > _AWAY_KM,
        "amount_band": when(
            all_not_null("size"), least(greatest(bin_offset + 2, lit(0)), lit(4))
        ),
    }
    bin_codes = [
        (bins[feature].cast("int") + i * _CODES_PER_FEATURE).alias(feature)
        for i, feature in enumerate(_FEATURES)
    ]
    return lookup_join(lagged_df, _compute_card_baselines(txns_df), "card_id").select(
        "seq", "card_id", *bin_codes
    )


def _compute_card_baselines(txns_df: DataFrame) -> DataFrame:
    """Compute each card's home location and mean log amount.

    Home is in the one-degree grid cell with the most active days, which makes it robust to transaction bursts.
    """
    grid_cells_df = txns_df.groupBy(
        "card_id", floor("lat").alias("north"), floor("lon").alias("east")
    ).agg(
        count_distinct(utc_date("txn_ts")).alias("days"),
        struct(avg("lat").alias("lat"), avg("lon").alias("lon")).alias("centre"),
        F.sum("size").alias("total_size"),
        count("size").alias("sized"),
    )
    return grid_cells_df.groupBy("card_id").agg(
        max_by(
            "centre", when(all_not_null("north"), struct("days", "north", "east"))
        ).alias("home"),
        try_divide(F.sum("total_size"), F.sum("sized")).alias("usual_size"),
    )


def _compute_prior_shares(histograms_df: DataFrame) -> Column:
    """Return a map of bin code to prior probability, capping each card's weight at ``_PRIOR_TXNS`` transactions."""
    weighted_count = col("count") * least(lit(1), _PRIOR_TXNS / col("txns"))
    bins_df = histograms_df.select("txns", explode("bands").alias("band", "count"))
    bin_totals = dict(bins_df.groupBy("band").agg(F.sum(weighted_count)).collect())
    total_weight = sum(
        total for code, total in bin_totals.items() if code < _CODES_PER_FEATURE
    )
    map_args = [
        lit(value)
        for code, total in bin_totals.items()
        for value in (code, total / total_weight)
    ]
    return create_map(*map_args).cast("map<int, double>")
