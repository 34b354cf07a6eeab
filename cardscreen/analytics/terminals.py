"""Terminal-level reports on fraud and suspected points of compromise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    substring,
    when,
    zeroifnull,
)

from cardscreen.functions.times import DAY, seconds_between
from cardscreen.functions.values import is_fraud, is_genuine, all_not_null
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.picks import salted_top_rows_per_key

# 2^13 HyperLogLog buckets: at most 8 KB per terminal and month, with a standard error of about 1.1%.
_SKETCH_BITS = 13


def find_common_points_of_purchase(
    clean_txns: DataFrame,
    lookback_days: int = 30,
    min_victims: int = 3,
    min_share: float = 0.2,
) -> DataFrame:
    """Find terminals suspected of skimming: many of their cards had a first fraud soon after being used there."""
    first_frauds = (
        clean_txns.filter(is_fraud())
        .groupBy("card_id")
        .agg(F.min("txn_ts").alias("first_fraud"))
    )
    visits = lookup_join(
        clean_txns.filter(is_genuine() & col("pos_id").isNotNull()),
        first_frauds,
        "card_id",
    )
    exposure_ts = when(
        seconds_between("txn_ts", "first_fraud").between(1, lookback_days * DAY),
        col("txn_ts"),
    )
    by_card = visits.groupBy("pos_id", "card_id").agg(
        F.min(exposure_ts).alias("first"), F.max(exposure_ts).alias("last")
    )
    by_terminal = by_card.groupBy("pos_id").agg(
        count("*").alias("cards"),
        count("first").alias("victims"),
        (count("first") / count("*")).alias("victim_share"),
        F.min("first").alias("first_visit_ts"),
        F.max("last").alias("last_visit_ts"),
    )
    return by_terminal.filter(
        (col("victims") >= min_victims) & (col("victim_share") >= min_share)
    )


def find_cards_to_reissue(
    clean_txns: DataFrame, compromised_terminals: DataFrame, members: DataFrame
) -> DataFrame:
    """Find cards with no recorded fraud that used a compromised terminal between its first and last victim visits.

    ``compromised_terminals`` is the output of ``find_common_points_of_purchase``. ``worst_pos_id`` is the card's
    terminal with the highest victim share, with ties broken by the lowest id.
    """
    visits = lookup_join(clean_txns, compromised_terminals, "pos_id", how="inner")
    exposures = visits.filter(
        col("txn_ts").between(col("first_visit_ts"), col("last_visit_ts"))
    )
    by_terminal = exposures.groupBy("card_id", "pos_id", "victim_share").agg(
        count("*").alias("exposures"), F.max("txn_ts").alias("txn_ts")
    )
    exposed_cards = by_terminal.groupBy("card_id").agg(
        F.sum("exposures").alias("exposures"),
        count("*").alias("terminals"),
        F.max("txn_ts").alias("last_exposed_ts"),
        min_by("pos_id", struct(-col("victim_share"), "pos_id")).alias("worst_pos_id"),
        F.max("victim_share").alias("victim_share"),
    )
    without_fraud = exposed_cards.join(
        clean_txns.filter(is_fraud()).select("card_id").distinct(),
        "card_id",
        "left_anti",
    )
    with_owner = without_fraud.join(
        members.select("card_id", "member_id"), "card_id", "left"
    )
    return with_owner.select("card_id", "member_id", *exposed_cards.columns[1:])


def rank_terminals_by_month(clean_txns: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank each month's top terminals by recorded fraud count, and include their count for the previous month."""
    labelled = clean_txns.filter(all_not_null("label", "pos_id"))
    by_month = labelled.groupBy("txn_month", "pos_id").agg(
        count("*").alias("labelled"),
        count_if(is_fraud()).alias("frauds"),
        count_distinct(when(is_fraud(), col("card_id"))).alias("fraud_cards"),
        (count_if(is_fraud()) / count("*")).alias("fraud_rate"),
    )
    month_number = substring("txn_month", 1, 4).cast("int") * 12 + substring(
        "txn_month", 6, 2
    ).cast("int")
    prev_month_window = (
        Window.partitionBy("pos_id").orderBy(month_number).rangeBetween(-1, -1)
    )
    fraud_months = by_month.filter(col("frauds") > 0)
    with_prev_frauds = fraud_months.withColumn(
        "prev_frauds", zeroifnull(F.sum("frauds").over(prev_month_window))
    )
    order_cols = [desc("frauds"), asc("labelled"), asc("pos_id")]
    return salted_top_rows_per_key(
        with_prev_frauds, "txn_month", order_cols, top_n, "month_rank"
    ).select(
        "txn_month",
        "pos_id",
        "month_rank",
        "labelled",
        "frauds",
        "fraud_cards",
        "fraud_rate",
        "prev_frauds",
    )


def build_card_sketches(clean_txns: DataFrame) -> DataFrame:
    """Build a transaction count and a mergeable HyperLogLog sketch of card ids for each terminal and month."""
    by_month = clean_txns.filter(all_not_null("pos_id")).groupBy("pos_id", "txn_month")
    return by_month.agg(
        count("*").alias("txns"),
        hll_sketch_agg("card_id", _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per terminal, by month and over ``all`` months, from ``build_card_sketches`` output."""
    overall = sketches.groupBy("pos_id").agg(
        lit("all").alias("txn_month"),
        F.sum("txns").alias("txns"),
        hll_union_agg("sketch").alias("sketch"),
    )
    estimate = hll_sketch_estimate("sketch").alias("approx_cards")
    return sketches.unionByName(overall).select("pos_id", "txn_month", "txns", estimate)
