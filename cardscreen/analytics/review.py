"""Review queues, audit samples and score band reports for analysts and auditors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    min_by,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cardscreen.functions.times import utc_date
from cardscreen.functions.values import (
    round_to_cents,
    finite_or_null,
    is_fraud,
    mask_card,
    all_not_null,
)
from cardscreen.operators.picks import salted_top_rows_per_key
from cardscreen.operators.rules import verdict


def review_queue(verdicts: DataFrame, cards_per_day: int = 100) -> DataFrame:
    """Return the top cards by flagged amount for each arrival date. Card numbers are masked."""
    alerts = verdicts.filter(is_fraud("outcome")).groupBy(
        utc_date("arrived_at").alias("review_date"), "card_id"
    )
    by_card = alerts.agg(
        count("*").alias("alerts"),
        round_to_cents(F.sum(when(col("amount") > 0, finite_or_null("amount")))).alias(
            "flagged_amount"
        ),
        F.min("seq").alias("first_seq"),
        min_by("reason", "seq").alias("first_reason"),
    )
    order_cols = [desc("flagged_amount"), asc("first_seq")]
    queue = salted_top_rows_per_key(
        by_card, "review_date", order_cols, cards_per_day, "queue_rank"
    )
    masked_card = mask_card(col("card_id")).alias("masked_card")
    return queue.select(
        "review_date",
        "queue_rank",
        masked_card,
        "alerts",
        "flagged_amount",
        "first_seq",
        "first_reason",
    )


def sample_for_audit(
    verdicts: DataFrame, per_verdict: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of each verdict type, with a sampling ``weight`` that scales it to the population.

    Rows are selected by a hash of ``seq``, so the sample is deterministic regardless of partitioning or row order.
    """
    population = verdicts.select("seq", "card_id", verdict().alias("verdict"))
    sampled = salted_top_rows_per_key(
        population,
        "verdict",
        [xxhash64(lit(seed), "seq"), col("seq")],
        per_verdict,
        "draw",
    )
    strata = population.groupBy("verdict").agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(per_verdict))
    return sampled.join(strata, "verdict").select(
        "seq", "card_id", "verdict", "stratum_rows", weight.alias("weight")
    )


def aggregate_fraud_by_score_band(
    clean_txns: DataFrame, limits: DataFrame, band_width: int = 50
) -> DataFrame:
    """Aggregate recorded fraud by credit score band, with the shares a minimum score above each band would decline.

    A missing score counts as 0, as in screening. The unpartitioned cumulative windows see only one row per band.
    """
    labelled = clean_txns.filter(all_not_null("label")).groupBy("card_id")
    by_card = labelled.agg(
        count("*").alias("labelled"), count_if(is_fraud()).alias("frauds")
    )
    band_start = floor(zeroifnull("credit_score") / band_width) * band_width
    by_band = (
        by_card.join(limits, "card_id", "left")
        .groupBy(band_start.alias("band_start"))
        .agg(
            F.sum("labelled").alias("labelled"),
            count("*").alias("cards"),
            F.sum("frauds").alias("frauds"),
        )
    )
    cumulative_window = Window.orderBy("band_start")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def cumulative_share(row_count: Column) -> Column:
        return try_divide(
            F.sum(row_count).over(cumulative_window),
            F.sum(row_count).over(total_window),
        )

    return by_band.withColumns(
        {
            "fraud_rate": col("frauds") / col("labelled"),
            "fraud_share_upto": cumulative_share(col("frauds")),
            "genuine_share_upto": cumulative_share(col("labelled") - col("frauds")),
        }
    )
