"""Data quality reports on missing data and drift that silently weaken screening."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    struct,
    when,
)

from cardscreen.functions.times import parse_time, utc_date, utc_month
from cardscreen.functions.values import (
    FRAUD,
    round_to_cents,
    finite_or_null,
    is_finite,
    is_genuine,
    parse_label,
    all_not_null,
)
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.timeline import Timeline, running_sum
from cardscreen.operators.travel import geocode, normalize_postcodes
from cardscreen.sources.messages import drop_missing_card
from cardscreen.store.scratch import materialize_with_metrics


def find_unprofiled_cards(
    txns: DataFrame, profiles: DataFrame, members: DataFrame, scores: DataFrame
) -> DataFrame:
    """Find cards that have transactions but no profile, and so can never receive a genuine verdict.

    ``cause`` is ``unregistered``, ``no_score``, or ``not_built`` when rebuilding the profiles would add the card.
    """
    activity = (
        drop_missing_card(txns)
        .groupBy("card_id")
        .agg(
            count("*").alias("messages"),
            round_to_cents(F.sum(finite_or_null("amount"))).alias("total_amount"),
            F.min("seq").alias("first_seq"),
        )
    )
    registered_cards = members.select(
        "card_id", "member_id", lit(True).alias("registered")
    )
    unprofiled = activity.join(profiles, "card_id", "left_anti").join(
        registered_cards, "card_id", "left"
    )
    enriched = lookup_join(
        unprofiled, scores.select("member_id", lit(True).alias("scored")), "member_id"
    )
    cause = (
        when(col("scored"), "not_built")
        .when(col("registered"), "no_score")
        .otherwise("unregistered")
    )
    return enriched.select(
        "card_id", cause.alias("cause"), "messages", "total_amount", "first_seq"
    )


def find_unlocated_postcodes(
    history: DataFrame, messages: DataFrame, directory: DataFrame
) -> DataFrame:
    """Count the usage of postcodes that have no coordinates. The speed rule is skipped for these postcodes."""

    def select_usage(txns: DataFrame, is_streamed: bool) -> DataFrame:
        return normalize_postcodes(txns).select(
            "postcode", "card_id", lit(is_streamed).alias("streamed")
        )

    usage = (
        select_usage(history, False)
        .union(select_usage(messages, True))
        .filter(all_not_null("postcode", "card_id"))
    )
    unlocated = lookup_join(
        usage, directory.select("postcode", "located"), "postcode"
    ).filter("located IS NOT TRUE")
    cause = when(col("located").isNull(), "unknown").otherwise("no_coordinates")
    return unlocated.groupBy("postcode", cause.alias("cause")).agg(
        count_if(~col("streamed")).alias("history_rows"),
        count_if("streamed").alias("message_rows"),
        count_distinct("card_id").alias("cards"),
    )


def compute_speed_rule_coverage(verdicts: DataFrame) -> DataFrame:
    """Compute how often the speed rule was skipped each month because the origin or destination had no coordinates.

    ``skipped_frauds`` and ``skipped_fraud_amount`` cover the recorded frauds approved with the rule skipped.
    """
    eligible = verdicts.filter(is_genuine("outcome") | (col("reason") == "too_fast"))
    is_missed_fraud = col("geo_skipped") & (parse_label("status") == FRAUD)
    return eligible.groupBy(utc_month("txn_ts").alias("txn_month")).agg(
        count("*").alias("txns"),
        count_if("geo_skipped").alias("skipped"),
        avg(col("geo_skipped").cast("int")).alias("skipped_share"),
        count_if(is_missed_fraud).alias("skipped_frauds"),
        round_to_cents(F.sum(when(is_missed_fraud, finite_or_null("amount")))).alias(
            "skipped_fraud_amount"
        ),
    )


def profile_columns(
    history: DataFrame, members: DataFrame, scores: DataFrame, directory: DataFrame
) -> DataFrame:
    """Count the null, invalid and distinct values in each column of the raw history.

    Each column is scanned separately and grouped by value, so each distinct value is validated only once.
    """

    def count_values(name: str) -> DataFrame:
        return history.groupBy(name).count()

    def check_foreign_key(name: str, reference: DataFrame) -> tuple[DataFrame, Column]:
        return count_values(name).join(
            reference.select(name, lit(True).alias("known")), name, "left"
        ), col("known")

    checks = {
        "card_id": check_foreign_key("card_id", members),
        "member_id": check_foreign_key("member_id", scores),
        "amount": (count_values("amount"), finite_or_null("amount")),
        "postcode": (geocode(count_values("postcode"), directory), col("lat")),
        "pos_id": (count_values("pos_id"), col("pos_id")),
        "transaction_dt": (
            count_values("transaction_dt"),
            parse_time("transaction_dt"),
        ),
        "status": (count_values("status"), parse_label("status")),
    }
    return reduce(
        DataFrame.union,
        (_profile_column(name, *check) for name, check in checks.items()),
    )


def amount_drift(
    clean_txns: DataFrame, messages: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of each arrival date's amounts against the history.

    Bin edges are exact quantiles of the history. A PSI above about 0.25 is commonly treated as significant drift.
    """
    edges, history_counts = _compute_quantile_bins(clean_txns, num_bins)
    valid_messages = drop_missing_card(messages).filter(
        is_finite("amount") & lit(bool(edges))
    )
    bin_expr = sum(((col("amount") > edge).cast("int") for edge in edges), lit(0))
    binned = valid_messages.select(
        utc_date("arrived_at").alias("arrival_date"), bin_expr.alias("bin")
    )

    psi = lit(0.0)
    for bin_index, history_count in enumerate(history_counts):
        expected = (history_count + 0.5) / (sum(history_counts) + num_bins / 2)
        observed = (count_if(col("bin") == bin_index) + 0.5) / (
            count("*") + num_bins / 2
        )
        psi += (observed - expected) * log(observed / expected)
    return binned.groupBy("arrival_date").agg(
        count("*").alias("messages"), psi.alias("psi")
    )


def _profile_column(
    name: str, value_counts: DataFrame, validated_value: Column
) -> DataFrame:
    """Profile one column from its value counts. ``validated_value`` must be null for invalid values."""

    def count_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return value_counts.agg(
        lit(name).alias("column_name"),
        count_rows(lit(True)).alias("total_rows"),
        count_rows(col(name).isNull()).alias("null_rows"),
        count_rows(col(name).isNotNull() & validated_value.isNull()).alias(
            "invalid_rows"
        ),
        count(name).alias("distinct_values"),
    )


def _compute_quantile_bins(
    clean_txns: DataFrame, num_bins: int
) -> tuple[list[float], list[int]]:
    """Return the exact edges and row counts of equal-frequency ``amount`` bins, or empty lists for empty input."""
    counts, metrics = materialize_with_metrics(
        clean_txns.groupBy("amount").count(), total=F.sum("count")
    )
    total = metrics["total"]
    if not total:
        return [], []
    sorted_amounts = Timeline.of(counts.withColumn("all", lit(0)), ["all"], ["amount"])
    ranked = sorted_amounts.add(upto=running_sum(col("count"))).rows()
    edge_conditions = [
        col("upto") * num_bins >= edge * total for edge in range(1, num_bins)
    ]
    edges = ranked.agg(
        *(
            F.min(when(condition, struct("amount", "upto")))
            for condition in edge_conditions
        )
    ).first()
    cumulative_counts = [0, *(edge.upto for edge in edges), total]
    return [edge.amount for edge in edges], [
        high - low for low, high in pairwise(cumulative_counts)
    ]
