"""Reports on card locations and the implied travel speed between transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from cardscreen.functions.values import (
    round_to_cents,
    finite_or_null,
    is_fraud,
    is_genuine,
    parse_label,
    all_not_null,
)
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.rules import Rules, flag_too_fast
from cardscreen.operators.timeline import Timeline, last_non_null, previous_row
from cardscreen.operators.travel import geocode, measure_trips, normalize_postcodes
from cardscreen.store.scratch import materialize

_WAYPOINT_COLUMNS = ("seq", "txn_ts", "lat", "lon")


def compute_travel_legs(
    clean_txns: DataFrame, directory: DataFrame, max_kmh: float = Rules.max_kmh
) -> DataFrame:
    """Compute distance, time and speed between each card's consecutive transactions, in ``seq`` order."""
    waypoints = geocode(clean_txns, directory).select("card_id", *_WAYPOINT_COLUMNS)
    paired = (
        Timeline.of(waypoints, ["card_id"], ["seq"], census=clean_txns)
        .add(origin=previous_row(*_WAYPOINT_COLUMNS))
        .rows()
    )
    legs = flag_too_fast(measure_trips(paired.filter(all_not_null("origin"))), max_kmh)
    return legs.select(
        "seq",
        "card_id",
        col("origin.seq").alias("prev_seq"),
        "km",
        "hours",
        "speed_kmh",
        "too_fast",
    )


def build_speed_evidence(verdicts: DataFrame, directory: DataFrame) -> DataFrame:
    """Pair each ``too_fast`` verdict with the approved transaction it was checked against, and measure the trip.

    ``kind`` distinguishes impossible ``travel`` from out-of-order (``late``) and simultaneous (``same_time``) rows.
    Cards must have been screened with no initial position, so that every anchor transaction is in ``verdicts``.
    """
    waypoints = geocode(normalize_postcodes(verdicts), directory)
    return measure_trips(
        _get_alerts_with_origin(
            waypoints, ["postcode", *_WAYPOINT_COLUMNS], census=verdicts
        )
    ).select(
        "seq",
        "card_id",
        col("origin.seq").alias("anchor_seq"),
        col("origin.postcode").alias("from_postcode"),
        col("postcode").alias("to_postcode"),
        "km",
        "hours",
        "speed_kmh",
        when(col("hours") < 0, "late")
        .when(col("hours") == 0, "same_time")
        .otherwise("travel")
        .alias("kind"),
    )


def find_speed_lockouts(verdicts: DataFrame, min_declines: int = 3) -> DataFrame:
    """Find card positions that caused the speed rule to repeatedly decline purchases labelled as genuine.

    Only a genuine verdict updates a card's position, so one approved fraud or future-dated timestamp can lock out
    the cardholder. ``cause`` is ``approved_fraud``, ``dated_ahead`` (no declined row is later than the anchor
    transaction) or ``distance``.
    """
    labelled = verdicts.withColumn("label", parse_label("status"))
    false_declines = _get_alerts_with_origin(
        labelled, ["seq", "txn_ts", "label"]
    ).filter(is_genuine())
    lockouts = false_declines.groupBy("card_id", "origin").agg(
        count("*").alias("refused"),
        round_to_cents(F.sum(finite_or_null("amount"))).alias("refused_amount"),
        F.max("txn_ts").alias("last_refused_ts"),
    )
    is_future_dated = col("last_refused_ts") <= col("origin.txn_ts")
    cause = (
        when(is_fraud("origin.label"), "approved_fraud")
        .when(is_future_dated, "dated_ahead")
        .otherwise("distance")
    )
    return lockouts.filter(col("refused") >= min_declines).select(
        "card_id",
        col("origin.seq").alias("anchor_seq"),
        col("origin.txn_ts").alias("anchor_ts"),
        "refused",
        "refused_amount",
        "last_refused_ts",
        cause.alias("cause"),
    )


def find_impossible_cross_card_travel(
    clean_txns: DataFrame,
    members: DataFrame,
    directory: DataFrame,
    max_kmh: float = Rules.max_kmh,
) -> DataFrame:
    """Find transactions that imply impossible travel from the member's most recent transaction on another card."""
    geocoded = (
        geocode(clean_txns, directory)
        .filter(all_not_null("lat"))
        .select("card_id", *_WAYPOINT_COLUMNS)
    )
    owners = members.select("card_id", "member_id").filter(all_not_null("member_id"))
    waypoints = materialize(lookup_join(geocoded, owners, "card_id", how="inner"))
    timeline = Timeline.of(waypoints, ["member_id"], ["txn_ts", "seq"]).add(
        before=previous_row("card_id", *_WAYPOINT_COLUMNS)
    )
    last_on_other_card = last_non_null(
        when(col("before.card_id") != col("card_id"), col("before"))
    )
    trips = measure_trips(timeline.add(origin=last_on_other_card).rows())
    return trips.filter(col("km") > max_kmh * col("hours")).select(
        "seq",
        "member_id",
        "card_id",
        col("origin.seq").alias("other_seq"),
        col("origin.card_id").alias("other_card_id"),
        "km",
        "hours",
    )


def _get_alerts_with_origin(
    verdicts: DataFrame, origin_cols: Sequence[str], census: DataFrame | None = None
) -> DataFrame:
    """Return the ``too_fast`` rows, with ``origin_cols`` of the card's previous approved row as the struct ``origin``."""
    is_alert = col("reason") == "too_fast"
    is_approved = is_genuine("outcome")
    timeline = Timeline.of(
        verdicts.filter(is_alert | is_approved), ["card_id"], ["seq"], census
    )
    return (
        timeline.add(origin=last_non_null(when(is_approved, struct(*origin_cols))))
        .rows()
        .filter(is_alert)
    )
