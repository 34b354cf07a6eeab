"""Entry points that run each report on a directory of Parquet extracts.

Reports that persist tables write them to ``output``, or to scratch storage if it is not set.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from cardscreen.analytics import (
    cards,
    networks,
    places,
    quality,
    review,
    terminals,
    travel,
)
from cardscreen.dataset import Dataset
from cardscreen.operators.rules import Rules
from cardscreen.store.folder import Folder
from cardscreen.store.scratch import materialize

_RULE_GRID = [
    Rules(score, kmh, factor)
    for factor, score, kmh in product((1, 2), (200, 300), (250, 500, 900))
]


def unprofiled_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards in the messages that have no profile, with the cause."""
    data = Dataset(spark, data_dir)
    return quality.find_unprofiled_cards(
        data.decoded(),
        data.table("card_lookup"),
        data.table("card_member"),
        data.scores(),
    )


def unlocated_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postcodes in the history and the messages that cannot be geocoded."""
    data = Dataset(spark, data_dir)
    return quality.find_unlocated_postcodes(
        data.table("txn_history"), data.decoded(), data.directory()
    )


def speed_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the speed rule was skipped, and the fraud missed, for each month of the history."""
    return quality.compute_speed_rule_coverage(
        Dataset(spark, data_dir).history_verdicts("amount", "txn_ts", "status")
    )


def history_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, invalid and distinct values in each column of the raw history."""
    data = Dataset(spark, data_dir)
    return quality.profile_columns(
        data.table("txn_history"),
        data.table("card_member"),
        data.scores(),
        data.directory(),
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of streamed amounts from the historical distribution."""
    data = Dataset(spark, data_dir)
    return quality.amount_drift(data.clean(), data.decoded())


def travel_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, time and speed between each card's consecutive transactions."""
    data = Dataset(spark, data_dir)
    return travel.compute_travel_legs(
        data.archive("seq", "card_id", "postcode", "txn_ts"), data.directory()
    )


def explain_speed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence for each speed alert in the history."""
    data = Dataset(spark, data_dir)
    verdicts = data.history_verdicts("seq", "card_id", "postcode", "txn_ts")
    return travel.build_speed_evidence(materialize(verdicts), data.directory())


def speed_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card positions in the history that caused three or more genuine purchases to be declined."""
    verdicts = Dataset(spark, data_dir).history_verdicts(
        "seq", "card_id", "amount", "txn_ts", "status"
    )
    return travel.find_speed_lockouts(materialize(verdicts))


def member_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impossible travel between different cards of the same member."""
    data = Dataset(spark, data_dir)
    return travel.find_impossible_cross_card_travel(
        data.clean(), data.table("card_member"), data.directory()
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's activity in the hour and the 24 hours before each transaction."""
    return cards.compute_card_velocity(
        Dataset(spark, data_dir).archive("seq", "card_id", "pos_id", "amount", "txn_ts")
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges made at the same terminal within two minutes."""
    return cards.double_charges(
        Dataset(spark, data_dir).archive("seq", "card_id", "pos_id", "amount", "txn_ts")
    )


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each card's fraud episodes, with their duration, loss and preceding genuine transaction."""
    clean_txns = Dataset(spark, data_dir).archive(
        "seq", "card_id", "pos_id", "amount", "txn_ts", "label"
    )
    return cards.find_fraud_episodes(clean_txns)


def fraud_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first triggered rule and the detection delay for each fraud episode."""
    data = Dataset(spark, data_dir)
    clean_txns = data.archive("seq", "card_id", "amount", "txn_ts", "label")
    return cards.compute_detection_delays(clean_txns, data.history_verdicts("seq"))


def member_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used with a member id that does not match their owner."""
    data = Dataset(spark, data_dir)
    return cards.find_member_mismatches(data.clean(), data.table("card_member"))


def member_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approved and flagged spend for each member."""
    data = Dataset(spark, data_dir)
    return cards.compute_member_exposure(
        data.history_verdicts("card_id", "amount"),
        data.table("card_member"),
        data.scores(),
    )


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals that many victims used in the 30 days before their first fraud."""
    clean_txns = Dataset(spark, data_dir).archive(
        "card_id", "pos_id", "txn_ts", "label"
    )
    return terminals.find_common_points_of_purchase(clean_txns)


def cards_to_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with no recorded fraud that were used at a terminal during its suspected compromise window."""
    data = Dataset(spark, data_dir)
    clean_txns = data.archive("card_id", "pos_id", "txn_ts", "label")
    compromised_terminals = materialize(
        terminals.find_common_points_of_purchase(clean_txns)
    )
    return terminals.find_cards_to_reissue(
        clean_txns, compromised_terminals, data.table("card_member")
    )


def terminal_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top 20 terminals by recorded fraud count."""
    return terminals.rank_terminals_by_month(Dataset(spark, data_dir).clean())


def approx_cards_per_terminal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches and use them to estimate distinct cards per terminal, by month and overall."""
    sketches = terminals.build_card_sketches(Dataset(spark, data_dir).clean())
    return terminals.estimate_distinct_cards(
        Folder.at(spark, output).table("card_sketches").replace(sketches)
    )


def fraud_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, recorded fraud and loss by town, by area and overall."""
    data = Dataset(spark, data_dir)
    return places.aggregate_fraud_by_place(data.clean(), data.directory())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of genuine transaction amounts in each area."""
    data = Dataset(spark, data_dir)
    return places.compute_amount_quantiles(data.clean(), data.directory())


def fraud_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recorded fraud rate within 25 km of each postcode."""
    data = Dataset(spark, data_dir)
    return places.compute_neighbourhood_fraud_rates(data.clean(), data.directory())


def fraud_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postcodes with recorded fraud into hotspots by density."""
    data = Dataset(spark, data_dir)
    return places.find_fraud_hotspots(data.clean(), data.directory())


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of cards and terminals that are connected through fraud."""
    return networks.fraud_rings(Dataset(spark, data_dir).clean())


def propagate_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card and terminal by its graph proximity to known fraud."""
    return networks.propagate_risk(Dataset(spark, data_dir).clean())


def daily_review_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each day's top 100 cards by flagged amount, partitioned by review date."""
    queue = review.review_queue(
        Dataset(spark, data_dir).message_verdicts(
            "seq", "card_id", "amount", "arrived_at"
        )
    )
    return (
        Folder.at(spark, output)
        .table("review_queue")
        .replace(queue, partition_by=["review_date"])
    )


def sample_verdicts_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of up to 200 history rows per verdict type."""
    return review.sample_for_audit(
        materialize(Dataset(spark, data_dir).history_verdicts("seq", "card_id"))
    )


def fraud_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recorded fraud by 50-point credit score band."""
    data = Dataset(spark, data_dir)
    return review.aggregate_fraud_by_score_band(data.clean(), data.limits())
