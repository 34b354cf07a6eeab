"""Model training jobs that run over a directory of Parquet extracts.

Model artifacts are written to the ``output`` directory, or to scratch space if none is given.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from cardscreen.dataset import Dataset
from cardscreen.learning import anomalies, limits, scorecard, segments
from cardscreen.operators.travel import geocode
from cardscreen.plans.limits import control_limits
from cardscreen.store.folder import Folder
from cardscreen.store.scratch import materialize
from cardscreen.store.table import Table

log = logging.getLogger(__name__)

_CUTOFF = datetime(2024, 2, 1, tzinfo=timezone.utc)


def learn_risk_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a scorecard on four risk signals and save it for the scoring stream."""
    dataset = Dataset(spark, data_dir)
    signals_df = scorecard.add_signals(
        geocode(dataset.clean(), dataset.directory()), dataset.backgrounds()
    )
    return (
        Folder.at(spark, output)
        .table("scorecard")
        .replace(scorecard.fit_scorecard(signals_df))
    )


def learn_card_limits(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = _CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Estimate a limit for every registered card from spending before ``cutoff``.

    Spending from ``cutoff`` onward is held out for evaluation. The limits and metrics are written under ``output``.
    """
    dataset = Dataset(spark, data_dir)
    catalog = Folder.at(spark, output)
    spending_df = materialize(
        limits.filter_genuine_spending(dataset.clean()).select(
            "card_id", "amount", "txn_ts"
        )
    )
    train_df, test_df = _split(spending_df, cutoff)
    table = catalog.keyed("learned_limits", "card_id")
    table.upsert_rows(limits.learn_limits(train_df, dataset.table("card_member")))
    _publish_report(
        limits.evaluate_limits(test_df, table.read()),
        catalog.table("learned_limits_quality"),
    )
    return table.read()


def learn_card_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each active card's spending features and segment. Centroids and scales are saved to assign new cards."""
    features_df = materialize(
        segments.compute_spending_features(
            limits.filter_genuine_spending(Dataset(spark, data_dir).clean())
        )
    )
    model_df = (
        Folder.at(spark, output)
        .table("segment_centres")
        .replace(segments.fit_segments(features_df))
    )
    return segments.assign_segments(features_df, model_df)


def learn_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each transaction relative to its card's history."""
    dataset = Dataset(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        dataset.archive("seq", "card_id", "amount", "postcode", "txn_ts"),
        dataset.directory(),
    )


def _split(rows: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("txn_ts") < lit(cutoff)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)


def _publish_report(report_df: DataFrame, table: Table) -> None:
    metrics = table.replace(report_df).first().asDict()
    log.info("quality on held-out rows, stored at %s: %s", table.path, metrics)
