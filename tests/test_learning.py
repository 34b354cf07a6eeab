from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit
from cardscreen.learning import queries
from cardscreen.learning.scorecard import SIGNALS, fit_scorecard
from cardscreen.learning.segments import assign_segments, fit_segments
from cardscreen.store.table import Table
from cardscreen.streaming.queries import stream_model_scoring
from tests.brute_force import area_under_curve, distance_km
from tests.support import (
    assert_rows,
    data_folder,
    expected_records,
    frame,
    records,
    run_sql,
)

CUTOFF = datetime(2024, 2, 1)


@pytest.fixture(scope="module")
def folder() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def clean(folder) -> list[dict]:
    return expected_records("clean_history", folder)


def fraud_auc(rows: list[dict], scores: dict[int, float] | None = None) -> float:
    """Return the ROC AUC for fraud versus genuine rows, ranking by ``scores`` if given and by amount otherwise."""
    labelled = [row for row in rows if row["label"]]
    return area_under_curve(
        [
            (scores[r["seq"]] if scores else r["amount"], r["label"] == "fraud")
            for r in labelled
        ]
    )


def signals(rows: list[dict], folder: str) -> np.ndarray:
    coords = {
        row["postcode"]: (row["lat"], row["lon"])
        for row in expected_records("postcode_directory", folder)
    }
    members = records(run_sql("FROM card_member WHERE postcode <> ''", folder))
    home_by_card = {
        row["card_id"]: coords.get(row["postcode"].zfill(5), (None, None))
        for row in members
    }
    limits = {
        row["card_id"]: (row["ucl"], row["credit_score"])
        for row in expected_records("card_limits", folder)
    }

    def extract_features(row: dict) -> list[bool]:
        home_coords = home_by_card.get(row["card_id"], (None, None))
        txn_coords = (row["lat"], row["lon"])
        far_from_home = (
            None not in (*home_coords, *txn_coords)
            and distance_km(home_coords, txn_coords) > 100
        )
        ucl, score = limits.get(row["card_id"], (None, None))
        return [
            True,
            row["amount"] > (ucl or 0),
            (score or 0) < 200,
            far_from_home,
            row["txn_ts"].hour < 6,
        ]

    return np.array([extract_features(row) for row in rows], float)


def test_scorecard_minimises_loss_and_stream_scoring_uses_fitted_weights(
    harsh, odd_folder
):
    labelled_seqs = {
        row["seq"]
        for row in expected_records("clean_history", odd_folder)
        if row["label"]
    }
    history = [
        row
        for row in expected_records("history_inputs", odd_folder)
        if row["seq"] in labelled_seqs
    ]
    features = signals(history, odd_folder)
    labels = np.array([row["label"] == "fraud" for row in history])
    scorecard = {
        row.term: row for row in queries.learn_risk_weights(harsh, odd_folder).collect()
    }
    terms = [
        scorecard[name]
        for name in ("intercept", "over_limit", "low_score", "far_from_home", "night")
    ]
    weights = np.log([term.odds_factor for term in terms])
    gradient = (
        features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) / len(labels)
        + 0.001 * np.r_[0, weights[1:]]
    )
    assert np.abs(gradient).max() < 1e-10
    assert [term.fired for term in terms] == features.sum(axis=0).tolist()

    messages = expected_records("message_inputs", odd_folder)
    complete_rows = [
        row
        for row in messages
        if None not in (row["card_id"], row["amount"], row["txn_ts"])
    ]
    valid_rows = [row for row in complete_rows if math.isfinite(row["amount"])]
    probabilities = 1 / (1 + np.exp(-signals(valid_rows, odd_folder) @ weights))
    expected = [
        (row["seq"], row["card_id"], prob)
        for row, prob in zip(valid_rows, probabilities.tolist())
    ]
    assert_rows(stream_model_scoring(harsh, odd_folder), expected)


def test_unsupervised_anomaly_scores_detect_fraud(spark, folder, clean):
    scores = {
        row.seq: row.anomaly_score
        for row in queries.learn_anomaly_scores(spark, folder).collect()
    }
    assert scores.keys() == {row["seq"] for row in clean}
    assert fraud_auc(clean, scores) > max(0.85, fraud_auc(clean))


def test_learned_limits_generalise_to_holdout_period(spark, folder, clean):
    limits = {
        row.card_id: row for row in queries.learn_card_limits(spark, folder).collect()
    }
    assert limits.keys() == {
        row["card_id"] for row in records(run_sql("FROM card_member", folder))
    }
    txns = [
        row
        for row in clean
        if row["label"] == "genuine" and row["amount"] > 0 and row["card_id"] in limits
    ]
    train, holdout = (
        [row for row in txns if (row["txn_ts"] < CUTOFF) == is_train]
        for is_train in (True, False)
    )
    assert Counter(row["card_id"] for row in train) == Counter(
        {card_id: row.train_txns for card_id, row in limits.items()}
    )

    amounts = np.array([row["amount"] for row in holdout])
    model_errors = amounts - [limits[row["card_id"]].learned_ucl for row in holdout]
    baseline_errors = amounts - np.quantile([row["amount"] for row in train], 0.95)
    assert 0.03 <= np.mean(model_errors > 0) <= 0.08
    assert (
        np.maximum(0.95 * model_errors, -0.05 * model_errors).sum()
        < np.maximum(0.95 * baseline_errors, -0.05 * baseline_errors).sum()
    )


def test_segments_use_expected_features_and_form_compact_clusters(spark, folder, clean):
    amounts_by_card = defaultdict(list)
    terminals_by_card = defaultdict(set)
    for row in clean:
        if row["label"] == "genuine" and row["amount"] > 0:
            amounts_by_card[row["card_id"]].append(row["amount"])
            terminals_by_card[row["card_id"]].add(row["pos_id"])
    expected_features = [
        (
            card_id,
            math.log(len(amounts)),
            np.log(amounts).mean(),
            len(terminals_by_card[card_id] - {None}) / len(amounts),
        )
        for card_id, amounts in amounts_by_card.items()
        if len(amounts) >= 5
    ]
    rows = queries.learn_card_segments(spark, folder).collect()
    assert_rows([row[:4] for row in rows], expected_features)

    points, segments = np.array([row[1:4] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    points /= points.std(axis=0)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.95
    )
    assert ((points - centroids[segments]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_ignores_constant_features_and_assigns_new_cards_to_nearest_segment(spark):
    schema = "card_id BIGINT, log_txns DOUBLE, mean_log_amount DOUBLE, terminal_variety DOUBLE"
    model = fit_segments(
        frame(
            spark,
            schema,
            [(card_id, 2.0, float(card_id % 2), 0.5) for card_id in range(8)],
        )
    )
    new_cards_df = frame(spark, schema, [(20, 9.0, 0.2, 0.0), (21, 2.0, 0.9, 1.0)])
    assert_rows(
        assign_segments(new_cards_df, model).select("card_id", "segment"),
        [(20, 0), (21, 1)],
    )


def test_scorecard_weights_are_null_for_single_class_input(spark):
    genuine_df = spark.range(3).withColumns(
        {"label": lit("genuine"), **dict.fromkeys(SIGNALS, lit(True))}
    )
    assert_rows(
        fit_scorecard(genuine_df), [(term, None, 3) for term in ("intercept", *SIGNALS)]
    )
