"""Tests that check approximate and sampled reports against exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from cardscreen.analytics import cards, networks, queries, review, terminals
from tests.support import assert_rows, expected_records, frame, records


def assert_risk_solves_its_equations(result_df, clean_rows: list[dict]) -> None:
    edges = {
        (("card", row["card_id"]), ("terminal", row["pos_id"]))
        for row in clean_rows
        if row["pos_id"] is not None
    }
    node_index = {
        node: idx
        for idx, node in enumerate(sorted({node for edge in edges for node in edge}))
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for card, terminal in edges:
        adjacency[node_index[card], node_index[terminal]] = adjacency[
            node_index[terminal], node_index[card]
        ] = 1
    fraud_nodes = {
        ("card", row["card_id"]) for row in clean_rows if row["label"] == "fraud"
    }
    seed_mask = np.array([node in fraud_nodes for node in node_index])
    degree = adjacency.sum(axis=0)
    risk = np.linalg.solve(
        np.eye(len(node_index)) - adjacency / degree / 2,
        seed_mask / seed_mask.sum() / 2,
    )

    actual = {(row.node_kind, row.node_id): row for row in result_df.collect()}
    assert actual.keys() == node_index.keys()
    assert sum(row.risk for row in actual.values()) == pytest.approx(1, abs=1e-12)
    for node, idx in node_index.items():
        assert (actual[node].degree, actual[node].risk) == (
            degree[idx],
            pytest.approx(risk[idx], rel=0.001, abs=0),
        )


def test_risk_matches_exact_solution_on_edge_case_data(spark, odd_folder):
    result_df = queries.propagate_fraud_risk(spark, odd_folder)
    assert_risk_solves_its_equations(
        result_df, expected_records("clean_history", odd_folder)
    )


def test_risk_is_accurate_on_long_chain_and_zero_for_disconnected_nodes(spark):
    chain = [
        (card_id, card_id + step, "genuine") for card_id in range(7) for step in (0, 1)
    ]
    rows = [*chain, (0, None, "fraud"), (50, 50, None), (60, None, "fraud")]
    clean_df = frame(spark, "card_id BIGINT, pos_id BIGINT, label STRING", rows)
    assert_risk_solves_its_equations(
        networks.propagate_risk(clean_df), records(clean_df)
    )


def test_risk_is_zero_without_fraud(spark):
    clean_df = frame(
        spark, "card_id BIGINT, pos_id BIGINT, label STRING", [(1, 1, "genuine")]
    )
    assert_rows(
        networks.propagate_risk(clean_df),
        [("card", 1, 1, 0.0), ("terminal", 1, 1, 0.0)],
    )


def test_approx_cards_per_terminal_on_edge_case_data(spark, odd_folder):
    card_ids_by_key = defaultdict(list)
    for row in expected_records("clean_history", odd_folder):
        for month in (row["txn_month"], "all"):
            card_ids_by_key[row["pos_id"], month].append(row["card_id"])
    expected = [
        (*key, len(ids), len(set(ids)))
        for key, ids in card_ids_by_key.items()
        if key[0] is not None
    ]
    assert_rows(queries.approx_cards_per_terminal(spark, odd_folder), expected)


def test_sketches_have_bounded_size_and_deduplicate_cards_across_months(spark):
    clean_df = spark.range(200_000).selectExpr(
        "1 AS pos_id",
        "if(id < 100000, '2024-01', '2024-02') AS txn_month",
        "id % 150000 AS card_id",
    )
    sketches_df = terminals.build_card_sketches(clean_df)
    assert max(len(row.sketch) for row in sketches_df.collect()) < 10_000
    estimates = {
        row.txn_month: row.approx_cards
        for row in terminals.estimate_distinct_cards(sketches_df).collect()
    }
    assert estimates == pytest.approx(
        {"2024-01": 100_000, "2024-02": 100_000, "all": 150_000}, rel=0.04
    )


def test_amount_quantiles_are_within_rank_error_bound(spark, any_folder):
    amounts_by_area = defaultdict(list)
    for row in expected_records("located_history", any_folder):
        if row["label"] == "genuine" and row["amount"] > 0:
            for area in (row["area"] or "(unknown)", "(all)"):
                amounts_by_area[area].append(row["amount"])
    rows = queries.approx_amount_quantiles(spark, any_folder).collect()
    assert Counter(row.area for row in rows) == dict.fromkeys(amounts_by_area, 4)
    for row in rows:
        ranks = (
            np.flatnonzero(np.sort(amounts_by_area[row.area]) == row.approx_amount) + 1
        )
        assert row.txns == len(amounts_by_area[row.area])
        assert (
            np.abs(ranks - row.txns * row.permille / 1000).min() <= 1 + row.txns / 2000
        )


def test_audit_sample_is_uniform_per_stratum_weighted_and_deterministic(
    spark, any_folder
):
    strata = defaultdict(list)
    verdicts = [
        (row["seq"], row["card_id"], row["reason"])
        for row in expected_records("screen_batch", any_folder)
    ]
    for seq, _, reason in verdicts:
        strata[reason or "genuine"].append(seq)
    sample = queries.sample_verdicts_for_audit(spark, any_folder).collect()
    assert sum(row.weight for row in sample) == pytest.approx(len(verdicts))
    for verdict, seqs in strata.items():
        sampled_seqs = {
            row.seq
            for row in sample
            if (row.verdict, row.stratum_rows) == (verdict, len(seqs))
        }
        assert sampled_seqs <= set(seqs) and len(sampled_seqs) == min(200, len(seqs))
        assert np.mean(np.array(list(sampled_seqs)) < np.median(seqs)) == pytest.approx(
            0.5, abs=0.15
        )
    shuffled_df = frame(
        spark, "seq BIGINT, card_id BIGINT, reason STRING", verdicts[::-1]
    ).repartition(5)
    assert_rows(review.sample_for_audit(shuffled_df), sample)


def test_velocity_keeps_precision_after_extreme_amount_leaves_window(spark):
    rows = [
        (1, 0, 1e25),
        (2, 50_000, 10.01),
        (3, 60_000, 1.0),
        (4, 100_000, 1.0),
        (5, 500_000, 1.0),
    ]
    clean_df = frame(
        spark, "seq BIGINT, second BIGINT, amount DOUBLE", rows
    ).withColumns(
        {"card_id": lit(1), "pos_id": lit(1), "txn_ts": timestamp_seconds("second")}
    )
    expected = [(1, 0.0), (2, 1e25), (3, 1e25), (4, 11.01), (5, 0.0)]
    assert_rows(
        cards.compute_card_velocity(clean_df).select("seq", "amount_24h"), expected
    )


def test_velocity_matches_brute_force_with_overlapping_extreme_amounts(harsh):
    outliers = {3: 1e25, 20: 2e8, 40: -1e25, 45: 1e15, 70: 100000000.01, 200: 3e8}
    rows = [
        (seq, seq * 1800 - seq % 3, outliers.get(seq, 0.01 * seq)) for seq in range(300)
    ]
    clean_df = frame(
        harsh, "seq BIGINT, second BIGINT, amount DOUBLE", rows
    ).withColumns(
        {"card_id": lit(1), "pos_id": lit(1), "txn_ts": timestamp_seconds("second")}
    )
    actual = dict(
        cards.compute_card_velocity(clean_df).select("seq", "amount_24h").collect()
    )
    for seq, ts, _ in rows:
        window = [amount for _, other_ts, amount in rows if ts - 86400 <= other_ts < ts]
        assert actual[seq] == pytest.approx(
            sum(window), rel=0, abs=1e-4 + 1e-14 * sum(map(abs, window))
        )
