from __future__ import annotations

from datetime import datetime, timedelta
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardscreen import schemas
from cardscreen.dataset import Dataset
from cardscreen.operators import fold, walks
from cardscreen.operators.rules import Rules
from cardscreen.operators.scoring import score_batch, speed_limit
from cardscreen.sources.csv_files import read_history_csv
from cardscreen.sources.messages import decode_transactions
from tests import brute_force, edge_cases
from tests.support import assert_rows, expected_records, frame

NOON = datetime(2024, 2, 1, 12)


def score_transactions(spark, txns):
    return score_batch(txns, edge_cases.profiles(spark), edge_cases.directory(spark))


def create_purchases_df(spark, purchases):
    """Build transactions for card 1 from (postcode, minutes after noon) pairs."""
    rows = [
        (
            seq,
            1,
            10.0,
            postcode,
            f"{NOON + timedelta(minutes=minutes):%d-%m-%Y %H:%M:%S}",
        )
        for seq, (postcode, minutes) in enumerate(purchases)
    ]
    return frame(
        spark,
        "seq BIGINT, card_id BIGINT, amount DOUBLE, postcode STRING, transaction_dt STRING",
        rows,
    )


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record the block count for each pass over the hot-key blocks."""
    block_counts, original_chain = [], fold._chain
    monkeypatch.setattr(
        fold,
        "_chain",
        lambda *args: block_counts.append(len(args[1])) or original_chain(*args),
    )
    return block_counts


def test_edge_cases_produce_expected_verdicts(spark):
    scored = score_transactions(
        spark, decode_transactions(edge_cases.messages(spark).repartition(4))
    ).toArrow()
    assert_rows(scored.select(["seq", "outcome", "reason"]), edge_cases.VERDICTS)
    assert sorted(
        row["postcode"] for row in scored.to_pylist() if row["geo_skipped"]
    ) == ["90001", "99999"]


def test_custom_thresholds_match_brute_force(harsh, odd_folder):
    rules = Rules(min_score=251, max_kmh=40.5, limit_factor=0.5)
    expected = brute_force.screen(expected_records("history_inputs", odd_folder), rules)
    scored_df = Dataset(harsh, odd_folder).history_verdicts("seq", rules=rules)
    assert_rows(
        scored_df.select("seq", "reason"),
        [(seq, reason) for seq, _, reason in expected],
    )


def test_removing_declined_transactions_preserves_other_verdicts(spark):
    genuine_seqs = [
        seq for seq, outcome, _ in edge_cases.VERDICTS if outcome == "genuine"
    ]
    scored_df = score_transactions(
        spark,
        decode_transactions(edge_cases.messages(spark)).filter(
            col("seq").isin(genuine_seqs)
        ),
    )
    assert_rows(
        scored_df.select("seq", "outcome"), [(seq, "genuine") for seq in genuine_seqs]
    )


def test_hot_key_is_split_and_converges_in_two_passes(harsh, passes):
    scored_df = score_transactions(
        harsh, create_purchases_df(harsh, [("10001", minute) for minute in range(400)])
    )
    assert_rows(scored_df.groupBy("outcome").count(), [("genuine", 400)])
    assert len(passes) == 2 and passes[0] > 5


def test_hot_key_verdicts_are_exact_when_all_depend_on_first_row(harsh):
    purchases = [
        ("90001" if minute % 50 == 0 else "10001", minute) for minute in range(200)
    ]
    expected = [
        (seq, "genuine" if postcode == "90001" else "fraud")
        for seq, (postcode, _) in enumerate(purchases)
    ]
    assert_rows(
        score_transactions(harsh, create_purchases_df(harsh, purchases)).select(
            "seq", "outcome"
        ),
        expected,
    )


def test_future_dated_position_converges_in_fewer_passes_than_blocks(harsh, passes):
    purchases = [("10001", 10**6)] + [("10001", minute) for minute in range(800)]
    assert_rows(
        score_transactions(harsh, create_purchases_df(harsh, purchases))
        .groupBy("outcome")
        .count(),
        [("genuine", 1), ("fraud", 800)],
    )
    assert len(passes) <= 5 and passes[0] > 15


def test_multi_city_hot_key_converges_in_fewer_passes_than_blocks(harsh, passes):
    cities = [(f"{10000 + i}", 0.0, 30.0 * i - 150) for i in range(11)]
    txns = create_purchases_df(
        harsh, [(cities[i % 11][0], i / 60) for i in range(1100)]
    )
    directory = frame(harsh, "postcode STRING, lat DOUBLE, lon DOUBLE", cities)
    scored_df = score_batch(txns, edge_cases.profiles(harsh), directory)
    assert_rows(
        scored_df.filter("outcome = 'genuine'").groupBy("postcode").count(),
        [("10000", 100)],
    )
    assert len(passes) <= 4 and passes[0] > 15


def test_hot_key_from_csv_is_scored_in_file_order(harsh, tmp_path):
    postcodes = ["90001" if minute % 7 == 6 else "10001" for minute in range(200)]
    lines = [
        f"1,1,10,{postcode},1,1-2-2024 {minute // 60}:{minute % 60}:0,"
        for minute, postcode in enumerate(postcodes)
    ]
    (tmp_path / "history.csv").write_text(
        "\n".join([",".join(schemas.TRANSACTION), *lines])
    )
    limits = frame(
        harsh, "card_id INT, credit_score INT, ucl DOUBLE", [(1, 500, 100.0)]
    )
    scored_df = score_batch(
        read_history_csv(harsh, str(tmp_path)), limits, edge_cases.directory(harsh)
    )
    expected = [
        (postcode, "genuine" if postcode == "10001" else "fraud")
        for postcode in postcodes
    ]
    assert_rows(scored_df.select("postcode", "outcome"), expected)


ROWS_STRATEGY = st.tuples(
    st.integers(1, 2),
    st.integers(0, 40).map(lambda step: 400 * step),
    st.sampled_from(
        [
            (40.0, -74.0),
            (41.0, -74.0),
            (40.0, -73.0),
            (0.0, 179.9),
            (0.0, -179.9),
            (None, None),
        ]
    ),
    st.sampled_from([10.0, 11.37, 50.0, 500.0]),
)


@settings(deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(ROWS_STRATEGY, min_size=30, max_size=90),
    batch_size=st.integers(1, 40),
    adaptive=st.booleans(),
)
def test_recurrences_match_brute_force_for_any_batch_size(rows, batch_size, adaptive):
    rows = sorted(rows, key=lambda row: row[0])
    profile = {
        "ucl": 100.0,
        "start_ucl": 100.0,
        "credit_score": 500,
        "recent_amounts": None,
    }
    start_position = {
        "start_ts": NOON,
        "start_seconds": 0,
        "start_lat": 40.0,
        "start_lon": -74.0,
    }
    inputs = [
        {
            "seq": seq,
            "card_id": card_id,
            "amount": amount,
            "lat": lat,
            "lon": lon,
            **profile,
            **start_position,
        }
        | {
            "seconds": seconds,
            "txn_ts": NOON + timedelta(seconds=seconds),
            "eligible": adaptive or amount <= 100,
        }
        | {walks.IS_SEQUENCE_START: seq == 0 or rows[seq - 1][0] != card_id}
        for seq, (card_id, seconds, (lat, lon), amount) in enumerate(rows)
    ]
    limit = speed_limit(Rules())
    runner = walks.RecurrenceRunner(
        [
            (
                walks.AdaptiveLimitRecurrence(limit, 10, 3)
                if adaptive
                else walks.SpeedRecurrence(limit)
            )
        ],
        ["seq"],
    )
    # For odd batch sizes, force the vectorized path, which normally runs only when there are many cards.
    with patch(
        "cardscreen.operators.walks._MIN_CARDS_TOGETHER", 1 if batch_size % 2 else 24
    ):
        result = pa.Table.from_batches(
            runner.rows(pa.Table.from_pylist(inputs).to_batches(batch_size))
        )
    expected = [
        reason == "too_fast"
        for _, _, reason in brute_force.screen(inputs, adaptive=adaptive)
    ]
    assert result["too_fast"].to_pylist() == expected
