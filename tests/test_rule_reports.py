"""Tests for the rule coverage, lockout and detection delay reports, using hand-calculated results."""

from __future__ import annotations

from datetime import datetime

from cardscreen.analytics import cards, quality, travel
from tests.support import assert_rows, frame

VERDICT_SCHEMA = "seq BIGINT, card_id BIGINT, txn_ts TIMESTAMP, amount DOUBLE, status STRING, outcome STRING, reason STRING"


def at(minute: int) -> datetime:
    return datetime(2024, 1, 31, 12, minute)


def make_verdicts(spark, *rows: tuple):
    """Build verdicts from (card_id, minute, recorded status, reason) tuples in arrival order. Row n has amount n."""
    verdict_rows = [
        (
            seq,
            card_id,
            at(minute),
            float(seq),
            status,
            "fraud" if reason else "genuine",
            reason,
        )
        for seq, (card_id, minute, status, reason) in enumerate(rows, start=1)
    ]
    return frame(spark, VERDICT_SCHEMA, verdict_rows)


def test_coverage_counts_only_rows_that_reached_the_speed_rule(spark):
    rows = [
        (1, 0, "genuine", None),
        (1, 1, " FRAUD", None),
        (1, 2, "fraud", "over_limit"),
        (1, 3, "fraud", "too_fast"),
    ]
    verdicts = make_verdicts(spark, *rows, (1, 4, "fraud", None)).selectExpr(
        "*", "seq <= 3 AS geo_skipped"
    )
    assert_rows(
        quality.compute_speed_rule_coverage(verdicts), [("2024-01", 4, 2, 0.5, 1, 2.0)]
    )


def test_lockout_requires_three_false_declines_and_reports_cause(spark):
    def make_declines(card_id: int, *statuses: str) -> list[tuple]:
        return [
            (card_id, 10 + i, status, "too_fast")
            for i, status in enumerate(statuses or ["genuine"] * 3)
        ]

    rows = [
        (1, 0, "fraud", None),
        *make_declines(1),
        (2, 59, "genuine", None),
        *make_declines(2),
    ]
    rows += [(3, 0, "genuine", None), *make_declines(3)]
    rows += [(4, 0, "genuine", None), *make_declines(4, "genuine", "fraud", "genuine")]
    expected = [
        (1, 1, at(0), 3, 9.0, at(12), "approved_fraud"),
        (2, 5, at(59), 3, 21.0, at(12), "dated_ahead"),
        (3, 9, at(0), 3, 33.0, at(12), "distance"),
    ]
    assert_rows(travel.find_speed_lockouts(make_verdicts(spark, *rows)), expected)


def test_detection_delay_uses_first_alert_or_is_null_if_undetected(spark):
    rows = [
        (1, 0, "fraud", None),
        (1, 9, "fraud", "over_limit"),
        (1, 5, "fraud", "too_fast"),
    ]
    verdicts = make_verdicts(
        spark, *rows, (1, 20, "genuine", "low_score"), (1, 30, "fraud", None)
    )
    clean_df = verdicts.selectExpr(
        "seq", "card_id", "amount", "txn_ts", "status AS label"
    )
    expected = [(1, 1, 3, "too_fast", 300, 1, 1.0), (1, 2, 1, None, None, 1, 5.0)]
    assert_rows(cards.compute_detection_delays(clean_df, verdicts), expected)
