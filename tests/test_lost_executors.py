"""Tests that jobs return the same results when shuffle output and cached blocks are lost mid-run."""

from __future__ import annotations

from cardscreen.catalog import QUERIES
from cardscreen.expected import load_expected_sql
from cardscreen.session import run_concurrently
from tests.support import assert_matches_sql

QUERY_NAMES = (
    "screen_batch",
    "screen_stream",
    "stream_dedup_messages",
    "amount_drift",
    "fraud_rings",
    "daily_review_queue",
)


def test_results_are_unchanged_after_executor_loss(harsh, odd_folder, losses):
    def make_check(name: str):
        return lambda: assert_matches_sql(
            QUERIES[name](harsh, odd_folder), load_expected_sql(name), odd_folder
        )

    run_concurrently(harsh, *map(make_check, QUERY_NAMES))
    tracker = harsh.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup()))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(
        stage.currentAttemptId for stage in stages
    ), "no stage had to be run again"
