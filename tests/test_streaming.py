from __future__ import annotations

import json
import math
import random
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from cardscreen import schemas
from cardscreen.expected import load_expected_sql
from cardscreen.plans.screening import Screener
from cardscreen.session import run_concurrently
from cardscreen.sources.csv_files import read_line_stream
from cardscreen.sources.messages import read_stored_messages, read_transaction_stream
from cardscreen.sources.replay import replay
from cardscreen.store.card_store import CardStore
from cardscreen.store.folder import Folder
from cardscreen.store.keyed import KeyedTable
from cardscreen.store.table import Log, SiftedTable, Table
from cardscreen.streaming import activity, queries, summaries
from cardscreen.streaming.history_files import merge_delivered_files
from cardscreen.streaming.runner import StreamRun
from cardscreen.streaming.screening import score_stream
from tests import brute_force, edge_cases
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_folder,
    expected_records,
    frame,
)

NOON = datetime(2024, 3, 1, 12)


class Topic:
    """A folder that stands in for the topic, with a checkpoint from which a job resumes after every delivery."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.path = str(folder / "topic")
        self.run = StreamRun(str(folder / "checkpoint"))

    def deliver(self, messages: DataFrame) -> DataFrame:
        messages.write.parquet(self.path, mode="append")
        return read_transaction_stream(self.spark, "parquet", {"path": self.path})


@pytest.fixture
def topic(spark, tmp_path) -> Topic:
    return Topic(spark, tmp_path)


@pytest.fixture
def screener(spark) -> Screener:
    return Screener(
        CardStore.temporary(spark, edge_cases.profiles(spark)),
        edge_cases.directory(spark),
    )


def create_raw_messages_df(spark, payloads: list[dict]) -> DataFrame:
    arrival = NOON.replace(hour=23, tzinfo=timezone.utc)
    rows = [
        (seq, 0, arrival, json.dumps(fields).encode())
        for seq, fields in enumerate(payloads)
    ]
    return frame(spark, schemas.to_ddl(schemas.RAW_MESSAGE), rows)


def assert_adaptive_limits(spark, folder):
    expected = brute_force.screen(
        expected_records("message_inputs", folder), adaptive=True
    )
    assert_rows(
        queries.stream_adaptive_ucl(spark, folder).select("seq", "ucl_used", "reason"),
        expected,
    )


def test_positions_survive_a_stop_and_the_raw_copy_reads_back(
    spark, topic, screener, tmp_path
):
    messages = edge_cases.messages(spark)
    copy = Log(spark, str(tmp_path / "copy"))
    for portion in ("seq <= 12", "seq > 12"):
        score_stream(
            topic.deliver(messages.filter(portion)), screener, topic.run, raw_copy=copy
        ).awaitTermination()
    store = screener.store
    assert_rows(
        store.audit_log.read().select("seq", "outcome", "reason"), edge_cases.VERDICTS
    )
    assert_rows(
        store.card_lookup.read().filter("card_id = 5"),
        [(5, 500, 1000.0, "10001", "01-02-2024 10:30:00")],
    )
    last = (5, 11, 10.0, "10001", 22, "01-02-2024 09:00:00", "fraud")
    assert_rows(store.card_transactions.read().filter("card_id = 5"), [last])
    assert_rows(read_stored_messages(spark, copy.path), messages)


def test_a_new_limit_applies_to_the_next_batch_of_a_running_query(
    spark, topic, screener
):
    messages = edge_cases.messages(spark).coalesce(1)
    stream = topic.deliver(messages.filter("seq = 0"))
    query = score_stream(
        stream, screener, StreamRun(topic.run.checkpoint, "0 seconds"), status_only=True
    )
    try:
        query.processAllAvailable()
        screener.store.card_lookup.upsert_columns(
            frame(spark, "card_id BIGINT, ucl DOUBLE", [(1, 5.0)]), ["ucl"]
        )
        topic.deliver(messages.filter("seq = 2"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        screener.store.audit_log.read().select("seq", "reason"),
        [(0, None), (2, "over_limit")],
    )
    assert_rows(
        screener.store.card_transactions.read().select("card_id", "status"),
        [(1, "fraud")],
    )


def test_jobs_stay_exact_when_they_fail_after_every_single_write(
    spark, odd_folder, monkeypatch
):
    start, failures = StreamRun.start, []

    def failing(append: Callable) -> Callable:
        def append_and_fail(table, rows, name=None, **options):
            written = append(table, rows, name, **options)
            if written and name:
                failures.append(name)
                raise OSError("made-up outage")
            return written

        return append_and_fail

    def restart_until_done(run, stream, sink):
        while True:
            query = start(run, stream, sink)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as error:
                assert "made-up outage" in str(error)

    for kind in (Table, Log):
        monkeypatch.setattr(kind, "append", failing(kind.append))
    monkeypatch.setattr(StreamRun, "start", restart_until_done)

    def check(query: Callable) -> Callable:
        return lambda: assert_matches_sql(
            query(spark, odd_folder), load_expected_sql(query.__name__), odd_folder
        )

    run_concurrently(
        spark,
        check(queries.screen_stream),
        check(queries.stream_fraud_streak_alerts),
        check(queries.stream_hourly_verdicts),
        check(queries.stream_screen_live_lookup),
        check(queries.stream_dedup_messages),
        check(queries.stream_velocity_alerts),
        check(queries.stream_card_testing_alerts),
        check(queries.stream_card_sessions),
        check(queries.stream_spend_after_low_score),
        lambda: assert_adaptive_limits(spark, odd_folder),
    )
    assert len(failures) >= 40


def test_adaptive_limits_match_a_plain_loop_across_blocks_and_batches(harsh):
    assert_adaptive_limits(harsh, data_folder("sf0.001"))


def test_a_late_message_joins_two_sessions(spark, topic, tmp_path):
    def deliver(*seconds: int) -> DataFrame:
        times = [
            f"{NOON + timedelta(seconds=second):%d-%m-%Y %H:%M:%S}"
            for second in seconds
        ]
        messages = create_raw_messages_df(
            spark,
            [{"card_id": 1, "amount": 1, "transaction_dt": time} for time in times],
        )
        job = activity.track_sessions(
            topic.deliver(messages), Folder(spark, str(tmp_path)), topic.run
        )
        return job.result().select("start_ts", "messages")

    assert_rows(deliver(0, 3600), [(NOON, 1), (NOON + timedelta(hours=1), 1)])
    assert_rows(
        deliver(0, 1800, 5401), [(NOON, 4), (NOON + timedelta(seconds=5401), 1)]
    )
    assert_rows(deliver(-1, 5400), [(NOON - timedelta(seconds=1), 7)])


def test_a_file_that_comes_late_does_not_displace_a_newer_line(spark, tmp_path):
    inbox = tmp_path / "inbox"
    run = StreamRun(str(tmp_path / "checkpoint"))
    inbox.mkdir()
    parsed = SiftedTable(spark, str(tmp_path / "parsed"), raw="line_text")
    target = KeyedTable(spark, str(tmp_path / "cards"), "card_id")
    deliveries = {
        "day2.csv": [
            ",".join(schemas.TRANSACTION),
            "1,,1,,,,",
            "1,,2,,,,",
            "too,short",
        ],
        "day1.csv": [",".join(reversed(schemas.TRANSACTION)), ",,,,3,,1", ",,,,4,,2"],
    }
    for name, lines in deliveries.items():
        (inbox / name).write_text("\n".join(lines))
        merge_delivered_files(
            read_line_stream(spark, str(inbox)), parsed, target, run
        ).awaitTermination()
    merged = target.read().select(
        "card_id", "amount", substring_index("file_name", "/", -1)
    )
    assert_rows(merged, [(1, 2.0, "day2.csv"), (2, 4.0, "day1.csv")])
    assert_rows(
        parsed.quarantine().select("line_text", "problem"), [("too,short", "malformed")]
    )


def test_frequent_ids_stay_within_their_error_in_a_summary_far_smaller_than_the_ids(
    harsh, tmp_path
):
    chance = random.Random(0)
    cards = sorted(int(chance.paretovariate(0.25)) % 10**9 for _ in range(3000))
    payloads = [
        {"card_id": card, "pos_id": at if at % 2 else None}
        for at, card in enumerate(cards)
    ]
    stream = replay(create_raw_messages_df(harsh, payloads))
    output = Folder(harsh, str(tmp_path))
    summaries.track_heavy_keys(
        stream, output, StreamRun.temporary(harsh), counters=50
    ).result()

    kept = {
        (row.key_kind, row.key_id): row["count"]
        for row in output.table("frequent_ids").read().collect()
    }
    assert len(set(cards)) > 500 and len(kept) <= 102
    assert (kept["card", None], kept["terminal", None]) == (3000, 1500)
    assert all(
        0 <= count - kept.get(("card", card), 0) <= 3000 / 50
        for card, count in Counter(cards).items()
    )


def test_heavy_keys_are_all_found_and_light_ones_are_not(spark, any_folder):
    found = queries.approx_heavy_keys(spark, any_folder).collect()
    messages = expected_records("typed_messages", any_folder)
    for kind, column in (("card", "card_id"), ("terminal", "pos_id")):
        counts = Counter(row[column] for row in messages if row[column] is not None)
        total, estimates = counts.total(), {
            row.key_id: row for row in found if row.key_kind == kind
        }
        assert {key for key, count in counts.items() if count >= total / 1000} <= set(
            estimates
        )
        for key, row in estimates.items():
            assert row.total == total and counts[key] >= total / 2000
            assert abs(row.approx_messages - counts[key]) <= math.ceil(total / 4000)


def test_first_visits_are_never_invented_and_rarely_missed(spark, any_folder):
    history = expected_records("clean_history", any_folder)
    messages = expected_records("typed_messages", any_folder)
    known = {
        (row["card_id"], row["pos_id"]) for row in history if row["label"] == "genuine"
    }
    rows = queries.approx_first_visit_check(spark, any_folder).collect()
    visits = [
        message["seq"]
        for message in messages
        if None not in (message["card_id"], message["pos_id"])
    ]
    assert sorted(row.seq for row in rows) == sorted(visits)
    answers = {((row.card_id, row.pos_id), row.seen_before) for row in rows}
    assert all(seen for pair, seen in answers if pair in known)
    unknown = [seen for pair, seen in answers if pair not in known]
    assert sum(unknown) <= 0.02 * len(unknown)
