"""Tests for streaming jobs on a topic with partition lag, duplicate delivery and only per-partition offsets."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from cardscreen import schemas
from cardscreen.expected import load_expected_sql
from cardscreen.plans.screening import Screener
from cardscreen.sources.messages import from_kafka_records
from cardscreen.sources.replay import replay
from cardscreen.store.card_store import CardStore
from cardscreen.store.daily import DailyTable
from cardscreen.store.folder import Folder
from cardscreen.store.table import SiftedTable
from cardscreen.streaming import activity, changing_limits, feed, low_scores, queries
from cardscreen.streaming.partitions import PartitionMerger
from cardscreen.streaming.runner import StreamRun
from cardscreen.streaming.screening import score_stream
from tests import edge_cases
from tests.support import assert_rows, data_folder, frame, run_sql


def hour(epoch_hours: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(hours=epoch_hours)


def messages(spark, *rows: tuple[int, float, int]) -> DataFrame:
    """Build on-time, low-value transaction messages for one member and terminal from (seq, hour, card_id) tuples."""
    fields = {"member_id": 1, "pos_id": 1, "amount": 1.5}
    payloads = [
        {
            **fields,
            "card_id": card_id,
            "transaction_dt": f"{hour(hours):%d-%m-%Y %H:%M:%S}",
        }
        for _, hours, card_id in rows
    ]
    raw_rows = [
        (seq, 0, hour(hours), json.dumps(payload).encode())
        for (seq, hours, _), payload in zip(rows, payloads)
    ]
    return frame(spark, schemas.to_ddl(schemas.RAW_MESSAGE), raw_rows)


def deliver(df: DataFrame, source_dir) -> DataFrame:
    df.coalesce(1).write.parquet(str(source_dir), mode="append")
    return df.sparkSession.readStream.schema(df.schema).parquet(str(source_dir))


@pytest.fixture
def days_read(monkeypatch) -> set[int]:
    """Record the day partitions read from any ``DailyTable``."""
    days, original_read = set(), DailyTable.read

    def read_spy(*args):
        df = original_read(*args)
        days.update(
            int(path.split("/day=")[1].split("/")[0])
            for path in df.inputFiles()
            if "/day=" in path
        )
        return df

    monkeypatch.setattr(DailyTable, "read", read_spy)
    return days


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (feed.drop_resent_messages, ["seq"], [(seq,) for seq in (0, 1, 2, 3, 5, 6)]),
        (activity.alert_on_velocity, ["card_id", "messages"], [(1, 3), (1, 3)]),
        (
            activity.alert_on_card_testing,
            ["probe_cards", "probes", "messages"],
            [(4, 6, 6)],
        ),
    ],
)
def test_lagging_partition_loses_no_data_regardless_of_batch_boundaries(
    spark, harsh, tmp_path, job, columns, expected
):
    rows = [
        (0, 27, 9),
        (1, 500, 9),
        *((seq, 1, card_id) for seq, card_id in enumerate([1, 2, 1, 3, 4, 1], start=2)),
    ]
    for stream in (
        deliver(messages(spark, *rows), tmp_path / "whole"),
        replay(messages(harsh, *rows)),
    ):
        session = stream.sparkSession
        assert_rows(
            job(stream, Folder.at(session), StreamRun.temporary(session))
            .result()
            .select(columns),
            expected,
        )

    output = Folder.at(spark)
    run = StreamRun.temporary(spark)
    for batch_rows in (rows[:4], rows[4:]):
        resumed_df = job(
            deliver(messages(spark, *batch_rows), tmp_path / "resumed"), output, run
        ).result()
    assert_rows(resumed_df.select(columns), expected)


def test_kafka_records_with_per_partition_offsets_are_screened_in_arrival_order(harsh):
    folder = data_folder("sf0.001")
    context = queries.ReplayContext(harsh, folder)
    offset = (
        row_number()
        .over(Window.partitionBy("topic_partition").orderBy("seq"))
        .cast("long")
    )
    records_df = context.messages.select(
        "topic_partition", offset, "arrived_at", "payload"
    )
    kafka_stream = replay(
        records_df.toDF("partition", "offset", "timestamp", "value"), "timestamp"
    )
    raw_stream, screener = context.screening(lambda: from_kafka_records(kafka_stream))
    score_stream(raw_stream, screener, context.run).awaitTermination()
    columns = ["card_id", "transaction_dt", "amount", "reason"]
    audit_df = screener.store.audit_log.read()
    assert_rows(
        audit_df.select(columns),
        run_sql(load_expected_sql("screen_stream"), folder).select(columns),
    )
    assert audit_df.select("seq").distinct().count() == audit_df.count()


def test_merger_waits_for_slowest_partition_and_emits_records_exactly_once(
    spark, tmp_path
):
    output = Folder.at(spark)
    run = StreamRun.temporary(spark)

    def merge_batch(*rows: tuple[int, int, float]) -> list[tuple]:
        records = [
            (partition, offset, hour(hours), b'{"card_id": 1}')
            for partition, offset, hours in rows
        ]
        stream = deliver(
            frame(spark, schemas.to_ddl(schemas.TOPIC_RECORD), records), tmp_path
        )
        ordered_rows = (
            PartitionMerger(output, [0, 1])
            .start(stream, run)
            .result()
            .orderBy("seq")
            .collect()
        )
        assert [(row.seq, row.card_turn) for row in ordered_rows] == [
            (n, n + 1) for n in range(len(ordered_rows))
        ]
        return [(row.topic_partition, row.partition_offset) for row in ordered_rows]

    assert merge_batch((1, 0, 5), (1, 1, 2), (1, 2, 90)) == []
    assert merge_batch((0, 0, 3), (0, 1, 5), (1, 1, 2)) == [(0, 0), (0, 1)]
    expected_before_drain = [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (0, 3)]
    assert (
        merge_batch((0, 1, 5), (0, 2, 1), (0, 3, 60), (0, 3, 60))
        == expected_before_drain
    )
    PartitionMerger(output, [0, 1]).drain("end")
    assert merge_batch((1, 2, 90)) == [*expected_before_drain, (1, 2)]


def test_late_score_update_prunes_day_partitions(spark, tmp_path, days_read):
    output = Folder.at(spark)
    run = StreamRun.temporary(spark)

    def run_join(messages_df: DataFrame, *updates: tuple) -> DataFrame:
        scores = deliver(
            frame(spark, schemas.to_ddl(schemas.EXTRACTS["score_updates"]), updates),
            tmp_path / "scores",
        )
        job = low_scores.match_spend_after_low_score(
            deliver(messages_df, tmp_path / "topic"), scores, output, run
        )
        return job.result().select("update_seq", "message_seq")

    assert_rows(
        run_join(messages(spark, *((day, 24 * day + 1, 1) for day in range(8)))), []
    )
    assert_rows(
        run_join(messages(spark), (7, hour(24 * 3 + 2), 1, 100, None)), [(7, 4)]
    )
    assert days_read == {2, 3, 4}


def test_fetches_stored_messages_only_for_members_with_score_updates(
    spark, tmp_path, monkeypatch
):
    output = Folder.at(spark)
    run = StreamRun.temporary(spark)
    original_match = low_scores._match
    fetched_seqs = set()

    def match_spy(messages_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        fetched_seqs.update(row.message_seq for row in messages_df.collect())
        return original_match(messages_df, updates_df)

    def run_join(messages_df: DataFrame, *updates: tuple) -> DataFrame:
        fetched_seqs.clear()
        scores = deliver(
            frame(spark, schemas.to_ddl(schemas.EXTRACTS["score_updates"]), updates),
            tmp_path / "scores",
        )
        job = low_scores.match_spend_after_low_score(
            deliver(messages_df, tmp_path / "topic"), scores, output, run
        )
        return job.result().select("update_seq", "message_seq")

    monkeypatch.setattr(low_scores, "_match", match_spy)
    assert_rows(
        run_join(messages(spark, (0, 1, 1), (1, 25, 1)), (7, hour(20), 1, 100, None)),
        [(7, 1)],
    )
    assert_rows(run_join(messages(spark, (2, 26, 1))), [(7, 1), (7, 2)])
    assert fetched_seqs == {2}


def test_rereads_historical_profile_writes_only_for_late_messages(
    spark, tmp_path, days_read
):
    screener = Screener(
        CardStore.temporary(spark, edge_cases.profiles(spark)),
        edge_cases.directory(spark),
    )
    output = Folder.at(spark)
    run = StreamRun.temporary(spark)

    def screen_and_get_ucl(seq: int, day: int, *write_days: int) -> float:
        rows = [
            (n, hour(24 * n), ["ucl"], 1, None, float(n), None, None)
            for n in write_days
        ]
        writes_df = frame(
            spark, schemas.to_ddl(schemas.EXTRACTS["lookup_writes"]), rows
        )
        stream = deliver(
            changing_limits.combine_feeds(
                messages(spark, (seq, 24 * day + 1, 1)), writes_df
            ),
            tmp_path,
        )
        days_read.clear()
        changing_limits.screen_with_live_profiles(
            stream, screener, output, run
        ).awaitTermination()
        return screener.store.audit_log.read().filter(col("seq") == seq).first().ucl

    assert screen_and_get_ucl(0, 9, 1, 3, 5, 11) == 5
    assert screen_and_get_ucl(1, 10) == 5 and not days_read
    assert screen_and_get_ucl(2, 11) == 11 and days_read == {11}
    assert screen_and_get_ucl(3, 4) == 3 and days_read == {1, 3}


def test_replay_splits_same_hour_writes_across_files(harsh):
    rows = [(seq, hour(0), ["ucl"], 1, None, 1.0, None, None) for seq in range(300)]
    writes_df = frame(harsh, schemas.to_ddl(schemas.EXTRACTS["lookup_writes"]), rows)
    batch_sizes = []
    stream = changing_limits.replay_with_writes(messages(harsh, (0, 1, 1)), writes_df)
    StreamRun.temporary(harsh).for_each_batch(
        stream, lambda df, _: batch_sizes.append(df.count())
    ).awaitTermination()
    assert sum(batch_sizes) == 301 and max(batch_sizes) < 150


def test_model_scoring_does_not_scan_member_tables_per_batch(spark, monkeypatch):
    scanned_files = set()
    original_append = SiftedTable.append

    def append_spy(table, rows, *args):
        scanned_files.update(rows.inputFiles())
        return original_append(table, rows, *args)

    monkeypatch.setattr(SiftedTable, "append", append_spy)
    queries.stream_model_scoring(spark, data_folder("sf0.001"))
    assert scanned_files and not any("sf0.001" in path for path in scanned_files)
