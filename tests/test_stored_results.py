"""Tests for the data that batch jobs persist to their tables, beyond the rows they return."""

from __future__ import annotations

import pytest

from cardscreen import schemas
from cardscreen.analytics.queries import daily_review_queue
from cardscreen.dataset import Dataset
from cardscreen.expected import load_expected_sql
from cardscreen.functions.times import parse_time
from cardscreen.plans import archive, profiles, queries
from cardscreen.plans.screening import split_into_batches
from cardscreen.store.card_store import CardStore
from cardscreen.store.folder import Folder
from cardscreen.store.table import Table
from tests import edge_cases
from tests.support import assert_matches_sql, assert_rows, expected_records, frame


def test_build_lookup_raises_without_control_limits(spark):
    store = CardStore.temporary(spark)
    store.card_member.create(schemas.CARD_MEMBER)
    store.member_score.upsert_rows(
        frame(spark, "member_id BIGINT, credit_score INT", [(1, 500)])
    )
    with pytest.raises(ValueError, match="ucl"):
        profiles.build_lookup(store)


def test_refresh_lookup_preserves_positions_and_orphaned_rows(spark):
    store = CardStore.temporary(
        spark, edge_cases.profiles(spark).filter("card_id IN (1, 4)")
    )
    rows = [
        (1, "changed", 650, None),
        (4, "orphaned", None, None),
        (9, "added", 300, 5.0),
    ]
    changes = frame(
        spark, "card_id BIGINT, change_kind STRING, new_score INT, new_ucl DOUBLE", rows
    )
    profiles.refresh_lookup(store.card_lookup, changes)
    expected = [
        (1, 650, None, "90001", ""),
        (4, 500, 1000.0, "90001", ""),
        (9, 300, 5.0, None, None),
    ]
    assert_rows(store.card_lookup.read(), expected)


def test_seeding_stores_positions_and_preserves_limits(harsh, odd_folder):
    dataset = Dataset(harsh, odd_folder)
    table = CardStore.temporary(harsh, dataset.table("card_lookup")).card_lookup
    positions = profiles.seed_positions(table, dataset.clean())
    assert_rows(
        table.read().select("card_id", "postcode", parse_time("transaction_dt")),
        positions.drop("origin"),
    )
    assert_rows(
        *(
            df.select("card_id", "credit_score", "ucl")
            for df in (table.read(), dataset.table("card_lookup"))
        )
    )


def test_archive_is_idempotent_lossless_and_partitioned_by_month(
    spark, odd_folder, tmp_path
):
    history = Dataset(spark, odd_folder).table("txn_history")
    archive_table = Table(spark, str(tmp_path / "archive"))
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        archive.archive_history(history, archive_table, quarantine)
    assert_matches_sql(
        archive_table.read(), load_expected_sql("clean_history"), odd_folder
    )
    assert_rows(
        archive_table.read().select("seq").union(quarantine.read().select("seq")),
        history.select("seq"),
    )
    assert {row.reason for row in quarantine.read().collect()} == {
        "no_card",
        "bad_amount",
        "bad_timestamp",
        "repeat",
    }
    expected_partitions = {
        f"txn_month={row['txn_month']}"
        for row in expected_records("clean_history", odd_folder)
    }
    assert {
        path.name for path in tmp_path.glob("archive/*/txn_month=*")
    } == expected_partitions


def test_replaying_old_write_batch_is_noop(spark, odd_folder):
    dataset = Dataset(spark, odd_folder)
    table = CardStore.temporary(spark, dataset.table("card_lookup")).card_lookup
    batches = split_into_batches(dataset.table("lookup_writes"), 4)
    for batch_id in (0, 1, 2, 3, 1):
        profiles.apply_writes(table, batches[batch_id], f"portion-{batch_id}")
    assert_matches_sql(
        table.read(), load_expected_sql("apply_lookup_writes"), odd_folder
    )


def test_skipped_messages_are_quarantined_with_their_payload(
    spark, odd_folder, tmp_path
):
    skipped_df = queries.decode_messages(spark, odd_folder, str(tmp_path)).filter(
        "skipped"
    )
    raw_df = (
        Dataset(spark, odd_folder)
        .table("txn_messages")
        .join(skipped_df, "seq", "left_semi")
    )
    quarantine_df = (
        Folder(spark, str(tmp_path))
        .sifted("decoded_messages", raw="payload")
        .quarantine()
    )
    assert_rows(quarantine_df.select("seq", "payload"), raw_df.select("seq", "payload"))


def test_build_transaction_ledger_is_idempotent(spark, odd_folder, tmp_path):
    for _ in range(2):
        queries.build_transaction_ledger(spark, odd_folder, str(tmp_path))
    ledger = Folder(spark, str(tmp_path)).table("ledger")
    assert_matches_sql(
        ledger.read(), load_expected_sql("build_transaction_ledger"), odd_folder
    )


def test_review_queue_is_partitioned_by_date_and_omits_card_numbers(
    spark, odd_folder, tmp_path
):
    dates = {
        row.review_date
        for row in daily_review_queue(spark, odd_folder, str(tmp_path)).collect()
    }
    assert {path.name for path in tmp_path.glob("*/*/review_date=*")} == {
        f"review_date={day}" for day in dates
    }
    assert "97000000" not in str(
        spark.read.parquet(str(tmp_path / "review_queue")).collect()
    )
