from __future__ import annotations

import logging
import os
import uuid

import pytest

from cardscreen import schemas
from cardscreen.dataset import Dataset
from cardscreen.expected import load_expected_sql
from cardscreen.plans import ingest
from cardscreen.sources.relational import JdbcDatabase, ParquetExport
from cardscreen.store.card_store import CardStore
from tests.support import assert_matches_sql, assert_rows, frame


@pytest.fixture
def database(spark) -> JdbcDatabase:
    """Return an empty in-memory Derby database embedded in Spark's JVM."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return JdbcDatabase(
        f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true", connections=3
    )


def test_load_history_keeps_last_row_per_key_and_reconciles_row_counts(
    spark, tmp_path, caplog
):
    lines = [
        "1,5,10,01001,7,09-01-2024 10:00:00,GENUINE",
        ",5,1,,,,",
        "1,,20,,7,01-01-2024 10:00:00,",
        ",5,1,,,,",
    ]
    (tmp_path / "history.csv").write_text(
        "\n".join([",".join(schemas.TRANSACTION), *lines])
    )
    store = CardStore.temporary(spark)
    tables = store.card_transactions, store.rows_without_card
    with caplog.at_level(logging.WARNING):
        reports = [
            ingest.load_history(str(tmp_path), *tables, expected_rows)
            for expected_rows in (4, 5)
        ]
    assert (
        reports
        == [ingest.LoadReport(rows_read=4, rows_without_key=2, rows_overwritten=1)] * 2
    )
    assert len(caplog.records) == 1 and "expected 5" in caplog.text
    assert_rows(
        store.card_transactions.read(),
        [(1, None, 20.0, None, 7, "01-01-2024 10:00:00", None)],
    )
    assert_rows(store.rows_without_card.read().select("member_id", "copies"), [(5, 2)])


def test_load_postcodes_keeps_leading_zeros_and_first_row_per_postcode(spark, tmp_path):
    (tmp_path / "postcodes.csv").write_text(
        '1001,1.5,2.5,"A, B",\n01001,9,9,Later,X\n00002,NaN,1,C,D\n,1,1,E,F\n'
    )
    postcodes_df = ingest.load_postcodes(CardStore.temporary(spark), str(tmp_path))
    assert_rows(
        postcodes_df,
        [
            ("01001", 1.5, 2.5, "A, B", None, True),
            ("00002", None, None, "C", "D", False),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("town", ["A\rB", "A\r\nB"])
def test_load_postcodes_preserves_line_break_in_first_row_without_dropping_rows(
    spark, tmp_path, line_end, town
):
    (tmp_path / "postcodes.csv").write_bytes(
        line_end.join([f'1,1,1,"{town}",X', "2,2,2,C,Y", ""]).encode()
    )
    postcodes_df = ingest.load_postcodes(
        CardStore.temporary(spark), str(tmp_path), multiline=True, line_end=line_end
    )
    assert_rows(
        postcodes_df.select("postcode", "town", "area"),
        [("00001", town, "X"), ("00002", "C", "Y")],
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_load_postcodes_accepts_crlf_line_endings(spark, tmp_path, multiline):
    (tmp_path / "postcodes.csv").write_bytes(b"1,1,1,A,X\r\n2,2,2,C,Y\r\n")
    postcodes_df = ingest.load_postcodes(
        CardStore.temporary(spark), str(tmp_path), multiline
    )
    assert_rows(
        postcodes_df.select("postcode", "area"), [("00001", "X"), ("00002", "Y")]
    )


def test_imports_members_and_updates_verbatim_over_jdbc(spark, odd_folder, database):
    for table in ("card_member", "member_updates"):
        Dataset(spark, odd_folder).table(table).write.jdbc(database.url, table)
    assert (
        database.read_table(spark, "card_member", "card_id").rdd.getNumPartitions() == 3
    )
    store = CardStore.temporary(spark)
    ingest.import_members(store, database, "card_member")
    for _ in range(2):
        ingest.import_members(store, database, "member_updates", order="seq")
    assert_matches_sql(
        store.card_member.read(), load_expected_sql("current_members"), odd_folder
    )


def test_import_members_preserves_undeclared_columns_and_accepts_empty_tables(
    spark, database
):
    cards_df = frame(spark, "CARD_ID BIGINT, BRANCH INT", [(1, 44)])
    cards_df.write.jdbc(database.url, "cards")
    cards_df.limit(0).write.jdbc(database.url, "no_cards")
    store = CardStore.temporary(spark)
    store.card_member.create(schemas.CARD_MEMBER)
    assert ingest.import_members(store, database, "no_cards") == ingest.LoadReport(
        0, 0, 0
    )
    ingest.import_members(store, database, "cards")
    assert_rows(
        store.card_member.read().select("card_id", "member_id", "branch"),
        [(1, None, 44)],
    )


def test_jdbc_repr_omits_credentials():
    # The URL and password are dummy values.
    database = JdbcDatabase(
        "jdbc:x://db.invalid?password=opensesame", {"password": "opensesame"}
    )
    assert "opensesame" not in repr(database)


def test_import_scores_upserts_latest_scores(spark, odd_folder):
    store = CardStore.temporary(spark)
    ingest.import_scores(store, ParquetExport(odd_folder), "member_score")
    ingest.import_scores(store, ParquetExport(odd_folder), "score_updates", order="seq")
    assert_matches_sql(
        store.member_score.read(), load_expected_sql("current_scores"), odd_folder
    )
