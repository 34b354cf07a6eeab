from __future__ import annotations

import pytest

from cardscreen import schemas
from cardscreen.cli import main
from cardscreen.expected import load_expected_sql
from cardscreen.store.card_store import CardStore
from tests import edge_cases
from tests.support import assert_matches_sql, assert_rows, frame


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a directory of synthetic source data matching the edge cases."""
    (tmp_path / "history.csv").write_text(
        ",".join(schemas.TRANSACTION) + "\n77,1,5.5,01001,2,1-1-2024 0:0:0,GENUINE\n"
    )
    edge_cases.directory(spark).drop("located").write.csv(str(tmp_path / "postcodes"))
    cards_df = edge_cases.profiles(spark).selectExpr(
        "*", "card_id AS member_id", "credit_score AS score"
    )
    cards_df.select("card_id", "member_id", "postcode").write.parquet(
        str(tmp_path / "card_member.parquet")
    )
    cards_df.select("member_id", "score", "ucl").write.parquet(
        str(tmp_path / "member_score.parquet")
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_pipeline_runs_end_to_end_and_resumes_without_reloading(spark, tmp_path, run):
    source_args = "--history @/history.csv --postcodes @/postcodes --export @"
    for batch_filter in ("seq <= 12", "seq > 12"):
        edge_cases.messages(spark).filter(batch_filter).write.parquet(
            str(tmp_path / "topic"), mode="append"
        )
        run(
            f"run --store @/store {source_args} --format parquet --option path=@/topic --checkpoint @/progress"
        )
    store = CardStore(spark, str(tmp_path / "store"))
    assert_rows(
        store.audit_log.read().select("seq", "outcome", "reason"), edge_cases.VERDICTS
    )
    statuses_df = (
        store.card_transactions.read()
        .filter("card_id IN (1, 77, 99)")
        .select("card_id", "status")
    )
    assert_rows(statuses_df, [(1, "genuine"), (77, "GENUINE"), (99, "fraud")])


def test_steps_run_individually_with_custom_thresholds(spark, tmp_path, run, capsys):
    edge_cases.messages(spark).write.parquet(str(tmp_path / "messages"))
    run("load-history --store @/store --history @/history.csv --expected-rows 1")
    run("load-postcodes --store @/store --postcodes @/postcodes")
    run("import-members --store @/store --export @ --table card_member")
    run("import-scores --store @/store --export @ --table member_score")
    run("build-lookup --store @/store")
    for _ in range(2):
        run(
            "screen-batch --store @/store --messages @/messages --name monday --min-score 100"
        )
    assert CardStore(spark, str(tmp_path / "store")).audit_log.read().count() == len(
        edge_cases.CASES
    )
    capsys.readouterr()
    run("show --store @/store card_lookup 3")
    assert "01-02-2024 10:00:00" in capsys.readouterr().out


def test_streaming_commands_write_output_tables(spark, tmp_path, run):
    store = CardStore(spark, str(tmp_path / "store"))
    store.card_lookup.upsert_rows(edge_cases.profiles(spark))
    store.postcode_directory.replace(edge_cases.directory(spark))
    edge_cases.messages(spark).write.parquet(str(tmp_path / "topic"))
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "late.csv").write_text((tmp_path / "history.csv").read_text())
    topic_args = "--format parquet --option path=@/topic"
    run(
        f"screen-stream --store @/store {topic_args} --checkpoint @/screening --monitor hourly --monitor streaks"
    )
    run(f"watch health --output @/store {topic_args} --checkpoint @/watching")
    run(f"tap {topic_args} --checkpoint @/tapping")
    run("merge-files --store @/store --inbox @/inbox --checkpoint @/merging")
    for table in ("hourly_verdicts", "feed_health"):
        assert_rows(
            store.folder.table(table).read().groupBy().sum("messages"),
            [(len(edge_cases.CASES),)],
        )
    assert_rows(
        store.card_transactions.read().filter("card_id = 77").select("amount"), [(5.5,)]
    )


def test_refreshes_seeds_patches_and_compacts_card_lookup(spark, tmp_path, run):
    def write_parquet(name: str, schema: str, row: tuple) -> None:
        frame(spark, schema, [row]).write.parquet(str(tmp_path / f"{name}.parquet"))

    lookup = CardStore(spark, str(tmp_path / "store")).card_lookup
    write_parquet(
        "later", "seq BIGINT, member_id BIGINT, score INT, ucl DOUBLE", (1, 1, 777, 5.0)
    )
    write_parquet(
        "writes",
        "seq BIGINT, card_id BIGINT, written ARRAY<STRING>, ucl DOUBLE",
        (1, 1, ["ucl"], 9.0),
    )
    transaction = (1, 1, 1, 1.0, "10001", 1, "02-01-2024 10:00:00", "GENUINE")
    write_parquet(
        "txn_history", schemas.to_ddl(schemas.EXTRACTS["txn_history"]), transaction
    )
    run("create-tables --store @/store")
    run(
        "refresh-lookup --store @/store --export @ --member-table card_member --score-table member_score"
    )
    run("seed-positions --store @/store --data @")
    run("refresh-lookup --store @/store --export @ --score-table later --order seq")
    assert_rows(
        lookup.fetch([1]), [(1, True, 777, 5.0, "10001", "02-01-2024 10:00:00")]
    )
    run("patch-lookup --store @/store --writes @/writes.parquet --name monday")
    run("compact --store @/store card_lookup")
    assert_rows(
        lookup.fetch([1]), [(1, True, 777, 9.0, "10001", "02-01-2024 10:00:00")]
    )


@pytest.mark.parametrize(
    "command",
    ["merge-partitions --partitions 2 --screen --drain z", "screen-live --writes @/w"],
)
def test_alternative_screening_commands_produce_same_verdicts(
    spark, tmp_path, run, command
):
    store = CardStore(spark, str(tmp_path / "store"))
    store.card_lookup.upsert_rows(edge_cases.profiles(spark))
    store.postcode_directory.replace(edge_cases.directory(spark))
    columns = [
        "int(seq % 2) AS topic_partition",
        "seq DIV 2 AS partition_offset",
        "timestamp(seq) AS arrived_at",
    ]
    edge_cases.messages(spark).selectExpr("seq", "payload", *columns).write.parquet(
        str(tmp_path / "topic")
    )
    (tmp_path / "w").mkdir()
    run(
        f"{command} --store @/store --format parquet --option path=@/topic --checkpoint @/progress"
    )
    assert_rows(
        store.audit_log.read().select("seq", "outcome", "reason"), edge_cases.VERDICTS
    )


def test_query_returns_same_rows_from_archive_only(spark, odd_folder, tmp_path, run):
    run(f"archive-history --data {odd_folder} --output @/kept")
    run(
        "query double_charges --data @/nothing --archive @/kept/history_archive --output @/charges"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "charges")),
        load_expected_sql("double_charges"),
        odd_folder,
    )


def test_query_writes_result_to_parquet(spark, odd_folder, tmp_path):
    main(
        [
            "query",
            "audit_lookup_drift",
            "--data",
            odd_folder,
            "--output",
            str(tmp_path / "drift"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "drift")),
        load_expected_sql("audit_lookup_drift"),
        odd_folder,
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "fraud_rings: Rings of cards and terminals" in capsys.readouterr().out
