from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, length, lit

from cardscreen import schemas
from cardscreen.store import scratch
from cardscreen.store.card_store import KEYED_TABLES, CardStore
from cardscreen.store.folder import Folder
from cardscreen.store.keyed import KeyedTable
from cardscreen.store.table import Log, SiftedTable, Table
from tests import edge_cases
from tests.support import assert_rows, frame

ROW_SCHEMA = "key INT, a STRING, b INT"


@pytest.mark.parametrize("kind", [Table, Log])
def test_named_write_is_idempotent_across_instances(spark, tmp_path, kind):
    path = str(tmp_path / "odd, [name] {x}*")
    assert kind(spark, path).append(spark.range(2), "batch-1")
    assert not kind(spark, path).append(spark.range(9), "batch-1")
    assert kind(spark, path).append(spark.range(1), "batch-11")
    assert_rows(kind(spark, path).read(), [(0,), (1,), (0,)])


def test_log_read_by_name_excludes_failed_attempt(spark, tmp_path):
    log = Log(spark, str(tmp_path))
    log.append(spark.range(2), "batch-1")
    with pytest.raises(Exception, match="made-up failure"):
        log.append(
            spark.range(1).filter(
                assert_true(col("id") < 0, "made-up failure").isNull()
            ),
            "batch-11",
        )
    assert log.append(spark.range(1), "batch-11")
    assert_rows(Log(spark, str(tmp_path)).read("batch-11"), [(0,)])


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(0, 4, 1, 2).filter(
                assert_true(col("id") < 3, "made-up failure").isNull()
            ),
            "next",
        )
    assert_rows(table.read(), [(0,)])
    assert_rows(table.replace(spark.range(5, 6), "next"), [(5,)])


def test_replace_overwrites_rows_and_keeps_old_snapshot_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    old_snapshot = table.replace(
        frame(spark, ROW_SCHEMA, [(1, "x", 1)]), partition_by=["a"]
    )
    assert_rows(
        table.replace(frame(spark, ROW_SCHEMA, [(2, "y", 2)]), partition_by=["a"]),
        [(2, "y", 2)],
    )
    assert_rows(old_snapshot, [(1, "x", 1)])


def test_missing_table_and_unsafe_write_name_raise(spark, tmp_path):
    table = Table(spark, str(tmp_path / "missing"))
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="name"):
        table.append(spark.range(1), "../elsewhere")


def test_only_quarantine_retains_raw_input(spark, tmp_path):
    table = SiftedTable(spark, str(tmp_path), raw="a")
    table.append(
        frame(spark, ROW_SCHEMA, [(1, "good", 1), (2, "bad", None)]), col("b").isNull()
    )
    assert_rows(table.accepted(), [(1, 1)])
    assert_rows(table.quarantine(), [(2, "bad", None)])


def test_upsert_rows_keeps_latest_row_including_nulls(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.upsert_rows(frame(spark, ROW_SCHEMA, [(1, "old", 1), (2, "kept", 2)]))
    table.upsert_rows(
        frame(
            spark,
            f"{ROW_SCHEMA}, seq INT",
            [(1, None, 5, 9), (1, "early", 6, 8), (None, "x", 7, 7)],
        ),
        "seq",
    )
    assert_rows(table.read(), [(1, None, 5), (2, "kept", 2)])
    assert_rows(
        table.read(only=frame(spark, "key INT", [(2,), (2,), (3,)])), [(2, "kept", 2)]
    )


def test_upsert_columns_preserves_other_columns_and_inserts_new_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.upsert_rows(frame(spark, ROW_SCHEMA, [(1, "old", 1), (2, "old", 2)]))
    table.upsert_columns(frame(spark, ROW_SCHEMA, [(1, None, 9), (3, "new", 9)]), ["a"])
    reopened = KeyedTable(spark, str(tmp_path), "key")
    assert_rows(reopened.read(), [(1, None, 1), (2, "old", 2), (3, "new", None)])
    scanned_df = reopened.scan("key", number="b")
    assert scanned_df.columns == ["key", "number"]
    assert_rows(scanned_df, [(1, 1), (2, 2), (3, None)])


def test_compaction_bounds_read_amplification_and_preserves_idempotency(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "key", compact_after=2)
    table.upsert_rows(frame(spark, ROW_SCHEMA, [(1, "first", 0)]), name="load")
    for i in range(1, 5):
        table.upsert_columns(
            frame(spark, ROW_SCHEMA, [(1, "ignored", i)]), ["b"], name=f"write-{i}"
        )
    table.upsert_rows(frame(spark, ROW_SCHEMA, [(1, "first", 0)]), name="load")
    assert_rows(table.read(), [(1, "first", 4)])
    assert len({path.rsplit("/", 2)[1] for path in table.read().inputFiles()}) <= 2


def test_compaction_preserves_concurrent_writes(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), "key")
    other_writer = KeyedTable(spark, str(tmp_path), "key")
    original_write = Table._write
    table.upsert_rows(frame(spark, ROW_SCHEMA, [(1, "first", 100)]))

    def run_before_next_write(action):
        def patched_write(*args):
            monkeypatch.undo()
            action()
            original_write(*args)

        monkeypatch.setattr(Table, "_write", patched_write)

    run_before_next_write(
        lambda: other_writer.upsert_columns(
            frame(spark, ROW_SCHEMA, [(1, None, 5)]), ["b"]
        )
    )
    table.compact()
    assert_rows(table.read(), [(1, "first", 5)])

    run_before_next_write(
        lambda: (
            table.upsert_rows(frame(spark, ROW_SCHEMA, [(2, "new", 2)])),
            table.compact(),
        )
    )
    other_writer.upsert_columns(frame(spark, ROW_SCHEMA, [(1, "slow", None)]), ["a"])
    assert_rows(table.read(), [(1, "slow", 5), (2, "new", 2)])


def test_small_upserts_keep_part_count_bounded_without_rewriting_base(spark, tmp_path):
    base_df = spark.range(20_000).selectExpr(
        "int(id) AS key", "sha1(string(id)) AS a", "0 AS b"
    )
    table = KeyedTable(spark, str(tmp_path), "key", compact_after=6)
    table.upsert_rows(base_df, name="load")
    KeyedTable(spark, str(tmp_path), "key").upsert_rows(
        frame(spark, ROW_SCHEMA, [(-1, "other", 0)]), name="foreign"
    )
    for i in range(1, 61):
        table.upsert_columns(
            frame(spark, ROW_SCHEMA, [(i % 2, None, i)]), ["b"], name=f"write-{i}"
        )
        assert len(list(tmp_path.glob("part=*"))) <= 22

    reopened = KeyedTable(spark, str(tmp_path), "key")
    assert not list(tmp_path.glob("part=*+write-1")) and list(
        tmp_path.glob("part=*+foreign")
    )
    assert not reopened.upsert_columns(
        frame(spark, ROW_SCHEMA, [(1, None, 1)]), ["b"], name="write-1"
    )
    assert any("+load/" in path for path in reopened.read().inputFiles())
    expected = [(-1, 5, 0), (0, 40, 60), (1, 40, 59), (2, 40, 0)]
    assert_rows(
        reopened.read().filter("key < 3").select("key", length("a"), "b"), expected
    )


def test_key_lookup_on_compacted_table_can_skip_all_but_one_file(
    spark, tmp_path, capsys
):
    session, min_id = spark.newSession(), 2**60
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = KeyedTable(session, str(tmp_path), "id")
    table.upsert_rows(
        session.range(min_id, min_id + 900)
        .withColumn("b", lit(None).cast("int"))
        .repartition(3)
    )
    assert len(table.compact()) == 1
    table.upsert_columns(frame(session, "id BIGINT, b INT", [(min_id + 1, 7)]), ["b"])
    expected = [(min_id, True, None), (min_id + 1, True, 7), (-1, False, None)]
    assert_rows(table.fetch([min_id, min_id + 1, min_id, -1]), expected)
    assert_rows(table.fetch([]), [])

    table.fetch([min_id + 5]).explain()
    assert f"EqualTo(id,{min_id + 5})" in capsys.readouterr().out
    id_stats = [
        pq.read_metadata(path).row_group(0).column(0).statistics
        for path in tmp_path.glob("*replace*/*.parquet")
    ]
    assert (
        len(id_stats) == 3
        and sum(stats.min <= min_id + 5 <= stats.max for stats in id_stats) == 1
    )


def test_daily_table_reads_only_requested_partitions(spark, tmp_path):
    table = Folder(spark, str(tmp_path)).daily(
        "counts", {"at": "TIMESTAMP", "n": "BIGINT"}, "at", "at"
    )
    df = frame(
        spark,
        "at TIMESTAMP, n BIGINT",
        [(datetime(1970, 1, day), 1) for day in (1, 3, 3)],
    )
    assert_rows(table.read(), [])
    for name in ("first", "second", "second"):
        table.accumulate(df, table.days_of(df), name, n=F.sum("n"))
    assert_rows(table.read([1, 2]), [(datetime(1970, 1, 3), 4)])
    assert all("/day=2/" in path for path in table.read([1, 2]).inputFiles())


def test_ensure_tables_is_idempotent(spark):
    store = CardStore.temporary(spark, edge_cases.profiles(spark))
    assert sum(row.created for row in store.ensure_tables().collect()) == 3
    reopened = CardStore(spark, store.path)
    assert_rows(
        reopened.ensure_tables().select("created", "row_count"),
        [(False, 8), *[(False, 0)] * 3],
    )
    for name, columns in KEYED_TABLES.items():
        assert (
            schemas.to_ddl(dict(getattr(reopened, name).read().dtypes))
            == schemas.to_ddl(columns).lower()
        )


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    materialized_df, metrics = scratch.materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.conf, "get", lambda name, default: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(session, "rows")
