"""Physical plan checks for large inputs, run with automatic broadcast joins disabled."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from cardscreen.dataset import Dataset
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.rules import Rules
from cardscreen.operators.skew import BLOCK, BLOCK_ROWS_SETTING, SkewSplits
from cardscreen.plans.archive import validate_history
from cardscreen.plans.limits import control_limits
from cardscreen.plans.queries import flag_limit_and_score
from cardscreen.store.folder import Folder
from cardscreen.streaming import changing_limits
from cardscreen.streaming.changing_limits import ProfileWrites
from tests.support import assert_rows, data_folder, frame


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled and a minimal AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 10_000)
    return session


@pytest.fixture
def final_plan(capsys):
    def get_executed_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


def skewed_rows(spark, num_rows: int) -> DataFrame:
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id * id AS seq"
    )


def test_lookup_join_between_aggregations_uses_skew_join(large, final_plan):
    df = skewed_rows(large, 30_000)
    joined_df = lookup_join(df, df.groupBy("key").count(), "key")
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg(F.max(col("seq") + col("count")))
    )


def test_hot_key_splits_into_balanced_blocks_with_nonuniform_sort_key(large):
    large.conf.set(BLOCK_ROWS_SETTING, 1000)
    df = skewed_rows(large, 90_000)
    block_counts = (
        SkewSplits.find(df, ["key"], ["seq"]).assign(df).groupBy("key", BLOCK).count()
    )
    assert block_counts.agg(F.max("count")).first()[0] < 2000


def test_profile_join_and_speed_rule_share_one_transaction_shuffle(large, final_plan):
    plan = final_plan(Dataset(large, data_folder("sf0.001")).history_verdicts("seq"))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(card_id", plan)) == 2
    ), "one for each side of the join"
    assert "status" not in plan and "remarks" not in plan


def test_screening_distributes_hot_key_across_tasks(large):
    large.conf.set(BLOCK_ROWS_SETTING, 250)
    verdicts = Dataset(large, data_folder("sf0.01")).history_verdicts("card_id")
    counts = (
        verdicts.withColumn("task", spark_partition_id())
        .groupBy("card_id", "task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in counts) < 500


def test_payloads_are_parsed_once(large, final_plan):
    assert (
        final_plan(flag_limit_and_score(large, data_folder("sf0.001"))).count(
            "from_json"
        )
        == 1
    )


def test_control_limits_push_down_filter_and_window_group_limit(large, final_plan):
    plan = final_plan(control_limits(Dataset(large, data_folder("sf0.001")).clean()))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(card_id\)", plan)


def test_history_validation_uses_one_scan_and_one_shuffle(large, final_plan):
    plan = final_plan(
        validate_history(Dataset(large, data_folder("sf0.001")).table("txn_history"))
    )
    assert plan.count("Exchange") == plan.count("FileScan") == 1


def test_daily_table_joins_requested_keys_once_across_partitions(large, final_plan):
    table = Folder.at(large).daily(
        "counts", {"key": "BIGINT", "at": "TIMESTAMP", "n": "BIGINT"}, "at", "key", "at"
    )
    df = large.range(0, 12, 1, 1).selectExpr(
        "id % 3 AS key", "timestamp_seconds(id % 4 * 86400) AS at", "id AS n"
    )
    table.upsert_rows(df, range(4), "first")
    table.upsert_rows(df.filter("n = 1").withColumn("n", -col("n")), [1], "second")
    matched_df = table.read(
        range(4), large.sql("SELECT * FROM VALUES 1L, 1L, NULL, 7L AS wanted(key)")
    )
    assert_rows(matched_df.select("n"), [(-1,), (4,), (7,), (10,)])
    assert final_plan(matched_df).count("Join") == 1


def test_multi_day_batch_joins_profile_write_log_once(large, final_plan):
    write_exprs = "array('ucl') AS written", "1 AS credit_score", "double(id) AS ucl"
    df = large.range(0, 10, 1, 1).selectExpr(
        "id AS seq",
        "id % 2 AS card_id",
        "timestamp_seconds(id div 2 * 86400) AS written_at",
        *write_exprs,
    )
    writes = ProfileWrites(Folder.at(large))
    days = range(2, 5)
    writes.add(df, days, "first")
    visible_writes = writes.visible(df.filter("card_id = 1").select("card_id"), days)
    assert_rows(
        visible_writes.select("new_ucl.value"), [(1.0,), (3.0,), (5.0,), (7.0,), (9.0,)]
    )
    assert (
        final_plan(visible_writes).count("Join") == 2
    ), "one for the log, and one for the folded writes"


def test_replay_interleaves_writes_without_global_sort(large, final_plan, monkeypatch):
    monkeypatch.setattr(
        changing_limits,
        "replay",
        lambda df, *order_by: df.withColumn("place", col(order_by[0])),
    )
    raw_df = large.range(0, 4, 1, 1).selectExpr(
        "id AS seq", "timestamp_seconds(id * 1800) AS arrived_at"
    )
    write_exprs = (
        "1L AS card_id",
        "array('ucl') AS written",
        "1 AS credit_score",
        "1D AS ucl",
    )
    writes = large.range(0, 1, 1, 1).selectExpr(
        "id AS seq", "timestamp_seconds(5000) AS written_at", *write_exprs
    )
    replay_df = changing_limits.replay_with_writes(raw_df, writes)
    assert_rows(
        replay_df.select("seq", "place"), [(0, 0), (1, 1), (None, 2), (2, 2), (3, 3)]
    )
    assert re.findall(r"\w+Join", final_plan(replay_df)) == ["BroadcastHashJoin"]


def test_live_profile_scoring_stage_sorts_once_with_hot_key(large, final_plan):
    large.conf.set(BLOCK_ROWS_SETTING, 3)
    time_exprs = (
        "timestamp_seconds(id + 1) AS arrived_at",
        "timestamp_seconds(id + 1) AS txn_ts",
    )
    txns = large.range(0, 7, 1, 1).selectExpr(
        "id AS seq",
        "id % 2 AS card_id",
        "50D AS amount",
        "if(id < 2, '20002', '10001') AS postcode",
        *time_exprs,
    )
    directory = frame(
        large,
        "postcode STRING, lat DOUBLE, lon DOUBLE",
        [("10001", 0.0, 0.0), ("20002", 40.0, 40.0)],
    )
    start_exprs = "'10001' AS postcode", "'01-01-1970 00:00:00' AS transaction_dt"
    profiles = large.range(0, 2, 1, 1).selectExpr(
        "id AS card_id", "700 AS credit_score", "100D AS ucl", *start_exprs
    )
    write_exprs = (
        "timestamp_seconds(5) AS written_at",
        "array('ucl') AS written",
        "1 AS credit_score",
        "10D AS ucl",
    )
    writes = ProfileWrites(Folder.at(large))
    writes.add(
        profiles.selectExpr("card_id AS seq", "card_id", *write_exprs),
        range(1),
        "first",
    )

    visible_writes = writes.visible(txns.select("card_id"), range(1))
    verdicts = changing_limits._score_with_profile_writes(
        visible_writes, txns, profiles, directory, Rules()
    )
    expected = [(100.0, "fraud")] * 2 + [(100.0, "genuine")] * 2 + [(10.0, "fraud")] * 3
    assert_rows(
        verdicts.select("seq", "ucl", "outcome"),
        [(seq, *row) for seq, row in enumerate(expected)],
    )
    scoring_stage = (
        final_plan(verdicts).split("MapInArrow")[1].split("ShuffleQueryStage")[0]
    )
    assert re.findall(r"Sort\w*", scoring_stage) == ["Sort"]
