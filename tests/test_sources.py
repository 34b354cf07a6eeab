"""Tests for the data sources. All file contents and messages are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from cardscreen import schemas
from cardscreen.plans.deliveries import parse_lines
from cardscreen.session import temporary_settings
from cardscreen.sources import csv_files
from cardscreen.sources.messages import decode_transactions, from_kafka_records
from cardscreen.sources.replay import replay
from cardscreen.streaming.runner import StreamRun
from tests.support import assert_rows, frame

TRANSACTION_CSV_HEADER = ",".join(schemas.TRANSACTION)
NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def test_history_csv_resolves_columns_by_name_and_preserves_text(spark, tmp_path):
    (tmp_path / "history.csv").write_text(
        "status,memo,transaction_dt,pos_id,postcode,amount,member_id,card_id\n"
        ' Genuine ,"a, ""b""",31-02-2024 1:1:1,7,01001,NaN,,9700000000000001\n'
        '"",x,,n/a,"",12.5,3,9.7e15\n'
    )
    assert_rows(
        csv_files.read_history_csv(spark, str(tmp_path)).drop("seq"),
        [
            (
                9700000000000001,
                None,
                math.nan,
                "01001",
                7,
                "31-02-2024 1:1:1",
                " Genuine ",
            ),
            (None, 3, 12.5, None, None, None, None),
        ],
    )


def test_history_csv_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "history.csv").write_text(
        TRANSACTION_CSV_HEADER.replace("card_id", "card_no") + "\n"
    )
    with pytest.raises(ValueError, match="card_id"):
        csv_files.read_history_csv(spark, str(tmp_path))


def test_seq_follows_file_order_across_files_and_splits(spark, tmp_path):
    for name, card_ids in (("a.csv", range(100)), ("b.csv", range(100, 900))):
        (tmp_path / name).write_text(
            "\n".join(
                [
                    TRANSACTION_CSV_HEADER,
                    *(f"{card_id},1,1,1,1,1,1" for card_id in card_ids),
                ]
            )
        )
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        history = csv_files.read_history_csv(spark, str(tmp_path))
        for df in (history, parse_lines(csv_files.read_lines(spark, str(tmp_path)))):
            assert [row.card_id for row in df.orderBy("seq").collect()] == list(
                range(900)
            )


def test_file_names_with_special_characters_get_numeric_ranks(spark, tmp_path):
    input_dir = tmp_path / "late delivery"
    input_dir.mkdir()
    for card_id, name in enumerate(["a 100%.csv", "b#1+é.csv", "c%20字?.csv"]):
        (input_dir / name).write_text(
            f"{TRANSACTION_CSV_HEADER}\n{card_id},1,1,1,1,1,1\n"
        )
    history = csv_files.read_history_csv(spark, str(input_dir))
    assert_rows(history.select("seq.file", "card_id"), [(0, 0), (1, 1), (2, 2)])
    assert "string" not in dict(history.dtypes)["seq"]


def decode_payload_in_python(payload: str) -> tuple:
    try:
        card_id, member_id, amount, pos_id, postcode, txn_dt = map(
            json.loads(payload).get, schemas.MESSAGE_FIELDS
        )
    except (ValueError, AttributeError):
        return (None,) * 6
    card_id, member_id, pos_id = (
        n if type(n) is int and -(2**63) <= n < 2**63 else None
        for n in (card_id, member_id, pos_id)
    )
    amount = float(amount) if type(amount) in (int, float) or amount == "NaN" else None
    return (
        card_id,
        member_id,
        amount,
        pos_id,
        *(None if text is None else str(text) for text in (postcode, txn_dt)),
    )


def test_decoding_matches_strict_json_parser(spark):
    # Deliberately malformed payloads: wrong value types, truncation at every offset, and missing delimiters.
    valid_record = dict(
        zip(schemas.MESSAGE_FIELDS, (2**63 - 1, -5, 7, 0, 1001, 'é"\n'))
    )
    bad_values = [
        "12",
        "",
        "NaN",
        1.0,
        1e3,
        2**63,
        True,
        None,
        [1],
        {"card_id": 1, "amount": 2},
    ]
    records = [
        valid_record,
        {"device": valid_record},
        {"CARD_ID": 1},
        {"extra": [valid_record], **valid_record},
    ]
    records += [
        {**valid_record, name: value}
        for name in ("card_id", "amount", "pos_id")
        for value in bad_values
    ]
    json_strings = [json.dumps(record) for record in records]
    payloads = [
        *json_strings,
        f"[{json_strings[0]}]",
        "null",
        "5",
        '"text"',
        f"\n {json_strings[0]}\t",
    ]
    for text in (json_strings[0], json_strings[3], json_strings[4]):
        payloads += [text[:end] for end in range(len(text))]
        payloads += [
            text[:i] + text[i + 1 :] for i, char in enumerate(text) if char in '":,}'
        ]
        payloads += [
            text.replace(old, new)
            for old, new in (("1001", "01001"), ("\\n", "\n"), ("\\n", "\\q"))
        ]
    raw_df = frame(
        spark, "payload BINARY", [(payload.encode(),) for payload in payloads]
    ).repartition(2)
    expected = [
        (payload.encode(), *decode_payload_in_python(payload)) for payload in payloads
    ]
    assert_rows(decode_transactions(raw_df).drop("txn_ts"), expected)


def test_kafka_records_sort_by_broker_timestamp_and_preserve_offset_order(spark):
    in_order = [
        (1, 10**12, 0),
        (0, 0, 1),
        (0, 1, 5),
        (0, 2, 2),
        (1, 10**12 + 1, 5),
        (999, 0, 5),
        (0, 3, 6),
    ]
    rows = [
        (b"{}", partition, offset, NOON + timedelta(seconds=second))
        for partition, offset, second in in_order
    ]
    records = frame(
        spark,
        "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP",
        rows[::-1],
    )
    raw_df = from_kafka_records(records)
    assert (
        schemas.to_ddl(dict(raw_df.drop("partition_offset").dtypes))
        == schemas.to_ddl(schemas.RAW_MESSAGE).lower()
    )
    expected = [
        (seq, partition, offset) for seq, (partition, offset, _) in enumerate(in_order)
    ]
    assert_rows(raw_df.select("seq", "topic_partition", "partition_offset"), expected)


def test_replay_delivers_each_row_once_in_ordered_batches(harsh):
    seqs = random.Random(0).sample(range(10**12), 500)
    batches = []
    stream = replay(frame(harsh, "seq BIGINT", [(seq,) for seq in seqs]))
    query = StreamRun.temporary(harsh).for_each_batch(
        stream, lambda batch, _: batches.append(sorted(batch.collect()))
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert [row.seq for batch in batches for row in batch] == sorted(seqs)
