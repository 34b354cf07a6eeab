from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, transform

from cardscreen.functions import csv_text, geo, times, values
from cardscreen.session import temporary_settings
from tests import brute_force
from tests.support import assert_rows, frame, records

VALID_TIMESTAMPS = {
    "31-01-2024 23:05:09": datetime(2024, 1, 31, 23, 5, 9),
    "1-2-2024 3:4:5": datetime(2024, 2, 1, 3, 4, 5),
    "29-02-2024 00:00:00": datetime(2024, 2, 29),
    "10-03-2024 02:30:00": datetime(2024, 3, 10, 2, 30),
    "31-12-1969 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    "10-10-1582 00:00:00": datetime(1582, 10, 10),
    "1-1-0001 0:0:0": datetime(1, 1, 1),
    "31-12-9999 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "29-02-2023 00:00:00",
    "31-4-2024 0:0:0",
    "00-01-2024 00:00:00",
    "01-13-2024 00:00:00",
    "01-01-0000 00:00:00",
    "01-01-2024 24:00:00",
    "1-1-2024 24:0:0",
    "01-01-2024 10:00:60",
    "01-01-24 10:00:00",
    "01-01-2024T10:00:00",
    "01-01-2024  10:00:0",
    " 1-01-2024 10:00:00",
    "01-01-2024 10:00:00\n",
    "01/01/2024 10:00:00",
    "０1-01-2024 10:00:00",
]


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_only_valid_day_first_timestamps_as_utc(harsh, ansi):
    with temporary_settings(harsh, {"spark.sql.ansi.enabled": ansi}):
        input_df = frame(
            harsh,
            "text STRING",
            [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
        )
        parsed_df = input_df.repartition(2).select("text", times.parse_time("text"))
        assert_rows(
            parsed_df,
            [*VALID_TIMESTAMPS.items(), *((text, None) for text in INVALID_TIMESTAMPS)],
        )


def test_formatted_timestamps_round_trip_and_calendar_fields_use_utc(harsh):
    parsed_df = frame(
        harsh, "text STRING", [(text,) for text in VALID_TIMESTAMPS]
    ).select(times.parse_time("text").alias("at"))
    fields = [
        extract("at") for extract in (times.utc_date, times.utc_month, times.utc_hour)
    ]
    result_df = parsed_df.select(times.parse_time(times.format_time("at")), *fields)
    assert_rows(
        result_df,
        [
            (ts, ts.date(), ts.isoformat()[:7], ts.hour)
            for ts in VALID_TIMESTAMPS.values()
        ],
    )


def test_normalize_postcode_zero_pads_digits_and_preserves_other_text(spark):
    expected = {
        "1001": "01001",
        "7": "00007",
        "01001": "01001",
        "123456": "123456",
        "": None,
        None: None,
    }
    expected |= {text: text for text in (" 101", "None", "12\n", "１２", "12345-0345")}
    input_df = frame(spark, "text STRING", [(text,) for text in expected])
    assert_rows(
        input_df.select("text", geo.normalize_postcode(col("text"))), expected.items()
    )


def test_distance_matches_law_of_cosines_and_handles_edge_cases(spark):
    uniform = random.Random(0).uniform
    coords = [(uniform(-90, 90), uniform(-180, 180)) for _ in range(200)]
    pairs = [
        *zip(coords, coords[1:]),
        *(((lat, lon), (-lat, lon + 180)) for lat, lon in coords),
    ]
    lat1, lon1, lat2, lon2 = map(col, "abcd")
    pairs_df = frame(
        spark,
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
        [(*start, *end) for start, end in pairs],
    )
    columns = {
        "there": (lat1, lon1, lat2, lon2),
        "back": (lat2, lon2, lat1, lon1),
        "stay": (lat1, lon1, lat1, lon1),
        "lost": (lat1, lon1, lit(None), lon2),
    }
    for row in records(
        pairs_df.withColumns(
            {name: geo.distance_km(*args) for name, args in columns.items()}
        )
    ):
        assert row["there"] == pytest.approx(
            brute_force.distance_km((row["a"], row["b"]), (row["c"], row["d"])),
            abs=1e-3,
        )
        assert (row["back"], row["stay"], row["lost"]) == (row["there"], 0, None)


def test_speed_is_infinite_for_non_positive_elapsed_time(spark):
    cases = [
        (100.0, 0.5, 200.0),
        (0.0, 0.0, math.inf),
        (5.0, -1.0, math.inf),
        (None, 0.0, None),
        (5.0, None, None),
    ]
    trips_df = frame(spark, "km DOUBLE, hours DOUBLE", [case[:2] for case in cases])
    assert_rows(
        trips_df.withColumn("speed", geo.speed_kmh(col("km"), col("hours"))), cases
    )


def test_mask_card_shows_only_last_four_characters(spark):
    # These card numbers are synthetic.
    expected = {9700000000001234: "************1234", -51234: "**1234", 123: "123"}
    cards_df = frame(spark, "card BIGINT", [(card_id,) for card_id in expected])
    assert_rows(
        cards_df.withColumn("mask", values.mask_card(col("card"))), expected.items()
    )


def test_csv_fields_round_trip_through_stdlib_writer(spark):
    rng = random.Random(0)
    rows = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(300)
    ]
    rows.append(['"long", ' * 50_000, "", "x"])
    lines = []
    for idx, row in enumerate(rows):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(row)
        lines.append((idx, buffer.getvalue()))
    fields = transform(csv_text.split_fields(col("line")), csv_text.field_text)
    parsed_df = frame(spark, "number INT, line STRING", lines).select("number", fields)
    assert_rows(
        parsed_df,
        [(idx, [field or None for field in row]) for idx, row in enumerate(rows)],
    )
