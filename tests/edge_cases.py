"""Handwritten transactions covering each branch of the screening rules. All data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cardscreen import schemas
from cardscreen.operators.travel import postcode_directory
from tests.support import frame

# The second postcode is one degree north of the first: 111.19 km, or 800.56 seconds at 500 km/h.
_POSTCODES = [
    ("10001", 40.0, -74.0),
    ("10002", 41.0, -74.0),
    ("90001", 34.0, -118.0),
    ("01001", 42.0, -74.0),
    ("33001", 25.22, -80.0),
    ("10001", 0.0, 0.0),
]

# Card ID, amount, postcode, time of day, expected outcome and expected reason, in arrival order.
CASES = [
    (
        1,
        1000,
        "10001",
        "10:00:00",
        "genuine",
        None,
    ),  # the limit is inclusive; the home postcode is not used as a position
    (1, 1000.01, "90001", "20:00:00", "fraud", "over_limit"),
    (
        1,
        10,
        "10001",
        "20:01:00",
        "genuine",
        None,
    ),  # the fraud did not update the card's position
    (2, 10, "10001", "10:00:00", "genuine", None),  # a score of 200 passes
    (3, 10, "10001", "10:00:00", "fraud", "low_score"),
    (
        3,
        2000,
        "10001",
        "11:00:00",
        "fraud",
        "over_limit",
    ),  # the limit rule takes precedence over the score rule
    (
        99,
        10,
        "10001",
        "10:00:00",
        "fraud",
        "over_limit",
    ),  # an unknown card's limit defaults to 0
    (
        99,
        0,
        "10001",
        "11:00:00",
        "fraud",
        "low_score",
    ),  # an unknown card's score defaults to 0
    (4, 10, "10001", "10:00:00", "genuine", None),
    (4, 10, "10002", "10:13:20", "fraud", "too_fast"),  # 500.35 km/h
    (4, 10, "10002", "10:13:21", "genuine", None),  # 499.73 km/h
    (5, 10, "10001", "10:00:00", "genuine", None),
    (5, 10, "90001", "10:10:00", "fraud", "too_fast"),
    (
        5,
        10,
        "90001",
        "10:20:00",
        "fraud",
        "too_fast",
    ),  # the previous row is nearby, but was not genuine
    (
        5,
        10,
        "10001",
        "10:30:00",
        "genuine",
        None,
    ),  # the previous row is far away, but was not genuine
    (5, 10, "10001", "10:30:00", "fraud", "too_fast"),  # zero elapsed time
    (5, 10, "10001", "09:00:00", "fraud", "too_fast"),  # out-of-order timestamp
    (6, -5, "10001", "10:00:00", "genuine", None),
    (
        6,
        10,
        "99999",
        "10:01:00",
        "genuine",
        None,
    ),  # an unknown postcode skips the speed rule
    (
        6,
        10,
        "90001",
        "10:02:00",
        "genuine",
        None,
    ),  # the row after an unknown postcode also skips it
    (7, 10, "33001", "10:00:00", "genuine", None),
    (
        7,
        10,
        "33001",
        "11:00:00",
        "genuine",
        None,
    ),  # floating-point error would push the cosine above 1
    (8, 10, "1001", "10:00:00", "genuine", None),
    (
        8,
        10,
        "01001",
        "10:00:00",
        "fraud",
        "too_fast",
    ),  # geocoded with or without the leading zero
    (None, 10, "10001", "10:00:00", "rejected", "no_card"),
    (2, None, "10001", "11:00:00", "rejected", "bad_amount"),
    (2, 10, "10001", "bad", "rejected", "bad_timestamp"),
    (
        2,
        2000,
        "10001",
        "bad",
        "fraud",
        "over_limit",
    ),  # the limit rule takes precedence over timestamp validation
]
VERDICTS = [(seq, *case[-2:]) for seq, case in enumerate(CASES)]


def directory(spark: SparkSession) -> DataFrame:
    rows = [(seq, *location, "Town", "Area") for seq, location in enumerate(_POSTCODES)]
    return postcode_directory(
        frame(spark, schemas.to_ddl(schemas.EXTRACTS["postcodes"]), rows)
    )


def profiles(spark: SparkSession) -> DataFrame:
    rows = [
        (card_id, {2: 200, 3: 199}.get(card_id, 500), 1000.0, "90001", "")
        for card_id in range(1, 9)
    ]
    return frame(spark, schemas.to_ddl(schemas.CARD_LOOKUP), rows)


def messages(spark: SparkSession) -> DataFrame:
    rows = []
    for seq, (card_id, amount, postcode, time_of_day, _, _) in enumerate(CASES):
        fields = dict(
            zip(
                schemas.MESSAGE_FIELDS,
                (card_id, 11, amount, 22, postcode, f"01-02-2024 {time_of_day}"),
            )
        )
        rows.append(
            (
                seq,
                0,
                datetime(2024, 2, 1, 21, seq, tzinfo=timezone.utc),
                json.dumps(fields).encode(),
            )
        )
    return frame(spark, schemas.to_ddl(schemas.RAW_MESSAGE), rows)
