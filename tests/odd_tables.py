"""Small synthetic input tables covering edge cases and malformed rows.

The data is skewed: one card has a third of the transactions, with similar skew on member, terminal and file.
Timestamps come from a coarse grid so ties and exact window boundaries are common, and ``seq`` order differs
from the order of every timestamp column.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardscreen import schemas

CARDS = [9_700_000_000_000_001 + 2 * i for i in range(24)] + [0, -7, 123, 2**63 - 1]
MEMBERS = [300 + i for i in range(14)] + [0]
TERMINALS = [700 + i for i in range(30)] + [0, 123]
PLACES = [
    ("10001", 40.0, -74.0, "Easton", "Coast"),
    ("10002", 40.1, -74.1, "Easton", "Coast"),
    ("10003", 40.3, -74.1, "easton", "Coast"),
    ("10004", 40.5, -74.1, 'Old "Mill", North', "Coast"),
    ("1001", 42.0, -74.0, "", None),
    ("01001", 10.0, 10.0, "Shadowed", "Nowhere"),
    ("20001", 40.0, -74.0, None, "Coast"),
    ("90001", 34.0, -118.0, "Weston", "Desert"),
    ("96001", -16.5, 179.95, "Dateline", "Isles"),
    ("96002", -16.5, -179.95, "Dateline", "Isles"),
    ("00000", 0.0, 0.0, "Origin", "Sea"),
    ("70001", math.nan, 5.0, "Fog", "Hills"),
    ("70002", 91.0, 5.0, "Beyond", "Hills"),
    ("70003", None, None, "Blank", "Hills"),
    ("70003", 1.0, 1.0, "Too late", "Hills"),
    (None, 3.0, 3.0, "Keyless", "Hills"),
    ("", 4.0, 4.0, "Empty", "Hills"),
]

_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
_STREAM_START = datetime(2024, 3, 7, tzinfo=timezone.utc)
_HISTORY_DAYS = [
    datetime(*day, tzinfo=timezone.utc)
    for day in ((2023, 11, 4), (2023, 12, 30), (2024, 1, 30))
]
_BAD_TIMES = [
    None,
    "",
    "None",
    "31-02-2024 10:00:00",
    "01-03-2024 24:00:00",
    "2024-03-01T10:00:00",
    "1-3-2024 1:1:1 ",
]
_BAD_PAYLOADS = [
    None,
    b"",
    b"hello",
    b"[]",
    b"{}",
    b'{"card_id": 123, "postcode": 01001}',
    b'{"card_id": 123, "amo',
]


def build(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _TableGenerator(seed)
    return {
        "txn_history": generator.history(700),
        "txn_messages": generator.messages(600),
        "history_lines": generator.lines(200),
        "card_member": [generator.member(card_id) for card_id in CARDS[:2] + CARDS[4:]],
        "member_score": [
            generator.score(member_id) for member_id in MEMBERS[:2] + MEMBERS[4:]
        ],
        "card_lookup": [
            generator.profile(card_id) for card_id in CARDS[:3] + CARDS[7:]
        ],
        "member_updates": generator.updates(
            30, lambda: generator.member(generator.pick(CARDS))
        ),
        "score_updates": generator.updates(
            150, lambda: generator.score(generator.pick(MEMBERS), usual=False)
        ),
        "lookup_writes": generator.writes(150),
        "postcodes": generator.numbered(
            [dict(zip(schemas.POSTCODE_FILE, place)) for place in PLACES]
        ),
    }


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a Parquet extract with rows in random order. Omitted tables are written empty."""
    for name, columns in schemas.EXTRACTS.items():
        rows = tables.get(name, [])
        schema = pa.schema(
            {column: _TYPES[sql_type] for column, sql_type in columns.items()}
        )
        table = pa.Table.from_pylist(random.Random(0).sample(rows, len(rows)), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
    return str(output_dir)


class _TableGenerator(random.Random):
    def pick(self, ids: list[int]) -> int | None:
        return self.mostly(ids[0] if self.random() < 1 / 3 else self.choice(ids), None)

    def mostly(self, usual, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else usual

    def moment(self, start: datetime) -> datetime:
        seconds = self.choice([0, 0, 1, 120, 121, 300, 599, 600, 1800, 1801, 3600])
        return start + timedelta(hours=6 * self.randrange(14), seconds=seconds)

    def time_text(self, ts: datetime) -> str | None:
        unpadded = f"{ts.day}-{ts.month}-{ts.year} {ts.hour}:{ts.minute}:{ts.second}"
        return self.mostly(
            self.mostly(f"{ts:%d-%m-%Y %H:%M:%S}", unpadded, "01-01-2000 00:00:00"),
            *_BAD_TIMES,
        )

    def postcode(self) -> str | None:
        known_postcode = self.choice(PLACES[:4] if self.random() < 0.6 else PLACES)[0]
        return self.mostly(
            known_postcode, "99999", " 10001", "10001-0345", "１０００１", "None", "0"
        )

    def numbered(self, rows: list[dict]) -> list[dict]:
        return [{**row, "seq": 7 * i - 20} for i, row in enumerate(rows)]

    def roughly_in_order(self, start: datetime, count: int) -> list[datetime]:
        return [
            self.mostly(ts, self.moment(start))
            for ts in sorted(self.moment(start) for _ in range(count))
        ]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        for row in self.sample(rows, len(rows) // 12):
            rows.insert(self.randrange(len(rows)), row)
        return rows

    def transaction(self, ts: datetime) -> dict:
        amount = self.choice(
            [1.5, 2.0, 25.0, 25.0, 100.0, self.randrange(1, 20_000) / 100]
        )
        return {
            "card_id": self.pick(CARDS),
            "member_id": self.pick(MEMBERS),
            "amount": self.mostly(amount, None, math.nan, 0.0, -12.5, 3e9),
            "postcode": self.postcode(),
            "pos_id": self.pick(TERMINALS),
            "transaction_dt": self.time_text(ts),
        }

    def recorded(self, ts: datetime) -> dict:
        status = self.choice(
            ["GENUINE"] * 12 + ["genuine", " Genuine ", "FRAUD", "fraud "]
        )
        return {
            **self.transaction(ts),
            "status": self.mostly(status, None, "", "PENDING", "\tfraud"),
        }

    def history(self, count: int) -> list[dict]:
        rows = [
            self.recorded(ts)
            for day in _HISTORY_DAYS
            for ts in self.roughly_in_order(day, count // 3)
        ]
        rows[10]["amount"], rows[20]["amount"], rows[-1]["status"] = (
            math.inf,
            -math.inf,
            'said "no",\nthen \\ left',
        )
        return self.numbered(self.with_repeats(rows))

    def messages(self, count: int) -> list[dict]:
        rows = []
        for ts in self.roughly_in_order(_STREAM_START, count):
            fields = self.transaction(ts)
            fields |= self.mostly(
                {},
                {"amount": "12.5"},
                {"card_id": "123"},
                {"postcode": 1001},
                {"pos_id": 2**63},
            )
            payload = (
                json.dumps(fields, indent=self.mostly(None, 1))
                .replace("NaN", '"NaN"')
                .encode()
            )
            delay = timedelta(
                seconds=self.mostly(2, -301, -300, 86_400, 86_401),
                milliseconds=self.choice([0, 999]),
            )
            message = {
                "topic_partition": self.randrange(3),
                "payload": self.mostly(payload, *_BAD_PAYLOADS),
            }
            rows.append({**message, "arrived_at": self.choice([ts, ts + delay])})
        for card_id in CARDS[:6]:
            probe = {
                "card_id": card_id,
                "pos_id": TERMINALS[0],
                "amount": 1,
                "transaction_dt": "07-03-2024 06:09:59",
            }
            message = {
                "arrived_at": _STREAM_START + timedelta(hours=7),
                "payload": json.dumps(probe).encode(),
            }
            rows.insert(self.randrange(len(rows)), {**message, "topic_partition": 0})
        return self.numbered(self.with_repeats(rows))

    def lines(self, count: int) -> list[dict]:
        columns = list(schemas.TRANSACTION)
        headers = {
            "z plain.csv": columns,
            "_quoted.csv": columns[::-1],
            "mémo/1.csv": ["memo", *columns],
            "lacking.csv": columns[1:],
            "doubled.csv": [*columns, "amount"],
        }
        data_rows = []
        for _ in range(count):
            file = self.choice(["z plain.csv", *headers])
            fields = {
                **self.recorded(self.moment(_HISTORY_DAYS[-1])),
                "memo": 'a "long", memo ' * 400,
            }
            fields |= self.mostly(
                {}, {"card_id": "9.7e15"}, {"card_id": " +123 "}, {"pos_id": 2**63}
            )
            fields |= self.mostly(
                {},
                *(
                    {"amount": text}
                    for text in ("1,021.50", "n/a", " 1e2 ", "5d", "inf", ".5")
                ),
            )
            line = self.csv_line([fields[column] for column in headers[file]], file)
            data_rows.append(
                {
                    "file_name": file,
                    "line_text": self.mostly(line, "", f"{line},", ",".join(columns)),
                }
            )
        header_rows = [
            {"file_name": file, "line_text": self.csv_line(header, file)}
            for file, header in headers.items()
        ]
        header_rows.append({"file_name": "bare.csv", "line_text": ",".join(columns)})
        return self.numbered([*header_rows, *self.with_repeats(data_rows)])

    def csv_line(self, fields: list, file: str) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if "quoted" in file else csv.QUOTE_MINIMAL
        ).writerow(fields)
        return buffer.getvalue().rstrip("\r\n")

    def member(self, card_id: int | None) -> dict:
        return {
            "card_id": card_id,
            "member_id": MEMBERS[0] if card_id == CARDS[0] else self.pick(MEMBERS),
            "postcode": self.postcode(),
            "joined_at": self.mostly(
                self.moment(_HISTORY_DAYS[0]) + timedelta(microseconds=7), None
            ),
            "issued_on": self.mostly(date(2020, 2, 29), None),
            "card_tier": self.choice(["basic", " Basic", "premium", "", None]),
            "remarks": self.choice(
                [None, "", ' two\nlines, "quoted" ', "ünï 💳 " * 900]
            ),
        }

    def score(self, member_id: int | None, usual: bool = True) -> dict:
        if usual and member_id == MEMBERS[0]:
            return {"member_id": member_id, "score": 700, "ucl": 100.0}
        score = self.choice([700, 700, 250, 200, 199, -1, None])
        return {
            "member_id": member_id,
            "score": score,
            "ucl": self.choice([100.0, 100.0, 150.5, math.nan, None]),
        }

    def profile(self, card_id: int, usual: bool = True) -> dict:
        score = self.score(MEMBERS[0], usual and card_id == CARDS[0])
        last_transaction_dt = self.choice(
            ["", self.time_text(self.moment(_STREAM_START - timedelta(days=3)))]
        )
        limits = {
            "card_id": card_id,
            "credit_score": score["score"],
            "ucl": score["ucl"],
        }
        return {
            **limits,
            "postcode": self.postcode(),
            "transaction_dt": last_transaction_dt,
        }

    def updates(self, count: int, make_row) -> list[dict]:
        rows = [
            {**make_row(), "changed_at": self.mostly(self.moment(_STREAM_START), None)}
            for _ in range(count)
        ]
        return self.with_repeats(self.numbered(rows))

    def writes(self, count: int) -> list[dict]:
        columns = [*list(schemas.CARD_LOOKUP), "UCL", "other", None]
        rows = [
            {
                **self.profile(self.pick(CARDS) or 55, usual=False),
                "written_at": ts,
                "written": self.mostly(
                    self.choices(columns, k=self.randrange(4)), None
                ),
            }
            for ts in self.roughly_in_order(_STREAM_START, count)
        ]
        return self.with_repeats(self.numbered(rows))
