"""Schemas of the input and stored records, as ``{column name: SQL type}``."""

from __future__ import annotations

from collections.abc import Mapping

MESSAGE_FIELDS = {
    "card_id": "BIGINT",
    "member_id": "BIGINT",
    "amount": "DOUBLE",
    "pos_id": "BIGINT",
    "postcode": "STRING",
    "transaction_dt": "STRING",
}

TRANSACTION = {
    "card_id": "BIGINT",
    "member_id": "BIGINT",
    "amount": "DOUBLE",
    "postcode": "STRING",
    "pos_id": "BIGINT",
    "transaction_dt": "STRING",
    "status": "STRING",
}

CARD_MEMBER = {
    "card_id": "BIGINT",
    "member_id": "BIGINT",
    "postcode": "STRING",
    "joined_at": "TIMESTAMP",
    "issued_on": "DATE",
    "card_tier": "STRING",
    "remarks": "STRING",
}

MEMBER_SCORE = {"member_id": "BIGINT", "credit_score": "INT", "ucl": "DOUBLE"}

CARD_LOOKUP = {
    "card_id": "BIGINT",
    "credit_score": "INT",
    "ucl": "DOUBLE",
    "postcode": "STRING",
    "transaction_dt": "STRING",
}

POSTCODE_FILE = {
    "postcode": "STRING",
    "lat": "DOUBLE",
    "lon": "DOUBLE",
    "town": "STRING",
    "area": "STRING",
}

RAW_MESSAGE = {
    "seq": "BIGINT",
    "topic_partition": "INT",
    "arrived_at": "TIMESTAMP",
    "payload": "BINARY",
}

TOPIC_RECORD = {
    "topic_partition": "INT",
    "partition_offset": "BIGINT",
    "arrived_at": "TIMESTAMP",
    "payload": "BINARY",
}

_SOURCE_SCORE = {"member_id": "BIGINT", "score": "INT", "ucl": "DOUBLE"}

# Schemas of the extract tables. In each, seq is arrival order or file order, not event-time order.
EXTRACTS = {
    "txn_history": {"seq": "BIGINT", **TRANSACTION},
    "txn_messages": RAW_MESSAGE,
    "history_lines": {"seq": "BIGINT", "file_name": "STRING", "line_text": "STRING"},
    "card_member": CARD_MEMBER,
    "member_score": _SOURCE_SCORE,
    "card_lookup": CARD_LOOKUP,
    "member_updates": {"seq": "BIGINT", "changed_at": "TIMESTAMP", **CARD_MEMBER},
    "score_updates": {"seq": "BIGINT", "changed_at": "TIMESTAMP", **_SOURCE_SCORE},
    "lookup_writes": {
        "seq": "BIGINT",
        "written_at": "TIMESTAMP",
        "written": "ARRAY<STRING>",
        **CARD_LOOKUP,
    },
    "postcodes": {"seq": "BIGINT", **POSTCODE_FILE},
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
