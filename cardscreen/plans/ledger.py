"""Build each card's full transaction ledger, since ``card_transactions`` keeps only the last row per card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardscreen.functions.values import REJECTED, is_fraud
from cardscreen.operators.timeline import Timeline, running_sum
from cardscreen.operators.travel import normalize_postcodes

_DETAILS = ("amount", "pos_id", "postcode", "txn_ts")


def transaction_ledger(clean_history: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Append non-rejected messages to the clean history, adding a row number and running fraud count per card."""

    def to_entries(df: DataFrame, origin: str, status_column: str) -> DataFrame:
        return df.select(
            lit(origin).alias("origin"),
            "seq",
            "card_id",
            *_DETAILS,
            col(status_column).alias("status"),
        )

    screened = normalize_postcodes(verdicts.filter(col("outcome") != REJECTED))
    entries = to_entries(clean_history, "history", "label").unionByName(
        to_entries(screened, "stream", "outcome")
    )
    numbered = Timeline.of(entries, ["card_id"], ["origin", "seq"]).add(
        entry_no=running_sum(lit(1)),
        frauds_so_far=running_sum(is_fraud("status").cast("int")),
    )
    return numbered.rows().select(
        "origin", "seq", "card_id", "entry_no", *_DETAILS, "status", "frauds_so_far"
    )
