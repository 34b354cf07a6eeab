"""The cleaned history: validated, typed and deduplicated transactions shared by the analyses and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, min_by, struct, when

from cardscreen.functions.times import parse_time, utc_month
from cardscreen.functions.values import finite_or_null, parse_label, all_not_null
from cardscreen.operators.timeline import Timeline, running_sum
from cardscreen.operators.travel import normalize_postcodes
from cardscreen.session import run_concurrently
from cardscreen.store.scratch import materialize
from cardscreen.store.table import Table

_DEDUP_KEY = ("card_id", "member_id", "amount", "postcode", "pos_id", "txn_ts")
_SKEW_SAMPLE_FRACTION = 0.02


def clean_transactions(history_df: DataFrame) -> DataFrame:
    """Return history rows with a card ID, a finite amount and a valid timestamp, keeping the first of any duplicates.

    ``postcode`` is normalized, and the recorded status becomes ``label``: fraud, genuine or null.
    """
    valid_df = _cast_history_columns(history_df).filter(
        all_not_null("card_id", "txn_ts") & finite_or_null("amount").isNotNull()
    )
    # Aggregating only fixed-width values lets Spark use hash aggregation instead of sort aggregation.
    deduplicated_df = valid_df.groupBy(*_DEDUP_KEY).agg(
        F.min("seq").alias("seq"), min_by(col("label") == "fraud", "seq").alias("fraud")
    )
    return _select_archive_columns(
        deduplicated_df.withColumn(
            "label", when(col("fraud"), "fraud").when(~col("fraud"), "genuine")
        )
    )


def archive_history(
    history_df: DataFrame, archive: Table, quarantine: Table
) -> DataFrame:
    """Write the cleaned history partitioned by month, and quarantine all other rows with their rejection reason."""
    validated_df = materialize(validate_history(history_df))
    rejected_df = validated_df.filter(all_not_null("reason")).withColumn(
        "postcode", col("raw_postcode")
    )
    archived_df, _ = run_concurrently(
        history_df.sparkSession,
        lambda: archive.replace(
            _select_archive_columns(validated_df.filter(~all_not_null("reason"))),
            partition_by=["txn_month"],
        ),
        lambda: quarantine.replace(rejected_df.select(*history_df.columns, "reason")),
    )
    return archived_df


def validate_history(history_df: DataFrame) -> DataFrame:
    """Return every row with typed columns and its rejection ``reason``, if any. The history is shuffled once.

    Rows duplicated often enough to overload a task are detected by sampling and split across tasks.
    """
    typed_df = _cast_history_columns(
        history_df.withColumn("raw_postcode", col("postcode"))
    )
    sample_df = _cast_history_columns(history_df.sample(_SKEW_SAMPLE_FRACTION, seed=0))
    reason = (
        when(col("card_id").isNull(), "no_card")
        .when(finite_or_null("amount").isNull(), "bad_amount")
        .when(col("txn_ts").isNull(), "bad_timestamp")
        .when(col("copy") > 1, "repeat")
    )
    numbered_df = (
        Timeline.of(typed_df, _DEDUP_KEY, ["seq"], sample_df)
        .add(copy=running_sum(lit(1)))
        .rows()
    )
    return numbered_df.withColumn("reason", reason).drop("copy")


def _cast_history_columns(history_df: DataFrame) -> DataFrame:
    # Adding 0.0 normalizes -0.0 to 0.0, so both hash to the same value.
    normalized_df = normalize_postcodes(history_df).withColumn(
        "amount", col("amount") + 0.0
    )
    parsed_fields = struct(
        parse_time("transaction_dt").alias("txn_ts"),
        parse_label("status").alias("label"),
    )
    # Use a generator so that predicate pushdown does not parse the timestamp a second time.
    return normalized_df.select("*", inline(array(parsed_fields)))


def _select_archive_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "seq", *_DEDUP_KEY, "label", utc_month("txn_ts").alias("txn_month")
    )
