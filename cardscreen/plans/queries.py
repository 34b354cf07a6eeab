"""Batch jobs that run on a directory of Parquet extracts.

Jobs write their tables to the ``output`` directory, or to scratch space if none is given.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from cardscreen.dataset import Dataset
from cardscreen.functions.times import utc_date
from cardscreen.operators.rules import Rules, flag_low_score, flag_over_limit
from cardscreen.operators.scoring import attach_profile, score_batch
from cardscreen.plans import (
    archive,
    deliveries,
    ledger,
    limits,
    profiles,
    score_history,
)
from cardscreen.plans.ingest import project_member_scores
from cardscreen.plans.screening import Screener, split_into_batches
from cardscreen.schemas import MESSAGE_FIELDS
from cardscreen.sources.messages import decode_transactions, drop_missing_card
from cardscreen.store.card_store import CardStore
from cardscreen.store.folder import Folder
from cardscreen.store.scratch import materialize

_AUDIT_TIMESTAMP = datetime(2024, 3, 8, tzinfo=timezone.utc)


def create_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a store that has only its lookup table, and report on all four keyed tables."""
    return CardStore.temporary(
        spark, Dataset(spark, data_dir).table("card_lookup")
    ).ensure_tables()


def build_card_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the profiles from the stored member tables, and return the updated lookup table."""
    data = Dataset(spark, data_dir)
    store = CardStore.temporary(spark, data.table("card_lookup"))
    store.card_member.upsert_rows(data.table("card_member"))
    store.member_score.upsert_rows(data.scores())
    profiles.build_lookup(store)
    return store.card_lookup.read()


def screen_batch(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    output: str | None = None,
) -> DataFrame:
    """Screen the history, then write and return every row's outcome and reason, including rejected rows."""
    verdicts = Dataset(spark, data_dir).history_verdicts(
        "seq", "card_id", "amount", rules=rules
    )
    return (
        Folder.at(spark, output).table("verdicts").replace(verdicts).drop("geo_skipped")
    )


def decode_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode messages into typed fields. Those without a card id are ``skipped`` and quarantined with their payload."""
    decoded = decode_transactions(Dataset(spark, data_dir).table("txn_messages"))
    messages = decoded.select(
        "seq",
        *MESSAGE_FIELDS,
        "txn_ts",
        col("card_id").isNull().alias("skipped"),
        "payload",
    )
    table = Folder.at(spark, output).sifted("decoded_messages", raw="payload")
    table.append(messages, refused=col("skipped"))
    return table.read().drop("payload")


def flag_limit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the over-limit and low-score flags for every message with a card id."""
    data = Dataset(spark, data_dir)
    txns = attach_profile(drop_missing_card(data.decoded()), data.table("card_lookup"))
    projected = txns.select(
        "seq", "card_id", "amount", "has_profile", "ucl", "credit_score"
    )
    return flag_low_score(flag_over_limit(projected))


def advance_card_lookup(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Screen the messages in successive batch runs, and return the updated lookup table."""
    data = Dataset(spark, data_dir)
    store = CardStore.temporary(spark, data.table("card_lookup"))
    screener = Screener(store, materialize(data.directory()))
    for run_id, batch in enumerate(
        split_into_batches(materialize(data.decoded()), runs)
    ):
        screener.judge(batch, f"run-{run_id}")
    genuine = store.audit_log.read().filter(col("reason").isNull())
    updated_cards = genuine.select("card_id", lit(True).alias("advanced")).distinct()
    return (
        store.card_lookup.read()
        .join(updated_cards, "card_id", "left")
        .fillna({"advanced": False})
    )


def clean_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and return the monthly archive of valid, deduplicated history rows."""
    history = Dataset(spark, data_dir).table("txn_history")
    catalog = Folder.at(spark, output)
    return archive.archive_history(
        history, catalog.table("history_archive"), catalog.table("history_quarantine")
    )


def parse_history_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each history file using its own header, and return all data lines with ``problem`` set on invalid ones."""
    table = Folder.at(spark, output).sifted("delivered_lines", raw="line_text")
    deliveries.store_lines(Dataset(spark, data_dir).table("history_lines"), table)
    return table.read().drop("line_text")


def reconcile_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, rejected, duplicate and last-per-card lines in each history file."""
    lines = Dataset(spark, data_dir).table("history_lines")
    return deliveries.reconcile_files(lines, parse_history_files(spark, data_dir))


def apply_lookup_writes(
    spark: SparkSession, data_dir: str, portions: int = 2
) -> DataFrame:
    """Merge the log of partial writes into the lookup table in batches, and return the updated table."""
    data = Dataset(spark, data_dir)
    store = CardStore.temporary(spark, data.table("card_lookup"))
    for batch_id, batch in enumerate(
        split_into_batches(data.table("lookup_writes"), portions)
    ):
        profiles.apply_writes(store.card_lookup, batch, f"portion-{batch_id}")
    return store.card_lookup.read()


def fetch_cards_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch profiles by key for the lookup's minimum and maximum card ids, each day's last written card, and -1."""
    data = Dataset(spark, data_dir)
    initial_lookup = data.table("card_lookup")
    writes = data.table("lookup_writes")
    store = CardStore.temporary(spark, initial_lookup)
    store.card_lookup.compact()
    profiles.apply_writes(store.card_lookup, writes)

    boundary_ids = [
        key
        for key in initial_lookup.agg(F.min("card_id"), F.max("card_id")).first()
        if key is not None
    ]
    last_card_per_day = (
        writes.groupBy(utc_date("written_at")).agg(max_by("card_id", "seq")).collect()
    )
    return CardStore(spark, store.path).fetch(
        "card_lookup", [*boundary_ids, *(key for _, key in last_card_per_day), -1]
    )


def scan_lookup_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = _AUDIT_TIMESTAMP
) -> DataFrame:
    """Return a point-in-time snapshot of every card's score and limit just before ``moment``."""
    data = Dataset(spark, data_dir)
    return profiles.limits_as_of(
        data.table("card_lookup"), data.table("lookup_writes"), moment
    )


def seed_positions_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lookup table's positions from the history, and return every card's position."""
    data = Dataset(spark, data_dir)
    return profiles.seed_positions(
        CardStore.temporary(spark, data.table("card_lookup")).card_lookup, data.clean()
    )


def refresh_lookup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the member and score updates to a lookup table, and return the resulting profile changes."""
    data = Dataset(spark, data_dir)
    members = data.table("card_member")
    scores = data.scores()
    store = CardStore.temporary(spark, profiles.build_card_profiles(members, scores))
    score_updates = project_member_scores(data.table("score_updates"), "seq")
    changes = profiles.compute_profile_changes(
        members, scores, data.table("member_updates"), score_updates
    )
    return profiles.refresh_lookup(store.card_lookup, changes)


def audit_lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards whose stored profile no longer matches the member and score tables."""
    data = Dataset(spark, data_dir)
    return profiles.detect_lookup_drift(data.table("card_lookup"), data.limits())


def compute_card_ucl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each card's control limit from its ten latest genuine amounts, upsert by card, and return the table."""
    table = Folder.at(spark, output).keyed("control_limits", "card_id")
    table.upsert_rows(limits.control_limits(Dataset(spark, data_dir).clean()))
    return table.read()


def score_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of every member's score and limit."""
    data = Dataset(spark, data_dir)
    updates = project_member_scores(data.table("score_updates"), "seq", "changed_at")
    versions = score_history.build_score_versions(data.scores(), updates)
    return Folder.at(spark, output).table("score_versions").replace(versions)


def screen_with_scores_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each message using the score and limit in effect at its arrival time."""
    data = Dataset(spark, data_dir)
    txns = data.decoded().select(
        "seq", "arrived_at", "card_id", "amount", "postcode", "txn_ts"
    )
    enriched = score_history.attach_scores_as_of(
        txns, data.table("card_member"), score_version_history(spark, data_dir)
    )
    verdicts = score_batch(materialize(enriched), None, data.directory())
    return verdicts.select("seq", "card_id", "credit_score", "ucl", "outcome", "reason")


def build_transaction_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a ledger of history rows and screened messages, numbered per card."""
    data = Dataset(spark, data_dir)
    columns = ("seq", "card_id", "amount", "pos_id", "postcode", "txn_ts")
    entries = ledger.transaction_ledger(
        data.archive(*columns, "label"), materialize(data.message_verdicts(*columns))
    )
    return Folder.at(spark, output).table("ledger").replace(entries)
