"""Build and maintain the lookup table of card profiles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    greatest,
    lit,
    nvl2,
    struct,
    when,
)

from cardscreen.functions.times import format_time, parse_time
from cardscreen.functions.values import is_genuine, all_not_null
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.picks import last_row_per_key
from cardscreen.plans.ingest import import_members, import_scores, require_limits
from cardscreen.sources.relational import RelationalSource
from cardscreen.store.card_store import CardStore
from cardscreen.store.keyed import KeyedTable
from cardscreen.store.scratch import materialize

LIMIT_COLUMNS = ("credit_score", "ucl")
POSITION_COLUMNS = ("postcode", "transaction_dt")
PROFILE_COLUMNS = (*LIMIT_COLUMNS, *POSITION_COLUMNS)


def card_limits(
    members: DataFrame, scores: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join cards to their member's score and limit, keeping ``extra_columns`` from ``members``. Drops unscored cards."""
    require_limits(scores)
    cards = members.select("card_id", "member_id", *extra_columns)
    joined = lookup_join(
        cards, scores.select("member_id", *LIMIT_COLUMNS), "member_id", how="inner"
    )
    return joined.select("card_id", *LIMIT_COLUMNS, *extra_columns)


def build_card_profiles(members: DataFrame, scores: DataFrame) -> DataFrame:
    """Build initial profiles with score, limit and home postcode. An empty ``transaction_dt`` means no position yet."""
    return card_limits(members, scores, "postcode").withColumn(
        "transaction_dt", lit("")
    )


def build_lookup(store: CardStore) -> None:
    """Rebuild the profiles from the stored member tables. This resets positions but never deletes a card."""
    members = store.card_member.scan("card_id", "member_id", "postcode")
    store.card_lookup.upsert_rows(
        build_card_profiles(members, store.member_score.read())
    )


def advance_profiles(
    card_lookup: KeyedTable, scored: DataFrame, name: str | None = None
) -> None:
    """Update each card's stored position from its last genuine transaction."""
    card_lookup.upsert_columns(
        scored.filter(is_genuine("outcome")), POSITION_COLUMNS, "seq", name
    )


def apply_writes(
    card_lookup: KeyedTable, writes: DataFrame, name: str | None = None
) -> None:
    """Apply a batch of the external write log in ``seq`` order. Each write sets only the columns it lists."""
    card_lookup.upsert_cells(writes, PROFILE_COLUMNS, "written", "seq", name)


def limits_as_of(profiles: DataFrame, writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each card's score and limit just before ``as_of``, with the ``seq`` of the writes that set them."""
    updates_profile = arrays_overlap("written", lit(list(PROFILE_COLUMNS)))
    prior_writes = writes.filter((col("written_at") < lit(as_of)) & updates_profile)
    latest = prior_writes.groupBy("card_id").agg(
        *(F.max(column_write(name)).alias(f"last_{name}") for name in LIMIT_COLUMNS)
    )
    score_write = col("last_credit_score")
    limit_write = col("last_ucl")
    return profiles.join(latest, "card_id", "full").select(
        "card_id",
        nvl2(score_write, score_write.value, "credit_score").alias("score"),
        nvl2(limit_write, limit_write.value, "ucl").alias("spend_limit"),
        score_write.seq.alias("score_write_seq"),
        limit_write.seq.alias("limit_write_seq"),
    )


def column_write(column: str) -> Column:
    """Return a struct of a write's ``seq`` and ``value`` for ``column``, or null if the write does not set it."""
    return when(
        array_contains("written", column), struct("seq", col(column).alias("value"))
    )


def seed_positions(card_lookup: KeyedTable, clean_history: DataFrame) -> DataFrame:
    """Backfill stored positions from each card's latest genuine history row, so the speed rule applies immediately.

    A position is never replaced by an older one. Returns every card's position and its ``origin``.
    """
    genuine = clean_history.filter(is_genuine()).select(
        "card_id", "seq", "txn_ts", col("postcode").alias("seen_at")
    )
    cards = card_lookup.read().withColumn("stored_ts", parse_time("transaction_dt"))
    joined = cards.join(
        last_row_per_key(genuine, ["card_id"], "txn_ts", "seq"), "card_id", "left"
    )
    is_newer = coalesce(col("txn_ts") > col("stored_ts"), col("txn_ts").isNotNull())
    positions = materialize(
        joined.select(
            "card_id",
            when(is_newer, col("seen_at")).otherwise(col("postcode")).alias("postcode"),
            greatest("txn_ts", "stored_ts").alias("position_ts"),
            when(is_newer, "history")
            .when(col("stored_ts").isNotNull(), "stored")
            .otherwise("none")
            .alias("origin"),
        )
    )
    updates = positions.filter(col("origin") == "history").withColumn(
        "transaction_dt", format_time("position_ts")
    )
    card_lookup.upsert_columns(updates, POSITION_COLUMNS)
    return positions


def compute_profile_changes(
    members: DataFrame,
    scores: DataFrame,
    member_updates: DataFrame,
    score_updates: DataFrame,
) -> DataFrame:
    """Return the cards whose score or limit the updates add, change or remove, with the old and new values.

    Only cards affected by an update, directly or through their member, are compared.
    """
    valid_updates = member_updates.filter(all_not_null("card_id")).select(
        "card_id", "member_id", "seq"
    )
    new_owners = last_row_per_key(valid_updates, ["card_id"], "seq")
    new_scores = last_row_per_key(score_updates, ["member_id"], "seq")
    owners = members.select(
        "card_id", "member_id", col("member_id").alias("old_member_id")
    )
    reassigned = new_owners.drop("seq").join(
        owners.drop("member_id"), "card_id", "left"
    )
    rescored = lookup_join(
        owners, new_scores.select("member_id"), "member_id", how="inner"
    ).join(new_owners, "card_id", "left_anti")

    def pack_limits(df: DataFrame, join_key: str, struct_name: str) -> DataFrame:
        return df.select(
            col("member_id").alias(join_key), struct(*LIMIT_COLUMNS).alias(struct_name)
        )

    cards = lookup_join(
        reassigned.unionByName(rescored),
        pack_limits(scores, "old_member_id", "old"),
        "old_member_id",
    )
    cards = lookup_join(
        cards, pack_limits(scores, "member_id", "standing"), "member_id"
    )
    cards = lookup_join(
        cards, pack_limits(new_scores, "member_id", "updated"), "member_id"
    )
    old = col("old")
    new = coalesce("updated", "standing")
    return cards.filter(~old.eqNullSafe(new)).select(
        "card_id",
        "member_id",
        when(old.isNull(), "added")
        .when(new.isNull(), "orphaned")
        .otherwise("changed")
        .alias("change_kind"),
        old.credit_score.alias("old_score"),
        old.ucl.alias("old_ucl"),
        new.credit_score.alias("new_score"),
        new.ucl.alias("new_ucl"),
    )


def refresh_lookup(card_lookup: KeyedTable, changes: DataFrame) -> DataFrame:
    """Upsert and return the output of ``compute_profile_changes``, preserving positions. Orphans are only reported."""
    materialized = materialize(changes)
    limits = materialized.withColumnsRenamed(
        {"new_score": "credit_score", "new_ucl": "ucl"}
    )
    card_lookup.upsert_columns(
        limits.filter(col("change_kind") != "orphaned"), LIMIT_COLUMNS
    )
    return materialized


def refresh_store(
    store: CardStore,
    source: RelationalSource,
    member_table: str | None,
    score_table: str | None,
    order: str | None,
) -> DataFrame:
    """Import member and score extracts, upsert the differences into the lookup table, and return the detected drift.

    Only scores and limits are written, so this is safe to run concurrently with a scorer, which writes only positions
    and picks up the new values in its next micro-batch. Cards whose member has no score keep their profile.
    """
    if member_table:
        import_members(store, source, member_table, order)
    if score_table:
        import_scores(store, source, score_table, order)
    limits = card_limits(
        store.card_member.scan("card_id", "member_id"), store.member_score.read()
    )
    drift = materialize(detect_lookup_drift(store.card_lookup.read(), limits))
    updates = drift.filter(col("finding") != "orphaned").select(
        "card_id", "source_score", "source_ucl"
    )
    store.card_lookup.upsert_columns(
        updates.toDF("card_id", *LIMIT_COLUMNS), LIMIT_COLUMNS
    )
    return drift


def detect_lookup_drift(profiles: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the cards whose stored profile differs from ``card_limits``, with the mismatch type in ``finding``."""

    def pack_limits(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select("card_id", struct(*LIMIT_COLUMNS).alias(struct_name))

    stored, source = col("stored"), col("source")
    score_differs, ucl_differs = (
        ~stored[column].eqNullSafe(source[column]) for column in LIMIT_COLUMNS
    )
    finding = (
        when(stored.isNull(), "missing")
        .when(source.isNull(), "orphaned")
        .when(score_differs & ucl_differs, "stale_both")
        .when(score_differs, "stale_score")
        .when(ucl_differs, "stale_ucl")
    )
    joined = pack_limits(profiles, "stored").join(
        pack_limits(limits, "source"), "card_id", "full"
    )
    return joined.filter(finding.isNotNull()).select(
        "card_id",
        finding.alias("finding"),
        stored.credit_score.alias("stored_score"),
        stored.ucl.alias("stored_ucl"),
        source.credit_score.alias("source_score"),
        source.ucl.alias("source_ucl"),
    )
