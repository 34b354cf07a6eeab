"""Build and query the SCD Type 2 history of member scores and limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from cardscreen.functions.values import all_not_null
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.picks import last_row_per_key
from cardscreen.operators.timeline import (
    Timeline,
    as_of_join,
    next_row,
    previous_row,
    running_sum,
)
from cardscreen.plans.profiles import LIMIT_COLUMNS
from cardscreen.store.scratch import materialize


def build_score_versions(scores: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row for each interval in which a member's score and limit were unchanged.

    ``scores`` holds the initial values, with no start time. ``updates`` also has ``seq`` and ``changed_at``; each
    takes effect at ``changed_at``, even if it arrived late. ``valid_to`` is exclusive; a null bound is open-ended.
    """
    valid_updates = updates.withColumnRenamed("changed_at", "valid_from").filter(
        all_not_null("member_id", "valid_from")
    )
    deduplicated = last_row_per_key(
        valid_updates, ["member_id", "valid_from"], "seq"
    ).drop("seq")
    states = deduplicated.unionByName(scores, allowMissingColumns=True)

    def build_timeline(df: DataFrame) -> Timeline:
        return Timeline.of(df, ["member_id"], ["valid_from"], census=valid_updates)

    with_previous = (
        build_timeline(states).add(before=previous_row(*LIMIT_COLUMNS)).rows()
    )
    changes = with_previous.filter(
        ~col("before").eqNullSafe(struct(*LIMIT_COLUMNS))
    ).drop("before")
    versions = (
        build_timeline(changes)
        .add(number=running_sum(lit(1)), after=next_row("valid_from"))
        .rows()
    )
    return versions.select(
        "member_id",
        col("number").cast("int").alias("version_no"),
        *LIMIT_COLUMNS,
        "valid_from",
        col("after.valid_from").alias("valid_to"),
    )


def attach_scores_as_of(
    txns: DataFrame, members: DataFrame, versions: DataFrame
) -> DataFrame:
    """Add the ``credit_score`` and ``ucl`` that each card's owner had at the transaction's ``arrived_at``."""
    with_owner = materialize(
        lookup_join(
            txns,
            members.select("card_id", col("member_id").alias("owner_id")),
            "card_id",
        )
    )
    changes = versions.select(
        col("member_id").alias("owner_id"),
        col("valid_from").alias("arrived_at"),
        struct("version_no", *LIMIT_COLUMNS).alias("version"),
    )
    return as_of_join(with_owner, changes, "owner_id", "arrived_at").select(
        *txns.columns, "version.credit_score", "version.ucl"
    )
