"""Screen transactions against the store in batches, each using the state written by the previous batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, percentile_approx

from cardscreen.functions.values import REJECTED
from cardscreen.operators.rules import Rules
from cardscreen.operators.scoring import score_batch
from cardscreen.plans.profiles import advance_profiles
from cardscreen.schemas import TRANSACTION
from cardscreen.session import run_concurrently
from cardscreen.store.card_store import CardStore
from cardscreen.store.keyed import KeyedTable
from cardscreen.store.table import Log

_MAX_BROADCAST_CARDS = 4_000_000

Scorer = Callable[[DataFrame, DataFrame, DataFrame, Rules], DataFrame]
"""Computes verdicts from transactions, profiles, the postcode directory and the rules, like ``score_batch``."""

VerdictWriter = Callable[[DataFrame, str], None]
"""Writes output derived from a batch's verdicts, idempotently per batch name."""


@dataclass(frozen=True)
class Screener:
    """Screens successive batches of transactions, such as daily runs or micro-batches, against a store.

    Positions are persisted in the store's lookup table, so batch and streaming runs can resume from each other's
    state, and a changed score or limit takes effect in the next batch.
    """

    store: CardStore
    directory: DataFrame
    rules: Rules = Rules()

    def screen(
        self,
        txns: DataFrame,
        name: str,
        status_only: bool = False,
        monitors: Sequence[VerdictWriter] = (),
    ) -> DataFrame:
        """Run ``judge`` on decoded messages, and upsert each card's last verdict into ``card_transactions``."""
        verdict_writer = partial(
            write_verdicts, self.store.card_transactions, status_only=status_only
        )
        return self.judge(
            txns.drop("payload"), name, writers=[verdict_writer, *monitors]
        )

    def judge(
        self,
        txns: DataFrame,
        name: str,
        scorer: Scorer = score_batch,
        writers: Sequence[VerdictWriter] = (),
    ) -> DataFrame:
        """Screen the batch ``name``, write every row to the audit log, update positions, and return the verdicts.

        The audit log is written first, and all other writes, including ``writers``, are derived from it. A batch
        retried after a failure is therefore never rescored against its own position updates.
        ``txns`` is read several times, so it should be materialized or cached.
        """
        if not self.store.audit_log.has(name):
            # Broadcast the card ids to avoid shuffling the lookup table. Above the threshold, it is shuffled.
            keys = txns.select("card_id")
            profiles = self.store.card_lookup.read(
                broadcast(keys) if keys.count() <= _MAX_BROADCAST_CARDS else keys
            )
            write_audit_log(
                self.store.audit_log,
                scorer(txns, profiles, self.directory, self.rules),
                name,
            )
        verdicts = self.store.audit_log.read(name)
        all_writers = [partial(advance_profiles, self.store.card_lookup), *writers]
        run_concurrently(
            self.store.spark,
            *(partial(writer, verdicts, name) for writer in all_writers),
        )
        return verdicts


def write_audit_log(audit_log: Log, scored: DataFrame, name: str) -> None:
    """Idempotently append a batch's transactions, including rejected ones, with the values used to score them."""
    audit_log.append(scored, name)


def write_verdicts(
    table: KeyedTable,
    scored: DataFrame,
    name: str | None = None,
    status_only: bool = False,
) -> None:
    """Upsert each card's last fraud or genuine transaction, either the full row or only its status."""
    screened = scored.filter(col("outcome") != REJECTED).withColumn(
        "status", col("outcome")
    )
    if status_only:
        table.upsert_columns(screened, ["status"], "seq", name)
    else:
        table.upsert_rows(screened.select(*TRANSACTION, "seq"), "seq", name)


def split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split all rows into about ``num_batches`` consecutive ``seq`` ranges of similar size."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        sorted(set(df.agg(percentile_approx("seq", quantiles)).first()[0] or []))
        if quantiles
        else []
    )
    lower_filters = [lit(True), *(col("seq") > boundary for boundary in boundaries)]
    upper_filters = [*(col("seq") <= boundary for boundary in boundaries), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
