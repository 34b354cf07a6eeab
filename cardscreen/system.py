"""End-to-end entry point that bootstraps an empty store and starts the screening query."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardscreen.operators.rules import Rules
from cardscreen.plans.ingest import ingest, load_postcodes
from cardscreen.plans.profiles import build_lookup
from cardscreen.plans.screening import Screener
from cardscreen.sources.relational import RelationalSource
from cardscreen.store.card_store import CardStore
from cardscreen.streaming.runner import StreamRun
from cardscreen.streaming.screening import score_stream


@dataclass(frozen=True)
class Sources:
    """Data sources for a store's initial load. ``multiline`` allows line breaks within CSV fields."""

    history_csv: str
    postcode_csv: str
    members: RelationalSource
    expected_history_rows: int | None = None
    multiline: bool = False
    postcode_line_end: str | None = None


def run_system(
    store: CardStore,
    sources: Sources,
    raw: DataFrame,
    run: StreamRun,
    rules: Rules = Rules(),
) -> StreamingQuery:
    """Create the tables, ingest the sources, build the profiles, and start screening the raw messages.

    The postcode directory is written last and marks the initial load as complete. Later calls only resume the
    stream, since reloading would overwrite verdicts and clear card positions.
    """
    if not store.postcode_directory.exists():
        store.ensure_tables()
        ingest(
            store,
            sources.history_csv,
            sources.members,
            sources.expected_history_rows,
            sources.multiline,
        )
        build_lookup(store)
        load_postcodes(
            store, sources.postcode_csv, sources.multiline, sources.postcode_line_end
        )
    return score_stream(
        raw, Screener(store, store.postcode_directory.read(), rules), run
    )
