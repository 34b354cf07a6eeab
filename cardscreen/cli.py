"""Payment-card fraud screening on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardscreen import schemas
from cardscreen.catalog import QUERIES
from cardscreen.dataset import ARCHIVE_SETTING, Dataset
from cardscreen.operators.rules import Rules
from cardscreen.plans import ingest, profiles
from cardscreen.plans.queries import clean_history
from cardscreen.plans.screening import Screener
from cardscreen.session import build_session, temporary_settings
from cardscreen.sources.csv_files import read_line_stream
from cardscreen.sources.messages import (
    decode_transactions,
    read_stored_messages,
    read_transaction_stream,
)
from cardscreen.sources.relational import JdbcDatabase, ParquetExport, RelationalSource
from cardscreen.store.card_store import KEYED_TABLES, CardStore
from cardscreen.store.folder import Folder
from cardscreen.store.scratch import materialize
from cardscreen.store.table import Log
from cardscreen.streaming import activity, changing_limits, feed, summaries
from cardscreen.streaming.history_files import merge_delivered_files
from cardscreen.streaming.partitions import PartitionMerger
from cardscreen.streaming.runner import StreamRun
from cardscreen.streaming.screening import score_stream, tap_raw_stream
from cardscreen.streaming.verdict_monitors import HourlyVerdicts, StreakAlerts
from cardscreen.system import Sources, run_system

_LINE_ENDS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}
_VERDICT_MONITORS = {"streaks": StreakAlerts, "hourly": HourlyVerdicts}
_FEED_JOBS = {
    "route": feed.route_messages,
    "dedup": feed.drop_resent_messages,
    "health": feed.watch_feed_health,
    "velocity": activity.alert_on_velocity,
    "card-testing": activity.alert_on_card_testing,
    "sessions": activity.track_sessions,
    "heavy-keys": summaries.track_heavy_keys,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Use ``--help`` to list the commands."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardscreen").setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _create_tables(spark: SparkSession, options: Namespace) -> None:
    """Create the store's missing tables."""
    CardStore(spark, options.store).ensure_tables().show()


def _load_history(spark: SparkSession, options: Namespace) -> None:
    """Load a history CSV into a table keyed by card."""
    store = CardStore(spark, options.store)
    target = store.folder.keyed(options.table, "card_id")
    null_key_table = store.rows_without_card
    print(
        ingest.load_history(
            options.history,
            target,
            null_key_table,
            options.expected_rows,
            options.multiline,
        )
    )


def _load_postcodes(spark: SparkSession, options: Namespace) -> None:
    """Load a postcode CSV into the postcode lookup table."""
    store = CardStore(spark, options.store)
    line_sep = _LINE_ENDS.get(options.postcode_line_end)
    postcodes_df = ingest.load_postcodes(
        store, options.postcodes, options.multiline, line_sep
    )
    postcodes_df.groupBy("located").count().show()


def _import_members(spark: SparkSession, options: Namespace) -> None:
    """Import card members from a full snapshot or an incremental extract."""
    print(
        ingest.import_members(
            CardStore(spark, options.store),
            _build_database_source(options),
            options.table,
            options.order,
        )
    )


def _import_scores(spark: SparkSession, options: Namespace) -> None:
    """Import member scores and limits from a full snapshot or an incremental extract."""
    print(
        ingest.import_scores(
            CardStore(spark, options.store),
            _build_database_source(options),
            options.table,
            options.order,
        )
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load the history and both member tables in one run."""
    store = CardStore(spark, options.store)
    reports = ingest.ingest(
        store,
        options.history,
        _build_database_source(options),
        options.expected_rows,
        options.multiline,
    )
    ingest.load_summary(store, reports).show()


def _build_lookup(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the card profiles from the stored member tables."""
    profiles.build_lookup(CardStore(spark, options.store))


def _refresh_lookup(spark: SparkSession, options: Namespace) -> None:
    """Import member and score changes and update profiles, preserving last known locations. Safe during scoring."""
    store = CardStore(spark, options.store)
    tables = (options.member_table, options.score_table)
    profiles.refresh_store(
        store, _build_database_source(options), *tables, options.order
    ).groupBy("finding").count().show()


def _patch_lookup(spark: SparkSession, options: Namespace) -> None:
    """Apply a batch of column-level updates from other writers to the card profiles."""
    updates_df = spark.read.schema(
        schemas.to_ddl(schemas.EXTRACTS["lookup_writes"])
    ).parquet(options.writes)
    profiles.apply_writes(
        CardStore(spark, options.store).card_lookup, updates_df, options.name
    )


def _seed_positions(spark: SparkSession, options: Namespace) -> None:
    """Backfill each card profile's last known location from the history. Run before screening starts."""
    with temporary_settings(spark, {ARCHIVE_SETTING: options.archive}):
        clean_df = Dataset(spark, options.data).clean()
    profiles.seed_positions(
        CardStore(spark, options.store).card_lookup, clean_df
    ).groupBy("origin").count().show()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a keyed table in key order and list the obsolete directories. Safe with concurrent writers."""
    print(*getattr(CardStore(spark, options.store), options.table).compact(), sep="\n")


def _archive_history(spark: SparkSession, options: Namespace) -> None:
    """Write the cleaned history to history_archive and the rejected rows to history_quarantine."""
    clean_history(spark, options.data, options.output).groupBy(
        "txn_month"
    ).count().orderBy("txn_month").show()


def _screen_batch(spark: SparkSession, options: Namespace) -> None:
    """Screen one batch of stored messages against the store."""
    messages_df = decode_transactions(
        read_stored_messages(spark, options.messages)
    ).drop("payload")
    verdicts_df = _build_screener(spark, options).screen(
        materialize(messages_df), options.name, options.status_only
    )
    verdicts_df.groupBy("outcome", "reason").count().orderBy("outcome", "reason").show()


def _screen_stream(spark: SparkSession, options: Namespace) -> None:
    """Screen the message stream against the store."""
    raw_df = _read_stream(spark, options)
    screener = _build_screener(spark, options)
    monitors = [
        _VERDICT_MONITORS[name](screener.store.folder).update
        for name in options.monitor
    ]
    query = score_stream(
        raw_df,
        screener,
        _build_stream_run(options),
        options.status_only,
        _get_raw_copy_log(spark, options),
        monitors,
    )
    query.awaitTermination()


def _screen_live(spark: SparkSession, options: Namespace) -> None:
    """Screen the message stream with live profile updates, using scores and limits as of each message's arrival."""
    updates_df = spark.readStream.schema(
        schemas.to_ddl(schemas.EXTRACTS["lookup_writes"])
    ).parquet(options.writes)
    combined_df = changing_limits.combine_feeds(
        _read_stream(spark, options), updates_df
    )
    screener = _build_screener(spark, options)
    changing_limits.screen_with_live_profiles(
        combined_df, screener, screener.store.folder, _build_stream_run(options)
    ).awaitTermination()


def _merge_partitions(spark: SparkSession, options: Namespace) -> None:
    """Merge the topic's partitions in arrival order regardless of lag, and optionally screen the ordered records."""
    consumers = [_build_screener(spark, options).screen] if options.screen else []
    merger = PartitionMerger(
        Folder(spark, options.store), range(options.partitions), consumers
    )
    records_df = read_transaction_stream(
        spark, options.format, dict(options.option), schemas.TOPIC_RECORD
    )
    merger.start(records_df, _build_stream_run(options)).query.awaitTermination()
    if options.drain:
        merger.drain(options.drain)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Run a job that needs only the message stream."""
    job = _FEED_JOBS[options.job](
        _read_stream(spark, options),
        Folder(spark, options.output),
        _build_stream_run(options),
    )
    job.query.awaitTermination()


def _merge_files(spark: SparkSession, options: Namespace) -> None:
    """Merge history files into card_transactions as they arrive. Column order may vary between files."""
    store = CardStore(spark, options.store)
    lines_df = read_line_stream(spark, options.inbox)
    parsed_table = store.folder.sifted("delivered_lines", raw="line_text")
    query = merge_delivered_files(
        lines_df,
        parsed_table,
        store.card_transactions,
        _build_stream_run(options),
        options.sequence_column,
    )
    query.awaitTermination()


def _tap(spark: SparkSession, options: Namespace) -> None:
    """Print the raw messages, or copy them to a table."""
    tap_raw_stream(
        _read_stream(spark, options),
        _build_stream_run(options),
        _get_raw_copy_log(spark, options),
    ).awaitTermination()


def _run_system(spark: SparkSession, options: Namespace) -> None:
    """Bootstrap a new store from its sources and screen the stream, or resume if the store is already loaded."""
    csv_options = options.multiline, _LINE_ENDS.get(options.postcode_line_end)
    sources = Sources(
        options.history,
        options.postcodes,
        _build_database_source(options),
        options.expected_rows,
        *csv_options,
    )
    store = CardStore(spark, options.store)
    run_system(
        store,
        sources,
        _read_stream(spark, options),
        _build_stream_run(options),
        _build_rules(options),
    ).awaitTermination()


def _show(spark: SparkSession, options: Namespace) -> None:
    """Show the current rows for the given keys without scanning the whole keyed table."""
    CardStore(spark, options.store).fetch(options.table, options.keys).show(
        len(options.keys), truncate=False
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a job, report or model over a directory of Parquet extracts."""
    with temporary_settings(spark, {ARCHIVE_SETTING: options.archive}):
        result_df = QUERIES[options.query](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _build_rules(options: Namespace) -> Rules:
    return Rules(options.min_score, options.max_kmh, options.limit_factor)


def _build_screener(spark: SparkSession, options: Namespace) -> Screener:
    store = CardStore(spark, options.store)
    return Screener(store, store.postcode_directory.read(), _build_rules(options))


def _read_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_transaction_stream(spark, options.format, dict(options.option))


def _build_stream_run(options: Namespace) -> StreamRun:
    return StreamRun(options.checkpoint, options.interval)


def _get_raw_copy_log(spark: SparkSession, options: Namespace) -> Log | None:
    return Log(spark, options.raw_copy) if options.raw_copy else None


def _build_database_source(options: Namespace) -> RelationalSource:
    if options.export:
        return ParquetExport(options.export)
    lines = (
        options.jdbc_properties.read_text().splitlines()
        if options.jdbc_properties
        else []
    )
    properties = dict(
        _parse_setting(line)
        for line in lines
        if line.strip() and not line.startswith("#")
    )
    return JdbcDatabase(options.jdbc_url, properties, options.connections)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("a setting must have the form name=value")
    return name.strip(), value.strip()


def _add_store_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="folder of the store")


def _add_csv_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--multiline", action="store_true", help="CSV fields may hold line breaks"
    )


def _add_history_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--history", required=True, help="history CSV file or folder")
    parser.add_argument(
        "--expected-rows",
        type=int,
        help="warn if the history has another number of rows",
    )


def _add_target_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", default="card_transactions", help="the store's table to load into"
    )


def _add_postcode_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--postcodes", required=True, help="postcode CSV file or folder"
    )
    parser.add_argument(
        "--postcode-line-end",
        choices=_LINE_ENDS,
        help="its line ending, if fields hold line breaks",
    )


def _add_database_arguments(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--jdbc-url", help="database that holds the member tables"
    )
    source_group.add_argument(
        "--export", help="folder that holds them as <table>.parquet instead"
    )
    parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="file of name=value lines, such as user and password",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=JdbcDatabase.connections,
        help="parallel reads of a table",
    )


def _add_import_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="source table")
    parser.add_argument(
        "--order", help="for an extract of changes, the column that orders them"
    )


def _add_rule_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--min-score",
        type=int,
        default=Rules.min_score,
        help="lowest acceptable credit score",
    )
    parser.add_argument(
        "--max-kmh", type=float, default=Rules.max_kmh, help="fastest believable travel"
    )
    parser.add_argument(
        "--limit-factor",
        type=float,
        default=Rules.limit_factor,
        help="multiplies every limit",
    )


def _add_verdict_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--status-only",
        action="store_true",
        help="write only the status to card_transactions",
    )


def _add_batch_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--messages", required=True, help="Parquet files of raw messages"
    )
    parser.add_argument(
        "--name",
        required=True,
        help="name of the portion; a name is screened only once",
    )


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--format", default="kafka", help="kafka, or a file format such as parquet"
    )
    parser.add_argument(
        "--option",
        type=_parse_setting,
        action="append",
        default=[],
        help="source option as name=value",
    )
    _add_run_arguments(parser)


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder in which progress is saved"
    )
    parser.add_argument(
        "--interval", help="such as '30 seconds'; without it, stop after catching up"
    )


def _add_raw_copy_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--raw-copy", help="table that receives the undecoded messages")


def _add_monitor_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--monitor",
        choices=_VERDICT_MONITORS,
        action="append",
        default=[],
        help="also keep this",
    )


def _add_watch_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=_FEED_JOBS)


def _add_inbox_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbox", required=True, help="folder into which the files are delivered"
    )
    parser.add_argument(
        "--sequence-column", help="column by which the sender numbers rows across files"
    )


def _add_table_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=KEYED_TABLES)


def _add_key_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("keys", type=int, nargs="+", help="card or member ids")


def _add_refresh_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--member-table", help="source table with register rows")
    parser.add_argument("--score-table", help="source table with score rows")
    parser.add_argument(
        "--order", help="for extracts of changes, the column that orders them"
    )


def _add_write_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--writes",
        required=True,
        help="Parquet files with the columns of lookup_writes",
    )


def _add_patch_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--name", help="name of the portion; a name is applied only once"
    )


def _add_partition_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--partitions",
        type=int,
        required=True,
        help="number of partitions of the topic",
    )
    parser.add_argument(
        "--screen",
        action="store_true",
        help="screen the ordered records against the store",
    )
    parser.add_argument(
        "--drain",
        metavar="NAME",
        help="at the end, release all waiting records as this portion",
    )


def _add_data_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet extracts"
    )


def _add_archive_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive",
        default="",
        help="stored history_archive to read instead of cleaning the history",
    )


def _add_output_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the job's tables")


def _add_query_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the names below"
    )
    parser.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cardscreen", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *argument_groups: Callable[[ArgumentParser], None]
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_arguments in argument_groups:
            add_arguments(subparser)

    source_args = (_add_history_arguments, _add_csv_arguments, _add_database_arguments)
    screening_args = (_add_store_arguments, _add_rule_arguments)
    tap_args = (_add_stream_arguments, _add_raw_copy_arguments)
    add_command("create-tables", _create_tables, _add_store_arguments)
    add_command(
        "load-history",
        _load_history,
        _add_store_arguments,
        _add_history_arguments,
        _add_csv_arguments,
        _add_target_arguments,
    )
    add_command(
        "load-postcodes",
        _load_postcodes,
        _add_store_arguments,
        _add_postcode_arguments,
        _add_csv_arguments,
    )
    add_command(
        "import-members",
        _import_members,
        _add_store_arguments,
        _add_database_arguments,
        _add_import_arguments,
    )
    add_command(
        "import-scores",
        _import_scores,
        _add_store_arguments,
        _add_database_arguments,
        _add_import_arguments,
    )
    add_command("ingest", _ingest, _add_store_arguments, *source_args)
    add_command("build-lookup", _build_lookup, _add_store_arguments)
    add_command(
        "refresh-lookup",
        _refresh_lookup,
        _add_store_arguments,
        _add_database_arguments,
        _add_refresh_arguments,
    )
    add_command(
        "patch-lookup",
        _patch_lookup,
        _add_store_arguments,
        _add_write_arguments,
        _add_patch_arguments,
    )
    add_command(
        "seed-positions",
        _seed_positions,
        _add_store_arguments,
        _add_data_arguments,
        _add_archive_arguments,
    )
    add_command("compact", _compact, _add_store_arguments, _add_table_arguments)
    add_command(
        "archive-history", _archive_history, _add_data_arguments, _add_output_arguments
    )
    add_command(
        "screen-batch",
        _screen_batch,
        *screening_args,
        _add_verdict_arguments,
        _add_batch_arguments,
    )
    add_command(
        "screen-stream",
        _screen_stream,
        *screening_args,
        _add_verdict_arguments,
        *tap_args,
        _add_monitor_arguments,
    )
    add_command(
        "screen-live",
        _screen_live,
        *screening_args,
        _add_stream_arguments,
        _add_write_arguments,
    )
    add_command(
        "merge-partitions",
        _merge_partitions,
        *screening_args,
        _add_stream_arguments,
        _add_partition_arguments,
    )
    add_command("tap", _tap, *tap_args)
    add_command(
        "watch",
        _watch,
        _add_watch_arguments,
        _add_output_arguments,
        _add_stream_arguments,
    )
    add_command(
        "merge-files",
        _merge_files,
        _add_store_arguments,
        _add_inbox_arguments,
        _add_run_arguments,
    )
    add_command(
        "run",
        _run_system,
        *screening_args,
        *source_args,
        _add_postcode_arguments,
        _add_stream_arguments,
    )
    add_command(
        "show", _show, _add_store_arguments, _add_table_arguments, _add_key_arguments
    )
    add_command(
        "query",
        _query,
        _add_query_arguments,
        _add_data_arguments,
        _add_archive_arguments,
    )
    return parser
