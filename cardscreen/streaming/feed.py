"""Feed preparation for event-time jobs: routing by delay, deduplication and health monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    octet_length,
    struct,
    to_json,
    when,
    zeroifnull,
)

from cardscreen.functions.times import DAY, HOUR, MINUTE, period_start, seconds_between
from cardscreen.operators.picks import first_row_per_key
from cardscreen.schemas import MESSAGE_FIELDS
from cardscreen.sources.messages import decode_transactions
from cardscreen.store.folder import Folder
from cardscreen.streaming.runner import StreamJob, StreamRun

# A timely message arrives between five minutes before its transaction time (to allow for clock skew) and a day after.
MAX_EARLY_SECONDS = 5 * MINUTE
MAX_LATE_SECONDS = DAY


def add_route(raw: DataFrame) -> DataFrame:
    """Decode the messages, and add ``delay_seconds`` and ``route``: no_card, bad_time, early, late or timely."""
    delay = col("delay_seconds")
    route = (
        when(col("card_id").isNull(), "no_card")
        .when(col("txn_ts").isNull(), "bad_time")
        .when(delay < -MAX_EARLY_SECONDS, "early")
        .when(delay > MAX_LATE_SECONDS, "late")
        .otherwise("timely")
    )
    with_delay = decode_transactions(raw).withColumn(
        "delay_seconds", seconds_between("txn_ts", "arrived_at")
    )
    return with_delay.withColumn("route", route)


def timely_messages(raw: DataFrame) -> DataFrame:
    """Return the decoded messages whose route is ``timely``."""
    return (
        add_route(raw)
        .filter(col("route") == "timely")
        .select("seq", "arrived_at", *MESSAGE_FIELDS, "txn_ts")
    )


def route_messages(raw: DataFrame, output: Folder, run: StreamRun) -> StreamJob:
    """Start a job that accepts timely messages and quarantines the rest with their route and payload."""
    routed = output.sifted("routed_messages", raw="payload")
    is_rejected = col("route") != "timely"
    query = run.write_each_batch(
        add_route(raw), lambda batch, name: routed.append(batch, is_rejected, name)
    )
    return StreamJob(query, routed.read)


def drop_resent_messages(raw: DataFrame, output: Folder, run: StreamRun) -> StreamJob:
    """Start deduplicating timely messages, appending the first occurrence of each to a table.

    Duplicates share a transaction time, so the deduplication state is partitioned by day. A micro-batch is
    compared only with the partitions for its own days, however old they are.
    """
    key_schema = {"txn_ts": "TIMESTAMP", "content": "STRING"}
    seen = output.daily("seen_messages", key_schema, "txn_ts", *key_schema)
    deduplicated = output.log("unique_messages")
    # Adding 0.0 normalizes -0.0 to 0.0. Serializing to JSON makes the comparison null-safe and NaN-safe.
    content = to_json(struct(*MESSAGE_FIELDS).withField("amount", col("amount") + 0.0))

    def process_batch(batch: DataFrame, name: str) -> None:
        messages = batch.withColumn("content", content)
        days = seen.days_of(batch)
        if not deduplicated.has(name):
            existing_keys = seen.read(days, messages.select(*key_schema))
            new_messages = first_row_per_key(messages, seen.key, "seq").join(
                existing_keys, seen.key, "left_anti"
            )
            deduplicated.append(new_messages.select(*batch.columns), name)
        seen.upsert_rows(
            deduplicated.read(name).withColumn("content", content), days, name
        )

    return StreamJob(
        run.for_each_batch(timely_messages(raw), process_batch),
        lambda: deduplicated.read().drop("txn_ts"),
    )


def watch_feed_health(raw: DataFrame, output: Folder, run: StreamRun) -> StreamJob:
    """Start maintaining a table of hourly volume, unusable message counts and delay per topic partition.

    No watermark is set: the state is only one small row per partition and hour, and this job must not drop
    data from a badly lagging partition.
    """
    route = col("route")
    grouped = add_route(raw).groupBy(
        "topic_partition", period_start("arrived_at", HOUR).alias("hour_start")
    )
    metrics = grouped.agg(
        count("*").alias("messages"),
        F.sum(zeroifnull(octet_length("payload"))).alias("payload_bytes"),
        count_if(route.isin("no_card", "bad_time")).alias("unusable"),
        count_if(route.isin("early", "late")).alias("untimely"),
        F.max(when(route == "timely", col("delay_seconds"))).alias("max_delay_seconds"),
        F.max("seq").alias("last_seq"),
    )
    return run.upsert_changes(
        metrics, output.keyed("feed_health", "topic_partition", "hour_start")
    )
