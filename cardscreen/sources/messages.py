"""Readers and parsers for the transaction message topic.

A raw message has the columns ``seq`` (arrival order), ``topic_partition``, ``arrived_at`` and ``payload``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, struct, when
from pyspark.sql.types import StructType

from cardscreen import schemas
from cardscreen.functions.times import parse_time
from cardscreen.operators.timeline import Timeline, running_max, running_sum
from cardscreen.store.table import Log

# Five-minute timeouts tolerate an idle or slow broker; the offset limit bounds micro-batch size during a backlog.
KAFKA_DEFAULTS = {
    "kafka.fetch.max.wait.ms": "300000",
    "kafka.request.timeout.ms": "300000",
    "maxOffsetsPerTrigger": "50000000",
}
ARRIVAL_ORDER = ("order_ts", "topic_partition", "partition_offset")


def read_transaction_stream(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    column_types: Mapping[str, str] = schemas.RAW_MESSAGE,
) -> DataFrame:
    """Read a stream of raw messages from ``kafka``, or from a file source with the schema ``column_types``.

    ``options`` are passed to the Spark source: brokers and topic for Kafka, ``path`` for files.
    """
    reader = spark.readStream.format(source_format)
    if source_format == "kafka":
        return from_kafka_records(
            reader.options(**{**KAFKA_DEFAULTS, **options}).load()
        )
    return reader.schema(schemas.to_ddl(column_types)).options(**options).load()


def read_stored_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read raw messages from Parquet files, or from a tap table, which stores the payload as ``raw_value``."""
    tap_log = Log(spark, path)
    stored_df = (
        tap_log.read().withColumnRenamed("raw_value", "payload")
        if tap_log.exists()
        else spark.read.parquet(path)
    )
    return stored_df.select(
        [col(name).cast(data_type) for name, data_type in schemas.RAW_MESSAGE.items()]
    )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to raw messages sequenced by arrival, keeping ``partition_offset`` to identify each.

    Offsets are not comparable across partitions, so ordering uses broker timestamps. Streaming DataFrames do not
    support row numbering, so their ``seq`` is a struct of timestamp, partition and offset until ``StreamRun``
    numbers each micro-batch.
    """
    raw_df = kafka_df.select("partition", "offset", "timestamp", "value").toDF(
        *schemas.TOPIC_RECORD
    )
    seq_df = raw_df.withColumn(
        "seq", struct("arrived_at", "topic_partition", "partition_offset")
    )
    return (seq_df if raw_df.isStreaming else number_by_arrival(seq_df)).select(
        *schemas.RAW_MESSAGE, "partition_offset"
    )


def needs_sequence_numbers(df: DataFrame) -> bool:
    """Return whether ``seq`` is still the struct from a Kafka stream rather than a sequence number."""
    return any(
        field.name == "seq" and isinstance(field.dataType, StructType)
        for field in df.schema
    )


def number_by_arrival(df: DataFrame, start_seq: int = 0) -> DataFrame:
    """Replace the Kafka ``seq`` struct with sequence numbers from ``start_seq``. Scans the input several times."""
    records_df = df.select("seq.*", struct("*").alias("row"))
    census = records_df.withColumnRenamed("arrived_at", "order_ts")
    numbered_df = number_in_order(add_order_time(records_df), start_seq, census)
    seq = when(col("row.seq").isNotNull(), col("seq"))
    return numbered_df.select(col("row").withField("seq", seq).alias("row")).select(
        "row.*"
    )


def add_order_time(records_df: DataFrame, census: DataFrame | None = None) -> DataFrame:
    """Add ``order_ts``, the running maximum of ``arrived_at`` per topic partition.

    This preserves offset order even if the clock moves backwards.
    """
    timeline = Timeline.of(
        records_df, ["topic_partition"], ["partition_offset"], census
    )
    return timeline.add(order_ts=running_max(col("arrived_at"))).rows()


def number_in_order(
    records_df: DataFrame, start_seq: int, census: DataFrame
) -> DataFrame:
    """Add ``seq``, numbering rows from ``start_seq`` in ``ARRIVAL_ORDER``. See ``Timeline.of`` for ``census``."""
    keyed_df, census = (
        df.withColumn("_topic", col("partition_offset").isNotNull())
        for df in (records_df, census)
    )
    numbered_df = (
        Timeline.of(keyed_df, ["_topic"], ARRIVAL_ORDER, census)
        .add(seq=running_sum(lit(1)))
        .rows()
    )
    return numbered_df.withColumn("seq", col("seq") + (start_seq - 1)).drop("_topic")


def decode_transactions(raw_df: DataFrame) -> DataFrame:
    """Parse the JSON payload into its six typed fields and add ``txn_ts``. Malformed payloads never raise.

    A type mismatch nulls only the affected field; a payload that is not a JSON object nulls all six.
    """
    parsed_payload = from_json(
        col("payload").cast("string"), schemas.to_ddl(schemas.MESSAGE_FIELDS)
    )
    # Use a generator so the JSON is parsed once. With a projection, each downstream filter would parse it again.
    return raw_df.select("*", inline(array(parsed_payload))).withColumn(
        "txn_ts", parse_time("transaction_dt")
    )


def drop_missing_card(transactions_df: DataFrame) -> DataFrame:
    """Drop transactions with a null ``card_id``, which include all malformed messages."""
    return transactions_df.filter(col("card_id").isNotNull())
