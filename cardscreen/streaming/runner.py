"""Run streaming queries with exactly-once micro-batch writes to tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardscreen.session import temporary_settings
from cardscreen.sources.messages import needs_sequence_numbers, number_by_arrival
from cardscreen.store.keyed import KeyedTable
from cardscreen.store.scratch import cached, scratch_path

BatchHandler = Callable[[DataFrame, str], object]
"""Callback that takes a micro-batch and its batch name."""

BatchWriter = Callable[[DataFrame, str], bool]
"""Callback that writes a named micro-batch and returns False if it was already written."""

# Defaults for settings the session does not override. RocksDB keeps state off-heap. No-data micro-batches
# are disabled because results are emitted as they change.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_QUERY_START_LOCK = Lock()
_SEQS_PER_BATCH = 1 << 36
_INJECTED_FAILURE_MESSAGE = "stopped on purpose for a restart drill"


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a callable that reads its current results."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its results."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming query.

    With an ``interval`` such as ``"30 seconds"``, the query runs until stopped. Otherwise it processes the
    available data and terminates, which suits scheduled jobs. ``state_partitions`` is fixed when the checkpoint
    is first created and defaults to the session's shuffle partition count.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> StreamRun:
        """Configure a one-off ``availableNow`` run with a scratch checkpoint and one state partition per core."""
        return cls(
            scratch_path(spark, "checkpoint"),
            state_partitions=spark.sparkContext.defaultParallelism,
        )

    def start(
        self,
        stream_df: DataFrame,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    ) -> StreamingQuery:
        """Start writing the stream to the sink set up by ``configure_sink``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            configure_sink(stream_df.writeStream)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        spark = stream_df.sparkSession
        with _QUERY_START_LOCK:
            settings = {
                key: spark.conf.get(key, default)
                for key, default in _STATE_DEFAULTS.items()
            }
            if self.state_partitions:
                settings["spark.sql.shuffle.partitions"] = self.state_partitions
            with temporary_settings(spark, settings):
                return writer.start()

    def write_each_batch(
        self,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that performs one idempotent write per micro-batch, such as ``Log.append``.

        Batch IDs reset with a new checkpoint, so the batch name also includes the checkpoint's query ID.
        An error stops the query, and the batch is replayed under the same name on restart.
        Kafka messages are assigned their numeric ``seq`` here, which increases across batches.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Queries run in a cloned session. Rebind to the original to reuse compiled code and Python workers.
            df = (
                spark.range(0)
                .select()
                .limit(0)
                .unionByName(batch_df, allowMissingColumns=True)
            )
            batch_name = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
            if needs_sequence_numbers(df):
                with cached(df):
                    write_batch(
                        number_by_arrival(df, batch_id * _SEQS_PER_BATCH), batch_name
                    )
            elif not write_batch(df, batch_name):
                # Force evaluation: stateful operators only commit their state when the batch is computed.
                df.write.save(format="noop", mode="append")

        return self.start(
            stream_df,
            lambda writer: writer.outputMode(output_mode).foreachBatch(process_batch),
        )

    def upsert_changes(self, aggregates_df: DataFrame, table: KeyedTable) -> StreamJob:
        """Start syncing a table with a streaming aggregation by upserting the groups updated in each batch."""
        query = self.write_each_batch(
            aggregates_df,
            lambda updates_df, name: table.upsert_rows(updates_df, name=name),
            "update",
        )
        return StreamJob(query, table.read)

    def for_each_batch(
        self, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Like ``write_each_batch``, but cache each micro-batch for handlers that read it multiple times."""

        def write_batch(batch_df: DataFrame, batch_name: str) -> bool:
            with cached(batch_df):
                handler(batch_df, batch_name)
            return True

        return self.write_each_batch(stream_df, write_batch)


def inject_failure_and_restart(
    start_query: Callable[[Sequence[BatchHandler]], StreamingQuery],
) -> StreamingQuery:
    """Fail the query between writing its first batch and committing it to the checkpoint, then restart it.

    ``start_query`` starts the query, taking extra handlers to run after each batch is written.
    """

    def inject_failure(batch_df: DataFrame, batch_name: str) -> None:
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    try:
        start_query([inject_failure]).awaitTermination()
    except StreamingQueryException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    return start_query([])
