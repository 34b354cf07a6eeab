"""Replay stored rows as a stream, to backfill a streaming job or test it on historical data."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession

from cardscreen.sources.messages import read_transaction_stream
from cardscreen.store import files
from cardscreen.store.scratch import scratch_path

MIN_BATCHES_SETTING = "spark.cardscreen.replay.minBatches"
_MIN_ROWS_PER_FILE = 10_000
_MAX_ROWS_PER_FILE = 1_000_000


def replay(df: DataFrame, *order_by: str) -> DataFrame:
    """Replay the DataFrame as a stream, with micro-batches ordered by ``order_by`` (default ``seq``)."""
    return df.sparkSession.readStream.load(
        format="parquet", schema=df.schema, **replay_files(df, *order_by)
    )


def replay_messages(messages_df: DataFrame) -> DataFrame:
    """Replay raw messages as a stream, using the same reader as a live source."""
    return read_transaction_stream(
        messages_df.sparkSession, "parquet", replay_files(messages_df)
    )


def replay_files(df: DataFrame, *order_by: str) -> dict[str, str]:
    """Stage the DataFrame as range-partitioned Parquet files and return the file source options to stream them.

    Each micro-batch reads at most one file of bounded size per core. The minimum number of micro-batches is
    ``spark.cardscreen.replay.minBatches`` (default 2).
    """
    spark = df.sparkSession
    row_count = df.count()
    num_cores = spark.sparkContext.defaultParallelism
    num_batches = max(
        int(spark.conf.get(MIN_BATCHES_SETTING, "2")),
        math.ceil(row_count / (num_cores * _MAX_ROWS_PER_FILE)),
    )
    files_per_batch = max(
        1, min(num_cores, row_count // (num_batches * _MIN_ROWS_PER_FILE))
    )
    staging_dir = scratch_path(spark, "replay")
    df.repartitionByRange(
        num_batches * files_per_batch, *(order_by or ["seq"])
    ).write.parquet(staging_dir)

    # The file source orders by modification time, so set the times to follow the file names, which are in range order.
    file_names = files.glob(spark, staging_dir, "part-*")
    for epoch_seconds, file_name in enumerate(
        file_names, start=int(time.time()) - len(file_names)
    ):
        files.set_modification_time(
            spark, f"{staging_dir}/{file_name}", epoch_seconds * 1000
        )
    return {"path": staging_dir, "maxFilesPerTrigger": str(files_per_batch)}


class PacedReplay:
    """A replay source that lets the caller deliver raw messages in batches while the streaming query runs."""

    def __init__(self, spark: SparkSession):
        self._spark, self._portions = spark, 0
        self._folder = files.create_temporary_folder(
            spark, scratch_path(spark, "topic")
        )

    def stream(self) -> DataFrame:
        """Stream the messages in delivery order, then by ``seq`` within each delivered batch."""
        options = {
            "path": f"{self._folder}/*",
            "maxFilesPerTrigger": str(self._spark.sparkContext.defaultParallelism),
        }
        return read_transaction_stream(self._spark, "parquet", options)

    def deliver(self, messages_df: DataFrame) -> None:
        """Publish a batch of messages atomically. The query must have finished processing the previous batch."""
        self._portions += 1
        files.rename(
            self._spark,
            replay_files(messages_df)["path"],
            f"{self._folder}/{self._portions}",
        )
