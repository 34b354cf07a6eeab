"""Merge of topic partitions into a global arrival order, regardless of partition lag.

A record's position is final once every partition has delivered a record that sorts no earlier. Until then it is
buffered in a table. An idle partition therefore blocks the others, which is the trade-off for a deterministic order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, fields, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from cardscreen.functions.times import DAY
from cardscreen.functions.values import all_not_null
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.timeline import Timeline, running_sum
from cardscreen.schemas import TOPIC_RECORD
from cardscreen.sources.messages import (
    ARRIVAL_ORDER,
    add_order_time,
    decode_transactions,
    number_in_order,
)
from cardscreen.store.folder import Folder
from cardscreen.store.keyed import empty_dataframe
from cardscreen.store.scratch import cached
from cardscreen.streaming.runner import BatchHandler, StreamJob, StreamRun

_RECORD_KEY = ["topic_partition", "partition_offset"]
_MICROS_PER_DAY = DAY * 10**6
_MIN_TIMESTAMP_MICROS = -(2**62)


@dataclass(frozen=True)
class _PartitionProgress:
    """A partition's high-water marks for received and released records. Times are ``order_ts`` in microseconds."""

    topic_partition: int
    received_offset: int = -1
    received_time: int = _MIN_TIMESTAMP_MICROS
    released_offset: int = -1
    released_time: int = _MIN_TIMESTAMP_MICROS
    released: int = 0


class PartitionMerger:
    """Appends each topic record to ``ordered`` exactly once, with its ``seq`` and 1-based per-card ``card_turn``.

    Every partition must deliver records in offset order. ``consumers`` are called with each batch of ordered,
    decoded records and the batch name; a batch may be redelivered after a failure.
    """

    def __init__(
        self,
        output: Folder,
        partitions: Iterable[int],
        consumers: Sequence[BatchHandler] = (),
    ):
        self.ordered = output.log("ordered_records")
        self._received = output.daily(
            "received",
            {**TOPIC_RECORD, "order_ts": "TIMESTAMP"},
            "order_ts",
            *_RECORD_KEY,
        )
        self._turns = output.keyed("card_turns", "card_id")
        self._turns.create({"card_id": "BIGINT", "turns": "BIGINT"})
        self._progress = output.table("partition_progress")
        self._spark = output.spark
        self._partitions = list(partitions)
        self._consumers = consumers

    def start(self, records: DataFrame, run: StreamRun) -> StreamJob:
        """Start merging a stream with the columns of ``schemas.TOPIC_RECORD``."""
        return StreamJob(
            run.for_each_batch(records.select(*TOPIC_RECORD), self._take),
            self.ordered.read,
        )

    def drain(self, name: str) -> None:
        """Flush all buffered records as one batch. Call after the topic has ended and the stream has been stopped."""
        self._take(empty_dataframe(self._spark, TOPIC_RECORD), name, is_last=True)

    def _take(self, batch: DataFrame, name: str, is_last: bool = False) -> None:
        """Process a micro-batch. Per-partition progress is committed last, so a retry starts from the same state."""
        if self._progress.has(name):
            return
        progress = {
            partition: _PartitionProgress(partition) for partition in self._partitions
        }
        if self._progress.exists():
            progress |= {
                row.topic_partition: _PartitionProgress(*row)
                for row in self._progress.read().collect()
            }
        progress |= self._receive(batch, progress, name)

        with cached(decode_transactions(self._certain(progress, is_last))) as ready:
            first_seq = sum(state.released for state in progress.values())
            self.ordered.append(
                number_in_order(self._with_turns(ready), first_seq, census=ready), name
            )
        released = self.ordered.read(name)
        self._turns.upsert_rows(
            released.groupBy("card_id").agg(F.max("card_turn").alias("turns")),
            name=name,
        )
        for consumer in self._consumers:
            consumer(released, name)

        for partition, offset, ts, count in _collect_partition_stats(released):
            state, total = progress[partition], progress[partition].released + count
            progress[partition] = replace(
                state, released_offset=offset, released_time=ts, released=total
            )
        self._progress.replace(self._frame(progress), name)

    def _receive(
        self, batch: DataFrame, progress: dict[int, _PartitionProgress], name: str
    ) -> dict[int, _PartitionProgress]:
        """Buffer previously unseen records and return the updated progress of their partitions."""
        with_progress = lookup_join(batch, self._frame(progress), "topic_partition")
        new_records = with_progress.filter(
            "partition_offset > coalesce(received_offset, -1)"
        ).dropDuplicates(_RECORD_KEY)
        monotonic_ts = greatest("order_ts", timestamp_micros("received_time"))
        with cached(
            add_order_time(new_records, census=batch).withColumn(
                "order_ts", monotonic_ts
            )
        ) as timestamped:
            stats = _collect_partition_stats(timestamped)
            if unknown := {row.topic_partition for row in stats} - progress.keys():
                raise ValueError(
                    f"records came from the partitions {sorted(unknown)}, which were not announced"
                )
            self._received.upsert_rows(
                timestamped, self._received.days_of(timestamped), name
            )
        return {
            partition: replace(
                progress[partition], received_offset=offset, received_time=ts
            )
            for partition, offset, ts, _ in stats
        }

    def _certain(
        self, progress: dict[int, _PartitionProgress], is_last: bool
    ) -> DataFrame:
        """Return the buffered records that no future record can precede."""
        watermarks = sorted(
            (state.received_time, state.topic_partition) for state in progress.values()
        ) or [(_MIN_TIMESTAMP_MICROS, 0)]
        cutoff_ts, cutoff_partition = watermarks[-1 if is_last else 0]
        pending_since = [
            state.released_time
            for state in progress.values()
            if state.released_offset < state.received_offset
        ]
        days = range(
            min(pending_since, default=cutoff_ts) // _MICROS_PER_DAY,
            cutoff_ts // _MICROS_PER_DAY + 1,
        )
        received = self._received.read(days)
        ts = unix_micros("order_ts")
        eligible = received.filter(
            (ts < cutoff_ts)
            | ((ts == cutoff_ts) & (col("topic_partition") <= cutoff_partition))
        )
        unreleased = lookup_join(
            eligible, self._frame(progress), "topic_partition"
        ).filter("partition_offset > released_offset")
        return unreleased.select(*received.columns)

    def _with_turns(self, records: DataFrame) -> DataFrame:
        numbered = (
            Timeline.of(records, ["card_id"], ARRIVAL_ORDER)
            .add(card_turn=running_sum(lit(1)))
            .rows()
        )
        with_prior_counts = lookup_join(
            numbered, self._turns.read(only=records.select("card_id")), "card_id"
        )
        card_seq = when(all_not_null("card_id"), zeroifnull("turns") + col("card_turn"))
        return with_prior_counts.withColumn("card_turn", card_seq).drop("turns")

    def _frame(self, progress: dict[int, _PartitionProgress]) -> DataFrame:
        schema = pa.schema(
            {field.name: pa.int64() for field in fields(_PartitionProgress)}
        )
        return self._spark.createDataFrame(
            pa.Table.from_pylist(list(map(asdict, progress.values())), schema)
        )


def _collect_partition_stats(records: DataFrame) -> list:
    """Collect the maximum offset, latest timestamp and record count of each partition."""
    aggs = F.max("partition_offset"), unix_micros(F.max("order_ts")), F.count("*")
    return records.groupBy("topic_partition").agg(*aggs).collect()
