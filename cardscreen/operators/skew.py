"""Skew handling: split the ordered rows of hot keys into blocks that separate tasks can process.

A company card can account for a third of all transactions. Salting does not help when rows must be processed
in order, so hot keys are range-partitioned instead, with a small amount of state carried between blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

BLOCK = "_block"
BLOCK_ROWS_SETTING = "spark.cardscreen.blockRows"
_DEFAULT_BLOCK_ROWS = 50_000
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class SkewSplits:
    """Hot keys and their split points. Splits affect only how work is distributed, never the results."""

    is_busy: Column
    """Whether a row belongs to a hot key. References only the key columns."""
    position: Column
    """A row's sort key across the rows of all hot keys."""
    points: DataFrame
    """A single row with the sorted array of positions at which a new block begins."""
    block_count: int

    @classmethod
    def find(
        cls, df: DataFrame, key_columns: Sequence[str], order_columns: Sequence[str]
    ) -> SkewSplits | None:
        """Detect hot keys and sample their rows to choose split points. Return None if there are no hot keys.

        A key is hot when it has more rows than ``spark.cardscreen.blockRows``. Hot keys and blocks are each capped
        at four per shuffle task, so the data collected to the driver scales with the cluster rather than the input,
        and any key excluded by the cap has less than a quarter of an average task's rows.
        """
        spark = df.sparkSession
        block_rows = rows_per_block(spark)
        max_blocks = _BLOCKS_PER_TASK * _task_count(spark)
        key_hash = xxhash64(*key_columns)
        counts_df = df.groupBy(key_hash).count().filter(col("count") > block_rows)
        hot_key_counts = dict(
            counts_df.orderBy(desc("count")).limit(max_blocks).collect()
        )
        if not hot_key_counts:
            return None

        is_hot_key = key_hash.isin(list(hot_key_counts))
        position = struct(key_hash.alias("_key"), *order_columns)
        block_count = min(
            math.ceil(sum(hot_key_counts.values()) / block_rows), max_blocks
        )
        sample_fraction = min(
            1.0, _SAMPLES_PER_BLOCK * block_count / sum(hot_key_counts.values())
        )
        sample_df = (
            df.filter(is_hot_key)
            .sample(sample_fraction, seed=0)
            .agg(sort_array(collect_list(position)).alias("sample"))
        )
        boundaries = F.filter(
            "sample", lambda _, index: (index + 1) % _SAMPLES_PER_BLOCK == 0
        )
        split_points = sample_df.select(boundaries.alias("points")).toArrow()
        return cls(
            is_hot_key,
            position,
            spark.createDataFrame(split_points),
            len(split_points["points"][0]) + 1,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``BLOCK`` index by binary search. It increases in sort order for hot keys and is 0 for others."""
        initial_columns = {
            "_points": self.points.scalar(),
            "_at": when(self.is_busy, self.position),
            BLOCK: lit(0),
        }
        assigned_df = df.withColumns(initial_columns)
        for bit in reversed(range((self.block_count - 1).bit_length())):
            candidate_block = col(BLOCK) + (1 << bit)
            reached_boundary = get("_points", candidate_block - 1) <= col("_at")
            assigned_df = assigned_df.withColumn(
                BLOCK, when(reached_boundary, candidate_block).otherwise(col(BLOCK))
            )
        return assigned_df.drop("_points", "_at")


def rows_per_block(spark: SparkSession) -> int:
    """Return the configured number of rows of one key that a single task may process."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS)))


def _task_count(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
