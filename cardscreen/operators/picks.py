"""Select the first, last or top N rows per key. All reduce before the shuffle, so hot keys cause no skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, spark_partition_id, struct

_SALT_BUCKETS = 512


def last_row_per_key(df: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Return the entire row with the highest ``order`` for each key, preserving null values."""
    return _one_row_per_key(df, key, order, max_by)


def first_row_per_key(df: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Return the entire row with the lowest ``order`` for each key, preserving null values."""
    return _one_row_per_key(df, key, order, min_by)


def top_rows_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first ``limit`` rows by ``order``, numbered from 1 in ``rank_col``.

    Spark reduces every input partition to ``limit`` rows per key before the shuffle, as long as ``limit``
    is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def salted_top_rows_per_key(
    df: DataFrame, key: str, order: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Run ``top_rows_per_key`` with salting, for a low-cardinality key such as a date.

    Every input partition contributes candidates for every key, which adds up at a million partitions. They are
    therefore merged in two stages, so that each task receives only a small share of them.
    """
    salted_df = df.withColumn("_heat", spark_partition_id() % _SALT_BUCKETS)
    candidates = top_rows_per_key(
        salted_df, [key, "_heat"], order, limit, rank_col
    ).drop("_heat", rank_col)
    return top_rows_per_key(candidates, [key], order, limit, rank_col)


def _one_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = struct(*(column for column in df.columns if column not in key))
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    aggregated_df = df.groupBy(*key).agg(agg_func(value_struct, sort_key).alias("_row"))
    return aggregated_df.select(*key, "_row.*").select(*df.columns)
