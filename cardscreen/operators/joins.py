"""Many-to-one joins against lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardscreen.functions.values import all_not_null


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``join_keys``, adding its non-key columns. Null keys never match.

    There is no broadcast hint: Spark broadcasts ``lookup_df`` only when its size is under the session's
    threshold. Above that, adaptive query execution splits skewed partitions across tasks, but only if the
    join does not share its shuffles with an upstream or downstream aggregation. The null-safe comparison
    ensures this, because Spark partitions it by derived expressions rather than the raw join keys.
    """
    key_aliases = {column: f"_lookup_{column}" for column in join_keys}
    right_df = lookup_df.filter(all_not_null(*join_keys)).withColumnsRenamed(
        key_aliases
    )
    join_condition = [
        col(column).eqNullSafe(col(alias)) for column, alias in key_aliases.items()
    ]
    return df.join(right_df, join_condition, how).drop(*key_aliases.values())


def prefilter_lookup_table(
    lookup_df: DataFrame, df: DataFrame, *join_keys: str
) -> DataFrame:
    """Filter a large lookup table down to the keys present in a small DataFrame.

    An outer join cannot broadcast its preserved side, so it would shuffle the whole lookup table. This semi join
    can broadcast the keys of ``df``, leaving a small lookup table for the outer join.
    """
    return lookup_df.join(
        df.select(*join_keys).distinct(), list(join_keys), "left_semi"
    )
