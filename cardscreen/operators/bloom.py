"""A distributed Bloom filter stored as a table of 64-bit words, so it does not have to fit on one machine.

All bits for a key fall in the same word (Putze, Sanders and Singler, 2007), so building the filter takes one
aggregation and probing it takes one join. At 16 bits per key, the false positive rate is about 0.5%.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from cardscreen.operators.joins import lookup_join, prefilter_lookup_table
from cardscreen.store.table import Table

_BITS_PER_KEY = 16
_NUM_HASHES = 6


@dataclass(frozen=True)
class BloomTable:
    """A Bloom filter over the values of the ``key`` columns, with false positives but no false negatives."""

    key: Sequence[str]
    word_count: int
    words: DataFrame

    @staticmethod
    def write(df: DataFrame, key: Sequence[str], target: Table) -> None:
        """Write a filter of the keys in ``df`` to ``target``, sized by their approximate distinct count."""
        distinct_count = df.agg(approx_count_distinct(xxhash64(*key))).first()[0]
        word_count = max(1, math.ceil(distinct_count * _BITS_PER_KEY / 64))
        words = df.groupBy(_word_index(key, word_count).alias("word")).agg(
            bit_or(_bit_mask(key)).alias("bits")
        )
        target.replace(words.withColumn("word_count", lit(word_count).cast("long")))

    @classmethod
    def read(cls, source: Table, key: Sequence[str]) -> BloomTable:
        """Load a stored filter."""
        filter_df = source.read()
        first_row = filter_df.first()
        return cls(
            key,
            first_row.word_count if first_row else 1,
            filter_df.select("word", "bits"),
        )

    def probe(self, df: DataFrame, name: str) -> DataFrame:
        """Add the boolean column ``name``, which is false if the row's key is definitely not in the set."""
        indexed_df = df.withColumn("word", _word_index(self.key, self.word_count))
        joined_df = lookup_join(
            indexed_df, prefilter_lookup_table(self.words, indexed_df, "word"), "word"
        )
        mask = _bit_mask(self.key)
        return joined_df.withColumn(
            name, col("bits").bitwiseAND(mask).eqNullSafe(mask)
        ).drop("word", "bits")


def _word_index(key: Sequence[str], word_count: int) -> Column:
    return pmod(xxhash64(*key), lit(word_count))


def _bit_mask(key: Sequence[str]) -> Column:
    """Build the key's bit mask within its word. Each bit position comes from six bits of a second hash."""
    hash_expr = f"xxhash64('bits', {', '.join(key)})"
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
            for i in range(_NUM_HASHES)
        )
    )
