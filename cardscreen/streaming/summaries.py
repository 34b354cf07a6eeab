"""Streaming jobs backed by compact summaries: heavy hitters, a Bloom filter of known visits and the scorecard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from cardscreen.functions.values import finite_or_null, all_not_null
from cardscreen.learning.scorecard import add_signals, fraud_probability
from cardscreen.operators.bloom import BloomTable
from cardscreen.operators.joins import prefilter_lookup_table
from cardscreen.operators.travel import geocode
from cardscreen.sources.messages import decode_transactions
from cardscreen.store.folder import Folder
from cardscreen.store.scratch import materialize
from cardscreen.store.table import Table
from cardscreen.streaming.runner import StreamJob, StreamRun

VISIT_KEY = ("card_id", "pos_id")
_KEY_COLUMN_BY_KIND = {"card": "card_id", "terminal": "pos_id"}


def track_heavy_keys(
    raw: DataFrame, output: Folder, run: StreamRun, counters: int = 4000
) -> StreamJob:
    """Start a query that maintains a Misra-Gries summary of the most frequent cards and terminals.

    The summary holds at most ``counters`` IDs per key kind. Counts are underestimated by at most 1/``counters``
    of the total, regardless of batch boundaries (Agarwal et al., Mergeable Summaries, 2012). The row with a null
    ID holds the exact total for its key kind.
    """
    summary_table = output.table("frequent_ids")

    def update_summary(batch_df: DataFrame, batch_name: str) -> None:
        keys_df = batch_df.unpivot(
            [], list(_KEY_COLUMN_BY_KIND), "key_kind", "key_id"
        ).filter(all_not_null("key_id"))
        counts_df = keys_df.groupingSets(
            [["key_kind", "key_id"], ["key_kind"]], "key_kind", "key_id"
        ).count()
        if summary_table.exists():
            counts_df = (
                counts_df.union(summary_table.read())
                .groupBy("key_kind", "key_id")
                .agg(F.sum("count").alias("count"))
            )
        pruned_dfs = [
            _prune_counters(counts_df.filter(col("key_kind") == kind), counters)
            for kind in _KEY_COLUMN_BY_KIND
        ]
        summary_table.replace(reduce(DataFrame.union, pruned_dfs), batch_name)

    key_columns = [
        col(column).alias(kind) for kind, column in _KEY_COLUMN_BY_KIND.items()
    ]
    query = run.for_each_batch(
        decode_transactions(raw).select(key_columns), update_summary
    )
    return StreamJob(query, lambda: find_heavy_hitters(summary_table.read()))


def find_heavy_hitters(summary_df: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Return the IDs guaranteed to account for at least ``min_share`` of the messages for their key kind."""
    totals_df = summary_df.filter("key_id IS NULL").select(
        "key_kind", col("count").alias("total")
    )
    counts_df = summary_df.filter(all_not_null("key_id")).join(totals_df, "key_kind")
    heavy_hitters_df = counts_df.filter(col("count") >= min_share * col("total"))
    return heavy_hitters_df.select(
        "key_kind", "key_id", "total", col("count").alias("approx_messages")
    )


def check_first_visits(
    raw: DataFrame, known_visits: Table, output: Folder, run: StreamRun
) -> StreamJob:
    """Start a query that flags card-terminal pairs as ``seen_before`` using only a stored ``BloomTable``."""
    bloom_filter = BloomTable.read(known_visits, VISIT_KEY)
    visit_log = output.log("checked_visits")
    visits_df = (
        decode_transactions(raw)
        .select("seq", *VISIT_KEY)
        .filter(all_not_null(*VISIT_KEY))
    )
    query = run.for_each_batch(
        visits_df,
        lambda df, name: visit_log.append(bloom_filter.probe(df, "seen_before"), name),
    )
    return StreamJob(query, visit_log.read)


def score_with_scorecard(
    raw: DataFrame,
    scorecard_df: DataFrame,
    card_features_df: DataFrame,
    postcodes_df: DataFrame,
    output: Folder,
    run: StreamRun,
) -> StreamJob:
    """Start scoring messages with the saved scorecard, quarantining those without a valid card, amount or timestamp.

    The card features and postcode directory are materialized once at startup and are not refreshed.
    """
    card_features_df, postcodes_df = materialize(card_features_df), materialize(
        postcodes_df
    )
    probability = fraud_probability(scorecard_df)
    score_log = output.sifted("model_scores", raw="payload")
    is_invalid = (
        col("card_id").isNull()
        | finite_or_null("amount").isNull()
        | col("txn_ts").isNull()
    )

    def write_scores(batch_df: DataFrame, batch_name: str) -> bool:
        features_df = add_signals(
            geocode(batch_df, postcodes_df),
            prefilter_lookup_table(card_features_df, batch_df, "card_id"),
        )
        scored_df = features_df.select(
            *batch_df.columns, when(~is_invalid, probability).alias("fraud_probability")
        )
        return score_log.append(scored_df, is_invalid, batch_name)

    txns_df = decode_transactions(raw).select(
        "seq", "card_id", "amount", "postcode", "txn_ts", "payload"
    )
    query = run.for_each_batch(
        txns_df.withColumn("payload", when(is_invalid, col("payload"))), write_scores
    )
    return StreamJob(query, score_log.accepted)


def _prune_counters(counts_df: DataFrame, counters: int) -> DataFrame:
    """Keep one key kind's total and top IDs, decrementing each ID's count by the largest evicted count."""
    top_df = counts_df.orderBy(desc("count"), "key_id").limit(counters + 2)
    kind_window = Window.partitionBy("key_kind")
    decrement = when(
        count("key_id").over(kind_window) > counters, F.min("count").over(kind_window)
    ).otherwise(0)
    adjusted_count = when(col("key_id").isNull(), col("count")).otherwise(
        col("count") - decrement
    )
    return top_df.withColumn("count", adjusted_count).filter(col("count") > 0)
