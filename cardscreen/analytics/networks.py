"""Analytics on the bipartite graph of cards and the terminals where they were used."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from cardscreen.functions.values import is_fraud, all_not_null
from cardscreen.operators.components import connected_components
from cardscreen.operators.joins import lookup_join
from cardscreen.store.scratch import materialize, materialize_with_metrics


def fraud_rings(clean_txns: DataFrame) -> DataFrame:
    """For each card with fraud at a terminal, the ring of cards and terminals that such frauds connect it to."""
    frauds = clean_txns.filter(is_fraud() & col("pos_id").isNotNull())
    pairs = materialize(
        frauds.groupBy("card_id", "pos_id").agg(count("*").alias("frauds"))
    )
    # Use each terminal's lowest card id as a hub, so its cards form a star rather than needing an edge per pair.
    hubs = pairs.groupBy("pos_id").agg(F.min("card_id").alias("hub"))
    edges = lookup_join(pairs, hubs, "pos_id").select(
        col("card_id").alias("a"), col("hub").alias("b"), "frauds"
    )
    cards = edges.groupBy(col("a").alias("node")).agg(
        F.sum("frauds").alias("frauds"),
        count_if(col("a") == col("b")).alias("terminals"),
    )
    nodes = cards.join(connected_components(edges.select("a", "b")), "node", "left")
    nodes = nodes.withColumn("component", coalesce("component", "node"))
    rings = nodes.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        count("*").alias("ring_cards"),
        F.sum("terminals").alias("ring_terminals"),
        F.sum("frauds").alias("ring_frauds"),
    )
    return lookup_join(
        nodes.select(col("node").alias("card_id"), "component"), rings, "component"
    ).drop("component")


def propagate_risk(
    clean_txns: DataFrame, damping: float = 0.5, tolerance: float = 0.0005
) -> DataFrame:
    """Propagate risk from defrauded cards through shared terminals using personalised PageRank.

    Every node's risk is within the relative ``tolerance`` of the exact solution, regardless of its distance from
    any fraud, and the risks sum to 1. Iterating on risk divided by degree makes each step a simple average.
    """
    pairs = materialize(
        clean_txns.groupBy("card_id", "pos_id").agg(
            bool_or(is_fraud()).alias("defrauded")
        )
    )
    edges = pairs.filter(all_not_null("pos_id")).select("card_id", "pos_id")
    card_degrees = pairs.groupBy("card_id").agg(
        count("pos_id").alias("degree"), bool_or("defrauded").alias("seed")
    )
    seed_risk = (1 - damping) * col("seed").cast("double") / col("degree")
    cards, metrics = materialize_with_metrics(
        card_degrees.filter(col("degree") > 0).select(
            "card_id", "degree", seed_risk.alias("level"), seed_risk.alias("gain")
        ),
        seeds=count_if(col("gain") > 0),
    )
    error_bound = math.inf if metrics["seeds"] else 0
    while error_bound > tolerance:
        cards, error_bound = _run_pagerank_iteration(edges, cards, damping)

    terminals = (
        lookup_join(edges, cards, "card_id")
        .groupBy("pos_id")
        .agg(count("*").alias("degree"), (damping * avg("level")).alias("level"))
    )
    # Total terminal risk equals ``damping`` times total card risk.
    total_risk = cards.agg((1 + damping) * F.sum(col("level") * col("degree"))).scalar()

    def select_node_risk(df: DataFrame, kind: str, id_col: str) -> DataFrame:
        risk = zeroifnull(try_divide(col("level") * col("degree"), total_risk))
        return df.select(
            lit(kind).alias("node_kind"),
            col(id_col).alias("node_id"),
            "degree",
            risk.alias("risk"),
        )

    return select_node_risk(cards, "card", "card_id").union(
        select_node_risk(terminals, "terminal", "pos_id")
    )


def _run_pagerank_iteration(
    edges: DataFrame, cards: DataFrame, damping: float
) -> tuple[DataFrame, float]:
    """Propagate the latest risk gains to terminals and back. Return the updated cards and a relative error bound.

    If no card's gain exceeds ``decay`` times its previous gain, the same holds in every later iteration
    (Collatz-Wielandt), so the remaining error is bounded by a geometric series.
    """
    by_terminal = (
        lookup_join(edges, cards, "card_id")
        .groupBy("pos_id")
        .agg((damping * avg("gain")).alias("gain"))
    )
    by_card = (
        lookup_join(edges, by_terminal, "pos_id")
        .groupBy("card_id")
        .agg((damping * avg("gain")).alias("gain"))
    )
    gain = col("gain")
    joined = cards.withColumnRenamed("gain", "previous").join(by_card, "card_id")
    updated, metrics = materialize_with_metrics(
        joined.withColumn("level", col("level") + gain),
        decay=F.max(
            when(
                gain > 0, coalesce(try_divide(gain, "previous"), lit(math.inf))
            ).otherwise(0.0)
        ),
        share=F.max(try_divide(gain, "level")),
    )
    error_bound = (
        metrics["share"] * metrics["decay"] / (1 - metrics["decay"])
        if metrics["decay"] < 1
        else math.inf
    )
    return updated.drop("previous"), error_bound
