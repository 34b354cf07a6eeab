"""Geographic reports on fraud and spending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from cardscreen.functions.values import round_to_cents, is_fraud, is_genuine
from cardscreen.operators.components import connected_components
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.proximity import SpatialGrid
from cardscreen.store.scratch import materialize

ALL = "(all)"
UNKNOWN = "(unknown)"
NEIGHBOURHOOD_KM = 25


def aggregate_fraud_by_place(clean_txns: DataFrame, directory: DataFrame) -> DataFrame:
    """Aggregate volume, distinct cards, recorded fraud and loss at three grains: ``town``, ``area`` and ``total``."""
    enriched_txns = _with_place_names(clean_txns, directory)
    by_card = enriched_txns.groupBy("area", "town", "card_id").agg(
        count("*").alias("txns"),
        count("label").alias("labelled"),
        count_if(is_fraud()).alias("frauds"),
        F.sum(when(is_fraud(), col("amount"))).alias("fraud_amount"),
    )
    grain = col("grain")
    # A placeholder row with null measures keeps the total in the report even when the history is empty.
    placeholder = clean_txns.sparkSession.range(1).select(lit("total").alias("grain"))
    exploded = by_card.withColumn("grain", explode(lit(["town", "area", "total"])))
    by_place = exploded.unionByName(placeholder, allowMissingColumns=True).groupBy(
        grain,
        when(grain == "total", ALL).otherwise(col("area")).alias("area"),
        when(grain == "town", col("town")).otherwise(ALL).alias("town"),
    )
    return by_place.agg(
        zeroifnull(F.sum("txns")).alias("txns"),
        count_distinct("card_id").alias("cards"),
        zeroifnull(F.sum("frauds")).alias("frauds"),
        round_to_cents(F.sum("fraud_amount")).alias("fraud_amount"),
        try_divide(F.sum("frauds"), F.sum("labelled")).alias("fraud_rate"),
    )


def compute_amount_quantiles(
    clean_txns: DataFrame,
    directory: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of genuine amounts by area and overall, with a relative rank error of at most 1/``accuracy``."""
    genuine_txns = _with_place_names(
        clean_txns.filter(is_genuine() & (col("amount") > 0)), directory
    )
    quantiles = percentile_approx(
        "amount", [permille / 1000 for permille in permilles], accuracy
    )
    by_area = genuine_txns.rollup("area").agg(
        count("*").alias("txns"),
        map_from_arrays(lit(list(permilles)), quantiles).alias("estimates"),
    )
    exploded = by_area.fillna(ALL).select(
        "area", "txns", explode("estimates").alias("permille", "approx_amount")
    )
    return exploded.select("area", "permille", "txns", "approx_amount")


def compute_neighbourhood_fraud_rates(
    clean_txns: DataFrame, directory: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Compute the recorded fraud rate within ``radius_km`` of each geocoded postcode."""
    counts = clean_txns.groupBy("postcode").agg(
        count("label").alias("labelled"), count_if(is_fraud()).alias("frauds")
    )
    geocoded = directory.filter("located").select(
        "postcode", "lat", "lon", lit(1).alias("neighbours")
    )
    grid = SpatialGrid(radius_km)
    points = materialize(grid.place(geocoded.join(counts, "postcode", "left")))
    measures = dict.fromkeys(("neighbours", "labelled", "frauds"), F.sum)
    neighbours = grid.near(points.drop(*measures), points, **measures)
    totals = neighbours.groupBy("postcode").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return totals.filter(col("labelled") > 0).withColumn(
        "fraud_rate", col("frauds") / col("labelled")
    )


def find_fraud_hotspots(
    clean_txns: DataFrame,
    directory: DataFrame,
    radius_km: float = NEIGHBOURHOOD_KM,
    min_frauds: int = 15,
) -> DataFrame:
    """Cluster postcodes with recorded fraud using DBSCAN. Each hotspot's id is its lowest core postcode.

    A postcode is a *core* point if at least ``min_frauds`` frauds lie within the radius. Core points in one grid
    cell always share a cluster, so connected components runs on cells rather than postcodes.
    """
    counts = (
        clean_txns.filter(is_fraud())
        .groupBy("postcode")
        .agg(count("*").alias("frauds"))
    )
    grid = SpatialGrid(radius_km)
    geocoded = counts.join(
        directory.filter("located").select("postcode", "lat", "lon"), "postcode"
    )
    points = materialize(grid.place(geocoded))
    neighbours = grid.near(
        points, points.withColumnRenamed("frauds", "nearby"), nearby=F.sum
    )
    classified = materialize(
        neighbours.groupBy(*points.columns).agg(
            (F.sum("nearby") >= min_frauds).alias("is_core")
        )
    )

    core_points = classified.filter("is_core")
    edges = materialize(
        grid.near(classified, core_points)
        .select("postcode", "is_core", "cell", "other_cell")
        .distinct()
    )
    candidates = lookup_join(
        edges,
        _map_cells_to_hotspots(core_points, edges.filter("is_core")),
        "other_cell",
    )
    hotspots = candidates.groupBy("postcode").agg(
        F.min("hotspot_id").alias("hotspot_id")
    )
    return classified.join(hotspots, "postcode", "left").select(
        "postcode", "frauds", "is_core", "hotspot_id"
    )


def _map_cells_to_hotspots(core_points: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``hotspot_id`` of each cell that contains a core postcode, keyed by ``other_cell``."""
    components = connected_components(
        edges.select(col("cell").alias("a"), col("other_cell").alias("b"))
    )
    min_postcodes = core_points.groupBy(col("cell").alias("node")).agg(
        F.min("postcode").alias("first")
    )
    cells = min_postcodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    hotspot_ids = cells.groupBy("component").agg(F.min("first").alias("hotspot_id"))
    return lookup_join(cells, hotspot_ids, "component").select(
        col("node").alias("other_cell"), "hotspot_id"
    )


def _with_place_names(clean_txns: DataFrame, directory: DataFrame) -> DataFrame:
    enriched_txns = lookup_join(
        clean_txns, directory.select("postcode", "area", "town"), "postcode"
    )
    return enriched_txns.fillna(UNKNOWN, subset=["area", "town"])
