from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from cardscreen.operators import timeline
from cardscreen.operators.bloom import BloomTable
from cardscreen.operators.components import connected_components
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.picks import (
    first_row_per_key,
    last_row_per_key,
    salted_top_rows_per_key,
)
from cardscreen.operators.proximity import SpatialGrid
from cardscreen.store.table import Table
from tests import brute_force
from tests.support import assert_rows, frame


def test_first_and_last_row_per_key_return_entire_rows(spark):
    df = frame(
        spark,
        "seq INT, key INT, value STRING",
        [(2, 1, "middle"), (3, 1, None), (1, 1, "first"), (4, 2, "")],
    )
    assert_rows(last_row_per_key(df, ["key"], "seq"), [(3, 1, None), (4, 2, "")])
    assert_rows(first_row_per_key(df, ["key"], "seq"), [(1, 1, "first"), (4, 2, "")])


def test_salted_top_rows_merges_candidates_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "id % 2 AS board", "id * 37 % 1000 AS points"
    )
    top_df = salted_top_rows_per_key(df, "board", [desc("points")], 2, "place")
    assert_rows(top_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])


def test_lookup_join_does_not_match_null_keys(spark):
    lookup_df = frame(spark, "key BIGINT, value STRING", [(0, "zero"), (None, "null")])
    joined_df = lookup_join(
        frame(spark, "key BIGINT", [(0,), (None,), (1,)]), lookup_df, "key"
    )
    assert_rows(joined_df, [(0, "zero"), (None, None), (1, None)])


def test_running_aggregates_are_exact_across_blocks_of_skewed_keys(harsh):
    rng = random.Random(0)
    keys = rng.choices([1, None, 2, *range(10, 30)], [30, 15, 10, *[1] * 20], k=700)
    rows = [
        (key, seq, seq if rng.random() < 0.02 else None) for seq, key in enumerate(keys)
    ]
    input_timeline = timeline.Timeline.of(
        frame(harsh, "key INT, seq INT, rare INT", rows), ["key"], ["seq"]
    )
    assert input_timeline.cuts.block_count > 5
    result = input_timeline.add(
        before=timeline.previous_row("seq"),
        after=timeline.next_row("seq"),
        known=timeline.last_non_null(col("rare")),
        total=timeline.running_sum(col("rare")),
        trailing=timeline.values_before(col("seq"), 90),
        sparse=timeline.values_before(col("rare"), 2),
    ).add(
        highest=timeline.running_max(-col("known")),
        lowest=timeline.running_min(col("known")),
    )

    expected = []
    for key, seq, _ in rows:
        seqs, values = zip(*(row[1:] for row in rows if row[0] == key))
        idx = seqs.index(seq)
        non_null = [value for value in values[: idx + 1] if value is not None]
        aggregates = (
            (non_null[-1], sum(non_null), -non_null[0], non_null[0])
            if non_null
            else (None,) * 4
        )
        trailing_arrays = (
            list(seqs[:idx][-90:]),
            [value for value in non_null if value != seq][-2:],
        )
        expected.append(
            (
                seq,
                [None, *seqs][idx],
                [*seqs, None][idx + 1],
                *trailing_arrays,
                *aggregates,
            )
        )
    lag_lead_cols = [col(name).seq.alias(name) for name in ("before", "after")]
    actual_df = result.rows().select(
        "seq",
        *lag_lead_cols,
        "trailing",
        "sparse",
        "known",
        "total",
        "highest",
        "lowest",
    )
    assert_rows(actual_df, expected)


def test_connected_components_handles_long_chains_stars_and_cycles(harsh):
    chain = [(node, node + 1) for node in range(-50, 150)]
    star = [(2**62, 1000 + node) for node in range(100)]
    edges_df = frame(
        harsh,
        "a BIGINT, b BIGINT",
        [*chain, *star, *star, (500, 501), (501, 500), (600, 600)],
    )
    components = defaultdict(set)
    for node, component_id in connected_components(edges_df).collect():
        components[component_id].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(-50, 151)),
        {500, 501},
        {2**62, *range(1000, 1100)},
    ]
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_radius_search_matches_brute_force_for_dense_clusters_pole_and_antimeridian(
    spark,
):
    uniform = random.Random(0).uniform
    coords = [(40 + uniform(0, 0.01), -74 + uniform(0, 0.01)) for _ in range(200)] + [
        (40.0, -74.0)
    ] * 20
    coords += [(40 + uniform(-0.5, 0.5), -74 + uniform(-0.5, 0.5)) for _ in range(100)]
    coords += [(uniform(89.7, 90), uniform(-180, 180)) for _ in range(60)]
    coords += [
        (uniform(-0.2, 0.2), (uniform(-0.4, 0.4) % 360) - 180) for _ in range(60)
    ]
    grid = SpatialGrid(25)
    rows = [(idx, *point) for idx, point in enumerate(coords)]
    points_df = grid.place(frame(spark, "id INT, lat DOUBLE, lon DOUBLE", rows))
    nearby_df = grid.near(
        points_df, points_df.withColumnRenamed("id", "ids"), ids=F.sum
    )

    neighbours = [
        [
            idx
            for idx, other in enumerate(coords)
            if brute_force.distance_km(point, other) <= 25
        ]
        for point in coords
    ]
    assert_rows(
        nearby_df.groupBy("id").agg(F.sum("ids")), enumerate(map(sum, neighbours))
    )
    assert nearby_df.count() < sum(map(len, neighbours)) / 5


def test_spatial_grid_rejects_radius_below_minimum():
    with pytest.raises(ValueError, match="radius"):
        SpatialGrid(0)


def test_bloom_table_has_no_false_negatives_and_low_false_positive_rate(
    spark, tmp_path
):
    pairs_df = spark.range(40_000).selectExpr("id % 200 AS a", "id div 200 AS b", "id")
    table = Table(spark, str(tmp_path))
    BloomTable.write(pairs_df.filter("id % 2 = 0"), ["a", "b"], table)
    probed_df = BloomTable.read(table, ["a", "b"]).probe(pairs_df, "seen")
    hit_rates = dict(
        probed_df.groupBy(col("id") % 2).agg(avg(col("seen").cast("int"))).collect()
    )
    assert hit_rates[0] == 1 and hit_rates[1] < 0.01
    assert table.read().count() < 20_000 / 3
