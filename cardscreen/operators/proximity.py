"""Exact spatial aggregation within a radius of each point, without a cross join.

Points are indexed in a 3D grid over the unit sphere, which has no discontinuity at the poles or the
antimeridian. Each point joins to a bounded number of cells. A cell fully within the radius contributes one
pre-aggregated row, regardless of its density; only boundary cells are expanded into individual points.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
)

from cardscreen.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector

_AXES = ("x", "y", "z")
_STRIDES = (1 << 42, 1 << 21, 1)
_MARGIN = 1e-6


@dataclass(frozen=True)
class SpatialGrid:
    """A grid of cubic cells, sized so that any two points in a cell are within ``radius_km`` of each other."""

    radius_km: float

    def __post_init__(self) -> None:
        if not 0.1 <= self.radius_km <= math.pi * EARTH_RADIUS_KM:
            raise ValueError(
                f"the radius must be from 100 m to half the globe, not {self.radius_km} km"
            )

    @property
    def _chord(self) -> float:
        return 2 * math.sin(self.radius_km / EARTH_RADIUS_KM / 2)

    def place(self, points_df: DataFrame) -> DataFrame:
        """Add Cartesian coordinates and an integer ``cell`` ID to rows that have ``lat`` and ``lon``."""
        cartesian_df = points_df.withColumns(
            dict(zip(_AXES, unit_vector(col("lat"), col("lon"))))
        )
        return cartesian_df.withColumn("cell", self._cube(cells_wide=1))

    def near(
        self,
        points_df: DataFrame,
        neighbors_df: DataFrame,
        **aggregations: Callable[[str], Column],
    ) -> DataFrame:
        """Return partial aggregates of the neighbors within the radius of each point.

        Both inputs must come from ``place``. ``aggregations`` maps columns of ``neighbors_df`` to ``F.sum``,
        ``F.min`` or ``F.max``. The result has the columns of ``points_df``, the aggregated columns, and their
        source cell as ``other_cell``. Group it by point with the same functions to get the final aggregates.
        """
        cell_members_df = neighbors_df.withColumnRenamed("cell", "other_cell")
        cells_df = cell_members_df.groupBy("other_cell").agg(
            struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
            F.min(self._cube(cells_wide=2)).alias("district"),
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
        )
        # A district is wider than the radius, so replicate each cell only to its own and the 26 adjacent districts.
        offsets = [
            sum(map(math.prod, zip(offset, _STRIDES)))
            for offset in product((-1, 0, 1), repeat=3)
        ]
        replicated_df = cells_df.withColumn("step", explode(lit(offsets))).withColumn(
            "district", expr("district + step")
        )

        axis_gaps = [
            (col("low")[axis] - col(axis), col(axis) - col("high")[axis])
            for axis in _AXES
        ]
        min_distance = sqrt(
            sum(greatest(below, above, lit(0.0)) ** 2 for below, above in axis_gaps)
        )
        max_distance = sqrt(sum(least(below, above) ** 2 for below, above in axis_gaps))
        candidates_df = points_df.withColumn("district", self._cube(cells_wide=2)).join(
            replicated_df, "district"
        )
        is_contained = max_distance <= self._chord * (1 - _MARGIN)
        boundary_df = candidates_df.filter(
            ~is_contained & (min_distance <= self._chord * (1 + _MARGIN))
        ).select(*points_df.columns, "other_cell")

        pairs_df = boundary_df.join(
            cell_members_df.select(
                "other_cell", struct("lat", "lon").alias("other"), *aggregations
            ),
            "other_cell",
        )
        km = distance_km(col("lat"), col("lon"), col("other.lat"), col("other.lon"))
        columns = [*points_df.columns, "other_cell", *aggregations]
        return (
            candidates_df.filter(is_contained)
            .select(*columns)
            .union(pairs_df.filter(km <= self.radius_km).select(*columns))
        )

    def _cube(self, cells_wide: int) -> Column:
        cell_size = self._chord * (1 - _MARGIN) / math.sqrt(3)
        return sum(
            floor(col(axis) / cell_size / cells_wide) * stride
            for axis, stride in zip(_AXES, _STRIDES)
        )
