"""Transaction geocoding, and the distance, elapsed time and speed between two transactions.

The trip functions expect rows with both endpoints: ``lat``, ``lon`` and ``txn_ts``, and a struct column
(``origin`` by default) with the same three fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from cardscreen.functions.geo import (
    distance_km,
    is_valid_coordinate,
    normalize_postcode,
    speed_kmh,
)
from cardscreen.functions.times import HOUR, seconds_between
from cardscreen.functions.values import all_not_null
from cardscreen.operators.joins import lookup_join
from cardscreen.operators.picks import first_row_per_key


def normalize_postcodes(df: DataFrame, column: str = "postcode") -> DataFrame:
    """Normalize the postcodes in ``column`` for use as join keys."""
    return df.withColumn(column, normalize_postcode(col(column)))


def first_row_per_postcode(postcodes_df: DataFrame) -> DataFrame:
    """Deduplicate by normalized postcode, keeping the first row in the file even if it has no coordinates."""
    return first_row_per_key(
        normalize_postcodes(postcodes_df).filter(all_not_null("postcode")),
        ["postcode"],
        "seq",
    )


def postcode_directory(postcodes_df: DataFrame) -> DataFrame:
    """Build the postcode lookup table. Invalid coordinates become null, with ``located`` set to false."""
    has_valid_coordinates = is_valid_coordinate(col("lat"), col("lon"))
    return first_row_per_postcode(postcodes_df).select(
        "postcode",
        when(has_valid_coordinates, col("lat")).alias("lat"),
        when(has_valid_coordinates, col("lon")).alias("lon"),
        nullif("town", lit("")).alias("town"),
        nullif("area", lit("")).alias("area"),
        has_valid_coordinates.alias("located"),
    )


def geocode(
    df: DataFrame, directory: DataFrame, column: str = "postcode", prefix: str = ""
) -> DataFrame:
    """Add ``lat`` and ``lon``, with ``prefix``, for the postcode in ``column``; null if it cannot be geocoded."""
    lookup_df = directory.select(
        col("postcode").alias("_place"),
        col("lat").alias(f"{prefix}lat"),
        col("lon").alias(f"{prefix}lon"),
    )
    return lookup_join(
        df.withColumn("_place", normalize_postcode(col(column))), lookup_df, "_place"
    ).drop("_place")


def add_distance_km(trips_df: DataFrame, origin: str = "origin") -> DataFrame:
    """Add the distance as ``km``; null unless both endpoints have coordinates."""
    return trips_df.withColumn(
        "km", distance_km(col(origin).lat, col(origin).lon, col("lat"), col("lon"))
    )


def add_elapsed_hours(trips_df: DataFrame, origin: str = "origin") -> DataFrame:
    """Add the elapsed time as signed, fractional ``hours``."""
    return trips_df.withColumn(
        "hours", seconds_between(col(origin).txn_ts, "txn_ts") / HOUR
    )


def add_speed_kmh(trips_df: DataFrame) -> DataFrame:
    """Add ``speed_kmh`` to trips that have ``km`` and ``hours``."""
    return trips_df.withColumn("speed_kmh", speed_kmh(col("km"), col("hours")))


def measure_trips(trips_df: DataFrame, origin: str = "origin") -> DataFrame:
    """Add ``km``, ``hours`` and ``speed_kmh``."""
    return add_speed_kmh(add_elapsed_hours(add_distance_km(trips_df, origin), origin))
