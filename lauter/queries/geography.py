"""Geospatial queries for validating coordinates and aggregating breweries by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lauter.model import COORDINATES
from lauter.operators.clean import current_listings, clean_geolocated_records
from lauter.operators.nearest import nearest_neighbours
from lauter.reports import geography
from lauter.sources.inputs import read_input


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "brewery_records")


def coordinate_country_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each brewery's coordinates against the bounding boxes of its listed country.

    ``verdict`` is 'inside', 'outside', 'no_bounds', 'out_of_range' or 'no_point'. For a point not within its listed
    country, the result includes the country that contains it, if any.
    """
    return geography.validate_country_coordinates(
        _read_records(spark, data_dir), read_input(spark, data_dir, "country_bounds")
    )


def coordinate_state_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each brewery's coordinates against the boundary of its listed state and find the containing polygon.

    Each valid point gets a ``verdict`` of 'inside', 'outside' or 'no_outline'. If several polygons contain the
    point, one from its listed state takes precedence.
    """
    return geography.validate_state_coordinates(
        _read_records(spark, data_dir), read_input(spark, data_dir, "state_outlines")
    )


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for coordinates that fall outside their country due to swapped values or a sign error.

    ``repair`` is the first of 'swap', 'negate_longitude' and 'negate_latitude' that moves the point inside the
    country, or 'none' if all three fail.
    """
    return geography.suggest_coordinate_repairs(
        _read_records(spark, data_dir), read_input(spark, data_dir, "country_bounds")
    )


def coordinate_city_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breweries more than 100 km from their city's centre, without using reference boundaries.

    The centre is the city's median latitude and longitude, which is robust to outliers. Cities with fewer than five
    points are skipped.
    """
    return geography.find_city_outliers(_read_records(spark, data_dir))


def map_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per grid cell at four zoom levels."""
    return geography.count_by_grid_cell(_read_records(spark, data_dir))


def brewery_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group breweries into contiguous districts using only their coordinates.

    Points are binned into a 1/16-degree grid. Each connected component of adjacent non-empty cells is a district.
    """
    return geography.find_districts(_read_records(spark, data_dir))


def nearest_brewery(
    spark: SparkSession, data_dir: str, max_km: float = 10.0
) -> DataFrame:
    """Find each brewery's nearest neighbour within ``max_km``.

    Returns one row per id with valid coordinates, with nulls if no neighbour is in range. Ties are broken by the
    smallest id.
    """
    points = clean_geolocated_records(
        current_listings(_read_records(spark, data_dir), COORDINATES)
    )
    nearest = nearest_neighbours(points, max_km * 1000)
    return nearest.select(
        "id", "nearest_id", (col("distance_m") / 1000).alias("distance_km")
    )
