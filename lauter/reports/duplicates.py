"""Rule-based detection of duplicate breweries listed under different ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, lower, posexplode

from lauter.functions.geo import grid_index
from lauter.functions.text import (
    normalise_alphanumeric,
    normalise_phone,
    normalise_url,
    trim_to_null,
)
from lauter.model import COORDINATES, PLACE_FIELDS
from lauter.operators.clean import (
    clean_records,
    current_listings,
    clean_geolocated_records,
)
from lauter.operators.components import cluster_by_shared_keys
from lauter.operators.similar import find_similar_neighbours
from lauter.sources.files import materialize

# Positions match if they share a cell (about 200 m wide) in this grid or in a grid offset by half a cell.
_CELLS_PER_DEGREE = 500


def find_duplicate_pairs(
    records: DataFrame, max_distance_m: float = 150.0, max_edits: int = 2
) -> DataFrame:
    """Find pairs of nearby ids whose lower-cased names are within an edit distance of ``max_edits``."""
    listings = clean_geolocated_records(
        current_listings(records, ["name", *COORDINATES])
    )
    normalised = listings.withColumn("name", lower(trim_to_null("name"))).where(
        col("name").isNotNull()
    )
    return find_similar_neighbours(normalised, max_distance_m, max_edits)


def cluster_by_contacts(records: DataFrame) -> DataFrame:
    """Assign each id to a cluster of ids in the same city, linked transitively by phone number or website."""
    listings = materialize(
        clean_records(
            current_listings(records, [*PLACE_FIELDS, "phone", "website_url"])
        )
    )
    return _cluster_listings(
        listings, [normalise_phone("phone"), normalise_url("website_url")]
    )


def cluster_by_premises(listings: DataFrame) -> DataFrame:
    """Cluster like ``cluster_by_contacts``, but keep different locations of a chain separate.

    Expects cleaned listings with unique ids. A chain uses one website for all its locations, so a website links
    two ids only if their streets or positions also match.
    """
    offsets = (0, 0.5 / _CELLS_PER_DEGREE)
    grid_rows, grid_cols = (
        [grid_index(col(name) + offset, _CELLS_PER_DEGREE) for offset in offsets]
        for name in COORDINATES
    )
    cell_keys = [
        concat(row, lit(","), column) for row in grid_rows for column in grid_cols
    ]
    location_keys = [normalise_alphanumeric("street"), *cell_keys]
    website_keys = [
        concat(location_key, lit(" "), normalise_url("website_url"))
        for location_key in location_keys
    ]
    return _cluster_listings(listings, [normalise_phone("phone"), *website_keys])


def _cluster_listings(listings: DataFrame, match_keys: Sequence[Column]) -> DataFrame:
    """Cluster ids in the same city that share any of ``match_keys``."""
    keys = listings.select(
        "id", posexplode(array(*match_keys)).alias("kind", "contact"), *PLACE_FIELDS
    ).dropna()
    return cluster_by_shared_keys(
        listings.select("id"), keys.select("id", "contact", "kind", *PLACE_FIELDS)
    )
