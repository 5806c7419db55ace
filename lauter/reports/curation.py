"""Data quality corrections that produce one curated row per brewery, and the resulting counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, max_by, when

from lauter.functions.text import trim_to_null
from lauter.model import COORDINATES, COUNT_COL, DIMENSIONS, PLACE_FIELDS, RECORD_FIELDS
from lauter.operators.clean import clean_records, drop_missing_ids
from lauter.operators.joins import join_null_safe, union_all
from lauter.operators.keyed import latest_by_key
from lauter.operators.rollup import count_by, roll_up
from lauter.reports.duplicates import cluster_by_premises
from lauter.reports.geography import with_repaired_coordinates
from lauter.reports.quality import find_spelling_variants
from lauter.sources.files import materialize


def curate(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Deduplicate a raw export to one row per brewery, with the number of merged ``listings``.

    City names are standardised to their most frequent spelling, types are lower-cased, and invalid coordinates
    are repaired or set to null. Ids in the same city that share a phone number, or a website plus a street or
    position, are then merged under the smallest id, and each field takes its latest non-blank value. Different
    locations of a chain remain separate.
    """
    listings = materialize(_correct_listings(records, bounds))
    clustered = listings.join(cluster_by_premises(listings), "id")

    def get_latest_non_blank(name: str) -> Column:
        # A listing has both coordinates or neither, so latitude and longitude always come from the same listing.
        value = col(name) if name in COORDINATES else trim_to_null(name)
        return max_by(name, when(value.isNotNull(), col("record_no"))).alias(name)

    fields = [get_latest_non_blank(name) for name in RECORD_FIELDS if name != "id"]
    return clustered.groupBy(col("cluster_id").alias("id")).agg(
        *fields, count("*").alias("listings")
    )


def _correct_listings(records: DataFrame, bounds: DataFrame) -> DataFrame:
    listings = clean_records(
        latest_by_key(drop_missing_ids(records), ["id"], ["record_no"])
    )
    normalised = join_null_safe(
        listings, find_spelling_variants(records), PLACE_FIELDS, "left"
    ).withColumns(
        {
            "city": coalesce("canonical_city", "city"),
            "brewery_type": lower(trim_to_null("brewery_type")),
        }
    )
    return with_repaired_coordinates(normalised.select(listings.columns), bounds)


def compare_counts(records: DataFrame, curated: DataFrame) -> DataFrame:
    """Compare ``curated`` brewery counts with ``uncurated`` raw record counts at all eight rollup levels."""
    uncurated = count_by(
        clean_records(drop_missing_ids(records)), DIMENSIONS, name="uncurated"
    )
    detail = union_all(count_by(curated, DIMENSIONS), uncurated)
    return roll_up(
        detail.fillna(0),
        F.sum(COUNT_COL).alias(COUNT_COL),
        F.sum("uncurated").alias("uncurated"),
    )
