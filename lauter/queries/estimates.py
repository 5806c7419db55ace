"""Approximate queries based on sketches, samples or models."""

from pyspark.sql import DataFrame, SparkSession

from lauter.learning.hubs import assign_hubs, fit_hubs
from lauter.learning.matcher import match_listings
from lauter.learning.states import suggest_states
from lauter.learning.types import suggest_types
from lauter.model import COORDINATES
from lauter.operators.clean import clean_records, clean_geolocated_records
from lauter.reports import sketches
from lauter.reports.quality import stratified_sample
from lauter.sources.files import new_work_folder
from lauter.sources.inputs import read_input
from lauter.sources.tables import PathTable


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "brewery_records")


def approx_distinct_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct brewery count by location and type across all loads.

    An id is counted once in every group it has ever appeared in. The groups are exact, and the count error is
    typically below 1%.
    """
    return sketches.estimate_distinct_kpi(read_input(spark, data_dir, "brewery_loads"))


def approx_weekly_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 7-day distinct brewery count per country from persisted daily sketches."""
    sketch_table = PathTable(spark, new_work_folder(spark, "sketches"))
    sketch_table.replace(
        sketches.build_id_sketches(
            read_input(spark, data_dir, "brewery_loads"), ["load_date", "country"]
        )
    )
    return sketches.estimate_rolling_distinct(sketch_table.read())


def approx_country_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's bounding box from its records, as a fallback when reference bounds are missing."""
    return sketches.estimate_country_extents(_read_records(spark, data_dir))


def approx_popular_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent dashboard filters, to help decide which counts to precompute.

    Filters used in at least 0.5% of requests are always included; those below 0.4% never are.
    """
    return sketches.find_frequent_filters(
        read_input(spark, data_dir, "dashboard_requests")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 42
) -> DataFrame:
    """Draw a reproducible stratified sample of ``size`` records per country and type for manual review.

    Each row's weight is the number of records it represents, so findings can be extrapolated to the full export.
    """
    records = clean_records(
        _read_records(spark, data_dir).select(
            "record_no", "id", "name", "country", "brewery_type"
        )
    )
    return stratified_sample(
        records, ["country", "brewery_type"], "record_no", size, seed
    )


def brewery_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on brewery names and predict a type for every record.

    Rows with role 'test' are the holdout set for measuring accuracy; rows with role 'predict' have no type
    label.
    """
    return suggest_types(_read_records(spark, data_dir))


def state_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on coordinates and predict a state for every geolocated record.

    Rows with role 'test' are the holdout set for measuring accuracy; rows with role 'predict' have no state
    label.
    """
    return suggest_states(_read_records(spark, data_dir))


def brewery_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all geolocated records into at most 20 geographic hubs.

    Clustering does not rely on place names. Each record is returned with its nearest hub and the distance to
    it.
    """
    points = clean_geolocated_records(
        _read_records(spark, data_dir).select("record_no", *COORDINATES)
    )
    return assign_hubs(points, fit_hubs(points)).drop(*COORDINATES)


def learned_listing_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids of the same brewery using probabilistic record linkage on name, address, contacts and coordinates.

    The model is unsupervised. Unlike rule-based matching, it can link listings with different contact details and
    distinguish the branches of a chain. Each linked id is returned with the match features and probability of its
    strongest link.
    """
    return match_listings(_read_records(spark, data_dir))
