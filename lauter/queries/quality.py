"""Queries that profile an export's data quality and detect duplicate brewery listings."""

from pyspark.sql import DataFrame, SparkSession

from lauter.reports import curation, duplicates, quality
from lauter.sources.inputs import read_input


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "brewery_records")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the values that silver cleaning changes or silently nulls in each column.

    Location outcomes are 'unchanged', 'trimmed', 'emptied' or 'null'; coordinate outcomes are 'parsed', 'lost' or
    'null'.
    """
    return quality.summarize_cleaning_outcomes(_read_records(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each raw field by country."""
    return quality.profile_by_country(_read_records(spark, data_dir))


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids, which inflate the counts, and their conflicting fields."""
    return quality.find_duplicate_ids(_read_records(spark, data_dir))


def place_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a city's counts, and suggest a canonical spelling for each.

    Spellings within a state are variants if they differ only in case, accents, punctuation or whitespace. The most
    frequent spelling is suggested.
    """
    return quality.find_spelling_variants(_read_records(spark, data_dir))


def duplicate_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings within 150 metres whose names have an edit distance of at most two.

    These are likely duplicates. Matching uses the latest record for each id and compares lowercased names.
    """
    return duplicates.find_duplicate_pairs(_read_records(spark, data_dir))


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate listings linked by shared phone numbers or websites within a city.

    Returns one row per id, with its cluster's minimum id and size. The number of clusters is the deduplicated
    brewery count.
    """
    return duplicates.cluster_by_contacts(_read_records(spark, data_dir))


def curated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per brewery, with duplicates merged, city spellings standardized and coordinates repaired."""
    return curation.curate(
        _read_records(spark, data_dir), read_input(spark, data_dir, "country_bounds")
    )


def kpi_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare curated and published KPI counts to measure the impact of data quality issues."""
    return curation.compare_counts(
        _read_records(spark, data_dir), curated_listings(spark, data_dir)
    )
