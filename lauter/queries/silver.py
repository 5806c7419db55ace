"""Queries that build, update and read the silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lauter.model import COORDINATES, PLACE_FIELDS, TRACKED_FIELDS
from lauter.operators import clean
from lauter.operators.joins import join_null_safe, union_all
from lauter.operators.snapshots import get_last_two_load_dates, get_snapshot
from lauter.plans.silver import (
    merge_into_silver,
    refresh_silver,
    refresh_silver_validated,
)
from lauter.reports.quality import profile_partition_layouts
from lauter.sources.files import new_work_folder
from lauter.sources.inputs import read_input
from lauter.sources.json_folder import JsonFolder
from lauter.sources.tables import CatalogTable, create_temp_table_name
from lauter.sources.versions import PublishedTable


def clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export for silver: trim place fields, cast coordinates to double and leave the rest unchanged."""
    return clean.clean_records(read_input(spark, data_dir, "brewery_records"))


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's place fields with leading and trailing spaces removed."""
    return clean_columns(spark, data_dir).select("record_no", *PLACE_FIELDS)


def cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's coordinates as doubles, with null for non-numeric values."""
    return clean_columns(spark, data_dir).select("record_no", *COORDINATES)


def partitioned_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned export partitioned by place, then read the full table back."""
    silver = PublishedTable(spark, new_work_folder(spark, "silver"), PLACE_FIELDS)
    silver.replace(clean_columns(spark, data_dir))
    return silver.read()


def silver_country_scan(
    spark: SparkSession, data_dir: str, country: str = "Tirsk & Ombra"
) -> DataFrame:
    """Read one country from the partitioned table, using partition pruning to skip the others."""
    country_df = partitioned_table_scan(spark, data_dir).where(
        col("country") == country
    )
    return country_df.select(
        "record_no", "id", "brewery_type", *PLACE_FIELDS, *COORDINATES
    )


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from a folder of raw documents with an inferred schema, then read it back.

    Each document produces one row, which is all null if the document is not a JSON object. The table stores all
    fields, but only the main ones are returned.
    """
    folder = new_work_folder(spark, "silver")
    documents = JsonFolder(spark, f"{folder}/raw")
    silver = PublishedTable(spark, f"{folder}/table", PLACE_FIELDS)
    documents.replace(read_input(spark, data_dir, "bronze_objects"))
    refresh_silver(documents.read(), silver)
    return silver.read().select(
        "id", "name", "brewery_type", "postal_code", *PLACE_FIELDS, *COORDINATES
    )


def silver_validated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver against the declared schema and return both accepted and quarantined objects.

    The outcome is 'accepted', 'unparsed', 'no_id' or 'wrong_type'. Undeclared fields are dropped, so schema drift
    in the JSON cannot change the table schema.
    """
    folder = new_work_folder(spark, "silver")
    silver = PublishedTable(spark, f"{folder}/table", PLACE_FIELDS)
    quarantine = PublishedTable(spark, f"{folder}/quarantine")
    refresh_silver_validated(
        read_input(spark, data_dir, "bronze_objects"), silver, quarantine
    )
    combined = union_all(
        silver.read().withColumn("outcome", lit("accepted")), quarantine.read()
    )
    return combined.select(
        "object_key", "outcome", "bad_field", "id", *PLACE_FIELDS, *COORDINATES
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest load into a silver table built from the previous load; return change counts per place.

    Only changed partitions are rewritten. A brewery that moved counts as a delete in its old partition and an
    insert in its new one.
    """
    loads = read_input(spark, data_dir, "brewery_loads")
    previous_date, latest_date = get_last_two_load_dates(loads)
    silver = CatalogTable(spark, create_temp_table_name(spark, "silver"), PLACE_FIELDS)
    silver.replace(get_snapshot(loads, previous_date, TRACKED_FIELDS))
    changes = merge_into_silver(
        get_snapshot(loads, latest_date, TRACKED_FIELDS), silver
    )
    row_counts = silver.read().groupBy(PLACE_FIELDS).agg(count("*").alias("rows_after"))
    return join_null_safe(changes, row_counts, PLACE_FIELDS, "left").fillna(0)


def silver_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition counts and sizes at each depth to help choose the partition columns."""
    return profile_partition_layouts(read_input(spark, data_dir, "brewery_records"))
