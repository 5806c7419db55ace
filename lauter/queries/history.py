"""Queries over the daily loads: snapshot history, change tracking and load volumes."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lauter.model import TRACKED_FIELDS
from lauter.plans.history import SNAPSHOT_DATE, SnapshotHistory
from lauter.reports import changes, volumes
from lauter.sources.inputs import read_input
from lauter.sources.tables import create_temp_table_name


def _read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "brewery_loads")


def _build_history(loads: DataFrame) -> SnapshotHistory:
    history = SnapshotHistory(
        loads.sparkSession, create_temp_table_name(loads.sparkSession, "history")
    )
    history.record_loads(loads)
    return history


def snapshot_as_of(
    spark: SparkSession, data_dir: str, day: datetime.date = datetime.date(2025, 3, 9)
) -> DataFrame:
    """Build the snapshot history, rewrite the latest load to simulate a rerun, and read the history as of ``day``.

    A day without a load falls back to the previous snapshot. Ids are never carried forward from older snapshots.
    """
    loads = _read_loads(spark, data_dir)
    history = _build_history(loads)
    history.record_loads(loads.where(col("load_date") == lit(history.latest_date())))
    return history.as_of(day).select("id", SNAPSHOT_DATE, *TRACKED_FIELDS)


def history_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requested ids from every snapshot and return each request's outcome with the remaining row count.

    The outcome is 'erased' for the first request for an id in the history and 'repeat' for later ones; otherwise
    it is 'not_found' or 'no_id'.
    """
    history = _build_history(_read_loads(spark, data_dir))
    erasure_results = history.erase(read_input(spark, data_dir, "removal_requests"))
    return erasure_results.withColumn(
        "history_rows", history.table.read().agg(count("*")).scalar()
    )


def snapshot_expiry(
    spark: SparkSession, data_dir: str, retention_days: int = 7
) -> DataFrame:
    """Expire snapshots past retention and report each date's row counts before and after, and number of ids lost."""
    history = _build_history(_read_loads(spark, data_dir))
    report = history.expire(retention_days)
    remaining_counts = (
        history.table.read().groupBy(SNAPSHOT_DATE).agg(count("*").alias("rows_after"))
    )
    report_with_counts = report.join(remaining_counts, SNAPSHOT_DATE, "left").fillna(0)
    return report_with_counts.select(
        SNAPSHOT_DATE, "kept", "rows_before", "rows_after", "ids_lost"
    )


def first_seen_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brewery's first and last seen dates, and whether it is still listed."""
    return changes.compute_listing_spans(_read_loads(spark, data_dir))


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change data feed of inserts, updates and deletes from the daily full loads.

    Records are compared after cleaning, so added padding or a trailing zero does not count as an update. Each
    update lists the changed fields.
    """
    return changes.build_change_feed(_read_loads(spark, data_dir))


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per brewery version and its validity interval.

    A version is closed when the record changes or is missing from a load. Its valid_to is the date of that load
    (exclusive), or null for a current version.
    """
    return changes.build_version_history(_read_loads(spark, data_dir))


def daily_churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each country's daily count change into new, returning, removed and relocated breweries.

    The counts reconcile: closing = opening + arrived + returned + moved_in - departed - moved_out.
    """
    return changes.compute_country_churn(_read_loads(spark, data_dir))


def presence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breweries that were missing from loads and later reappeared, which suggests incomplete loads."""
    return changes.find_presence_gaps(_read_loads(spark, data_dir))


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between brewery types, such as from planning to micro."""
    return changes.count_type_transitions(_read_loads(spark, data_dir))


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by country and load, and flag sharp drops in volume.

    The baseline is the median of the previous seven loads. A count below 75% of the baseline triggers an alert.
    """
    return volumes.detect_volume_drops(_read_loads(spark, data_dir))


def country_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each country's daily counts and forecast its count for the next load."""
    return volumes.forecast_counts(_read_loads(spark, data_dir))
