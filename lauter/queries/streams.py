"""Queries that replay whole tables through the streaming jobs, in several batches with a restart after each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct

from lauter.functions.json import extract_fields
from lauter.model import TRACKED_FIELDS
from lauter.sources.files import new_work_folder
from lauter.sources.inputs import read_input
from lauter.streaming.counts import ArrivalsStream, KpiStream, IncrementalCountJob
from lauter.streaming.job import StreamJob, replay
from lauter.streaming.layers import BronzeStream, CurrentRecordsStream, SilverStream
from lauter.streaming.monitors import (
    CompletenessMonitor,
    CoordinateMonitor,
    FailureRateMonitor,
)


def _replay(
    spark: SparkSession, data_dir: str, job: type[StreamJob], **settings
) -> DataFrame:
    return replay(
        spark, partial(job, path=new_work_folder(spark, "stream"), **settings), data_dir
    )


def _replay_counts(
    spark: SparkSession, data_dir: str, job: type[IncrementalCountJob]
) -> DataFrame:
    approx_id_count = (
        read_input(spark, data_dir, "brewery_loads")
        .agg(approx_count_distinct("id"))
        .first()[0]
    )
    return _replay(spark, data_dir, job, expected_ids=approx_id_count)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records from page responses into the raw store as they arrive, then read them back.

    Invalid responses are quarantined. A late-arriving page from an older load never overwrites a newer record.
    """
    records = _replay(spark, data_dir, BronzeStream)
    parsed = records.withColumn(
        "record", extract_fields("payload", ["name", "brewery_type", "country"])
    )
    return parsed.select("feed_id", "id", "load_date", "page", "record.*")


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming raw documents and append each to the partitioned table exactly once.

    Documents that are not JSON objects are quarantined.
    """
    return _replay(spark, data_dir, SilverStream).select(
        "object_key", "id", *TRACKED_FIELDS
    )


def stream_gold_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the KPI table incrementally, reassigning a brewery's count when its place or type changes."""
    return _replay_counts(spark, data_dir, KpiStream)


def stream_new_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of breweries by first-seen date and country.

    A late-arriving row from an earlier load reassigns a brewery that was already counted.
    """
    return _replay_counts(spark, data_dir, ArrivalsStream)


def stream_load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track load completeness by matching incoming pages against the reported totals.

    Pages and totals may arrive in either order. Until every expected page has a valid response, the load reports
    its first missing page.
    """
    return _replay(spark, data_dir, CompletenessMonitor)


def stream_fetch_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the failure rate of page requests in sliding windows.

    Windows are one hour long and slide every 15 minutes. A failure rate above 10% raises an alert.
    """
    return _replay(spark, data_dir, FailureRateMonitor)


def stream_upserts_and_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current records from a stream of upserts and a stream of removal requests.

    An id is 'live' if it has no removal request, 'restored' if it was received after the latest request, and
    otherwise 'removed'.
    """
    return _replay(spark, data_dir, CurrentRecordsStream)


def stream_coordinate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per out-of-country position as records arrive.

    When later loads repeat the position, only the alert's first and last load dates change.
    """
    bounds = read_input(spark, data_dir, "country_bounds")
    return _replay(spark, data_dir, CoordinateMonitor, bounds=bounds)
