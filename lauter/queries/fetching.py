"""Queries over paginated API requests and responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from lauter.functions.responses import total_request
from lauter.model import LOAD_KEYS, PAGE_KEYS, RESPONSE_KEYS
from lauter.operators.pages import (
    explode_records,
    latest_outcomes,
    load_sizes,
    plan_pages,
    with_outcome,
)
from lauter.plans.control_totals import fetch_control_totals
from lauter.plans.fetch import PageFetcher, RetryPolicy
from lauter.plans.refetch import PageRefetcher
from lauter.reports import fetching
from lauter.sources.feeds import RecordedSource
from lauter.sources.files import new_work_folder
from lauter.sources.inputs import SCHEMAS, read_input
from lauter.sources.tables import create_empty_df


def _get_planned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_pages(load_sizes(read_input(spark, data_dir, "api_totals")))


def _read_recorded_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_pages").select(PAGE_KEYS).distinct()


def _run_fetcher(
    spark: SparkSession, data_dir: str, pages: DataFrame, attempts: int
) -> PageFetcher:
    source = RecordedSource.at(spark, data_dir)
    fetcher = PageFetcher(
        spark, source, new_work_folder(spark, "responses"), RetryPolicy(attempts)
    )
    fetcher.fetch(pages)
    return fetcher


def rest_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each load's pages from its reported total, request each page once and return the raw responses."""
    first_requests = _get_planned_pages(spark, data_dir).withColumn("attempt", lit(1))
    return RecordedSource.at(spark, data_dir).pages(first_requests).drop("attempt")


def failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned pages that fail on the first attempt, with their errors."""
    return (
        with_outcome(rest_page_scan(spark, data_dir))
        .where(col("records").isNull())
        .select(*PAGE_KEYS, "error")
    )


def retry_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed pages once and return the latest attempt and outcome for every planned page."""
    return latest_outcomes(
        _run_fetcher(
            spark, data_dir, _get_planned_pages(spark, data_dir), attempts=2
        ).responses()
    )


def page_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's planned requests with the recorded responses.

    A planned page with 0 attempts has no recorded response; an unplanned page is beyond the reported total.
    """
    return fetching.compute_plan_coverage(
        read_input(spark, data_dir, "api_totals"),
        read_input(spark, data_dir, "api_pages"),
    )


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful responses into one row per record, with its source page and position."""
    return explode_records(
        read_input(spark, data_dir, "api_pages").dropDuplicates(RESPONSE_KEYS),
        ["name", "country"],
    )


def page_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that failed on the first attempt, with the error and whether a single retry succeeded.

    To fail the job on unrecovered pages, pass the rows that are not ``recovered`` to ``gates.validate_pages``.
    """
    return fetching.get_retry_outcomes(
        _run_fetcher(
            spark, data_dir, _read_recorded_pages(spark, data_dir), attempts=2
        ).responses()
    )


def page_retry_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request each page up to five times with exponential backoff and return the attempts used and total wait time.

    Only pages that are still failing are retried. With a recorded source, delays are reported without sleeping.
    """
    fetcher = _run_fetcher(
        spark, data_dir, _read_recorded_pages(spark, data_dir), attempts=5
    )
    cumulative_delays = [
        fetcher.retry.total_pause(attempts)
        for attempts in range(1, fetcher.retry.attempts + 1)
    ]
    return latest_outcomes(fetcher.responses()).select(
        *PAGE_KEYS,
        col("attempt").alias("attempts_used"),
        col("error").isNull().alias("fetched"),
        "records",
        element_at(lit(cumulative_delays), col("attempt")).alias("wait_seconds"),
    )


def control_total_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the control total once per country in each load and return it with the URL-encoded request."""
    source = RecordedSource.at(spark, data_dir)
    control_totals = fetch_control_totals(
        source, fetching.extract_delivered_countries(source.recorded_pages)
    )
    return control_totals.select(
        *LOAD_KEYS, "country", total_request("country").alias("request"), "expected"
    )


def load_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's record counts by country against the source's control totals.

    Pass the result to ``gates.validate_counts`` to raise on mismatches.
    """
    return fetching.reconcile_loads(
        read_input(spark, data_dir, "api_pages"),
        read_input(spark, data_dir, "api_totals"),
    )


def page_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within a load, which indicate that pagination drift skipped another record."""
    return fetching.find_page_overlaps(read_input(spark, data_dir, "api_pages"))


def page_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch pages with overlapping ids to recover records skipped by pagination drift.

    Returns each affected page with its count of overlapping ids and, if the refetch succeeded within two attempts,
    the count of its ids that were missing from the original load. Recovered records are written as raw JSON.
    """
    refetch_source = RecordedSource(
        create_empty_df(spark, SCHEMAS["api_totals"]),
        read_input(spark, data_dir, "api_refetches"),
    )
    return PageRefetcher(spark, refetch_source, new_work_folder(spark, "refetch")).run(
        read_input(spark, data_dir, "api_pages")
    )


def fetch_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize page request failures and latency by day and attempt.

    Each response is classified as successful, timed out, throttled, another HTTP error, or a 2xx with an invalid
    body. Both latency percentiles are exact.
    """
    return fetching.summarize_fetch_health(read_input(spark, data_dir, "api_pages"))


def throttle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a feed rate-limited or banned the loader, to help tune retry backoff.

    An episode is a sequence of 429 or 403 responses with gaps of at most two minutes. Any 403 marks the episode as
    a ban.
    """
    return fetching.throttle_episodes(read_input(spark, data_dir, "api_pages"))
