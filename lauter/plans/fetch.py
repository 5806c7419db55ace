"""Fetch pages with retries, logging every response so that a restart does not repeat logged requests."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sort_array

from lauter.model import PAGE_KEYS
from lauter.operators.pages import find_unfetched_pages, with_outcome
from lauter.sources.feeds import FeedSource
from lauter.sources.files import materialize
from lauter.sources.tables import AppendTable

log = logging.getLogger(__name__)

_RESPONSE_SCHEMA = "feed_id bigint, page int, attempt int, status int, body string, records int, error string, load_date date"


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per page and the exponential backoff between them."""

    attempts: int = 2
    first_pause_seconds: float = 10.0
    growth: float = 3.0

    def pause_before(self, attempt: int) -> float:
        """Return the backoff in seconds before ``attempt`` (1-based)."""
        return (
            0.0
            if attempt == 1
            else self.first_pause_seconds * self.growth ** (attempt - 2)
        )

    def total_pause(self, attempts: int) -> float:
        """Return the total backoff in seconds for the given number of attempts."""
        return sum(self.pause_before(attempt) for attempt in range(1, attempts + 1))


class PageFetcher:
    """Requests pages from a source and logs the responses, with their outcome, under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        source: FeedSource,
        path: str,
        retry: RetryPolicy = RetryPolicy(),
    ):
        self.source = source
        self.retry = retry
        self._log = AppendTable(spark, path, _RESPONSE_SCHEMA, ["load_date"])

    def responses(self, since: datetime.date | None = None) -> DataFrame:
        """Return logged responses, optionally from load date ``since`` onward. At most one per page is valid."""
        logged_responses = self._log.read()
        return (
            logged_responses.where(col("load_date") >= since)
            if since
            else logged_responses
        )

    def fetch(self, pages: DataFrame, since: datetime.date | None = None) -> None:
        """Request each page until it succeeds or exhausts its attempts, resuming from the response log.

        A request that the source did not send does not count as an attempt. It is resubmitted on every retry,
        then stays pending for the next run. ``since`` is the earliest load date in ``pages``, if known,
        and is used to prune older log partitions. The source is not called if no pages are pending.
        """
        pending_pages = pages
        max_attempts = max(self.retry.attempts, 1)
        for round_number in range(1, max_attempts + 1):
            # Only the previous round's pages can still be pending, so narrow both the pages and the dates to scan.
            pending_pages = materialize(
                find_unfetched_pages(
                    pending_pages.select(PAGE_KEYS), self.responses(since)
                ).where(col("attempt") < max_attempts)
            )
            attempt_counts, since = pending_pages.agg(
                sort_array(collect_set("attempt")), F.min("load_date")
            ).first()
            if not attempt_counts:
                return
            if round_number == 1:
                # Pages that failed before a restart are retried only after the first backoff.
                attempt_counts = [
                    attempt_count
                    for attempt_count in attempt_counts
                    if attempt_count == 0
                ]
            else:
                backoff_seconds = self.retry.pause_before(
                    max(round_number, attempt_counts[-1] + 1)
                )
                log.info(
                    "Some pages are still missing; requesting them again in %g s",
                    backoff_seconds,
                )
                self.source.wait(backoff_seconds)
            for attempt_count in attempt_counts:
                self._request(
                    pending_pages.where(col("attempt") == attempt_count),
                    attempt=attempt_count + 1,
                )

    def _request(self, pages: DataFrame, attempt: int) -> None:
        for batch in self.source.portions(pages.select(PAGE_KEYS)):
            self._log.append(
                with_outcome(
                    self.source.pages(batch.withColumn("attempt", lit(attempt)))
                )
            )
