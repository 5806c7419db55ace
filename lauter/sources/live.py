"""Live HTTP feed source, and a dry-run source that runs the same client against recorded responses."""

import datetime
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    concat,
    format_string,
    lit,
    rtrim,
)

from lauter.functions.responses import page_request, total_request, parse_total
from lauter.model import RESPONSE_KEYS
from lauter.operators.joins import join_null_safe, union_all
from lauter.sources.feeds import FeedSource, RecordedSource
from lauter.sources.files import materialize
from lauter.sources.http import (
    HttpResponse,
    HttpPolicy,
    Transport,
    http_get,
    send_requests,
)
from lauter.sources.tables import create_empty_df

# Scheme, host name or bracketed IP address, optional port, and a visible ASCII path without query or fragment.
_BASE_URL_PATTERN = (
    r"(?i)\Ahttps?://(?:[\w.-]+|\[[0-9a-f:.]+\])(?::\d{1,5})?(?:/[!-~&&[^?#]]*)?\z"
)


class FeedListError(ValueError):
    """Raised when a feed list has a missing or duplicate id, or an invalid base URL."""


@dataclass(frozen=True)
class LiveSource:
    """Fetches today's load for each of ``feeds`` (feed_id, base_url) on the executors.

    A large feed takes hours under the rate limit. It is fetched in batches of ``pages_per_portion``, so that a
    lost executor or an interrupted run repeats only minutes of requests. A request that returns no valid total
    is retried after each delay in ``total_retry_pauses``, in seconds.
    """

    feeds: DataFrame
    load_date: datetime.date
    policy: HttpPolicy = HttpPolicy()
    transport: Transport = http_get
    pages_per_portion: int = 10_000
    total_retry_pauses: tuple[float, ...] = (5.0, 15.0)

    def loads(self) -> DataFrame:
        return self.feeds.select("feed_id", lit(self.load_date).alias("load_date"))

    def counted_countries(self) -> DataFrame:
        """Return an empty DataFrame: a live feed only provides country totals on request."""
        return create_empty_df(
            self.feeds.sparkSession, "feed_id bigint, load_date date, by_country string"
        )

    def totals(self, requests: DataFrame) -> DataFrame:
        valid_responses = []
        for delay in self.total_retry_pauses:
            responses = materialize(self._send(requests, total_request("by_country")))
            valid_responses.append(responses.where(parse_total().isNotNull()))
            requests = materialize(
                join_null_safe(
                    requests, valid_responses[-1], requests.columns, "left_anti"
                )
            )
            if requests.isEmpty():
                return union_all(*valid_responses)
            self.wait(delay)
        return union_all(
            *valid_responses, self._send(requests, total_request("by_country"))
        )

    def pages(self, requests: DataFrame) -> DataFrame:
        return self._send(requests, page_request("page"))

    def portions(self, requests: DataFrame) -> Iterator[DataFrame]:
        pending = materialize(requests)
        batch_id_col = ceil(col("page") / self.pages_per_portion)
        # A total has at most nine digits, which bounds the number of batch ids collected to the driver.
        for batch_id in sorted(pending.agg(collect_set(batch_id_col)).first()[0]):
            yield pending.where(batch_id_col == batch_id)

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)

    def _send(self, requests: DataFrame, path: Column) -> DataFrame:
        url = concat(rtrim("base_url", lit("/")), lit("/"), path)
        with_base_url = requests.join(
            self.feeds.select("feed_id", "base_url"), "feed_id"
        )
        return send_requests(
            with_base_url.select(*requests.columns, url.alias("url")),
            self.policy,
            self.transport,
        )


@dataclass(frozen=True)
class DryRunSource(RecordedSource):
    """Requests pages through a ``LiveSource``, with its batching, rate limit and backoff, but without network access.

    The client receives each recorded status, and recorded bodies are joined to the requests it sent. The default
    policy keeps the live timeout but speeds up the request rate and backoff 1000x. It allows unlimited backoffs, so
    a single run leaves no page pending and the result does not depend on timing.
    """

    policy: HttpPolicy = HttpPolicy(
        requests_per_second=20_000.0, throttle_pause_seconds=0.03, max_pauses=None
    )

    def pages(self, requests: DataFrame) -> DataFrame:
        statuses = self.recorded_pages.groupBy(RESPONSE_KEYS).agg(
            F.max("status").alias("status")
        )
        sent_requests = self._client().pages(
            requests.join(statuses, RESPONSE_KEYS, "left")
        )
        return super().pages(
            join_null_safe(requests, sent_requests, RESPONSE_KEYS, "left_semi")
        )

    def portions(self, requests: DataFrame) -> Iterator[DataFrame]:
        return self._client().portions(requests)

    def _client(self) -> LiveSource:
        feeds = self.loads().select(
            "feed_id",
            format_string("https://feed-%d.invalid", "feed_id").alias("base_url"),
        )
        return LiveSource(feeds.distinct(), _today(), self.policy, _replay_response)


def _replay_response(request: dict, timeout: float) -> HttpResponse:
    if request["status"] is None:
        raise TimeoutError(f"No answer to {request['url']} within {timeout} s")
    return request["status"], None


def open_source(
    spark: SparkSession, location: str, policy: HttpPolicy = HttpPolicy()
) -> FeedSource:
    """Create a feed source for ``location``.

    ``location`` is the base URL of a live feed, a CSV list of feeds with the header ``feed_id,base_url``, or a
    folder of recorded responses. An invalid feed list raises ``FeedListError`` before any request is sent.
    """
    if location.startswith(("http://", "https://")):
        feeds = spark.range(1, 2).select(
            col("id").alias("feed_id"), lit(location).alias("base_url")
        )
    elif location.endswith(".csv"):
        feeds = spark.read.csv(
            location, "feed_id bigint, base_url string", header=True, mode="FAILFAST"
        )
        if feeds.dropna().select("feed_id").distinct().count() != feeds.count():
            raise FeedListError(
                f"{location} must give every feed an id of its own and a base URL"
            )
    else:
        return RecordedSource.at(spark, location)
    if invalid := feeds.where(~col("base_url").rlike(_BASE_URL_PATTERN)).first():
        raise FeedListError(
            f"Feed {invalid.feed_id} needs a base URL like https://host/path, not {invalid.base_url!r}"
        )
    return LiveSource(feeds, _today(), policy)


def _today() -> datetime.date:
    return datetime.datetime.now(datetime.UTC).date()
