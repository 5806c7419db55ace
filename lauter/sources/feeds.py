"""The bronze layer's interface to paginated feeds, and a source that replays recorded responses."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from lauter.model import LOAD_KEYS, RESPONSE_KEYS
from lauter.operators.joins import join_null_safe
from lauter.sources.inputs import read_input


class FeedSource(Protocol):
    """Fetches responses for a DataFrame of requests. A response is the request row plus ``status`` and ``body``.

    A request that could not be sent produces no row and may be resubmitted as a new request.
    """

    def loads(self) -> DataFrame:
        """Return the distinct available loads (feed_id, load_date)."""

    def counted_countries(self) -> DataFrame:
        """Return the countries (feed_id, load_date, by_country) that the source is known to have totals for."""

    def totals(self, requests: DataFrame) -> DataFrame:
        """Fetch counts for requests (feed_id, load_date, by_country); a null country means the whole feed."""

    def pages(self, requests: DataFrame) -> DataFrame:
        """Fetch pages for requests (feed_id, load_date, page, attempt)."""

    def portions(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Split page requests into batches. Each batch's responses should be saved before the next is sent."""

    def wait(self, seconds: float) -> None:
        """Back off for ``seconds`` before sending more requests."""


@dataclass(frozen=True)
class RecordedSource:
    """Replays recorded responses by joining them to requests. Unmatched requests get a null status and body."""

    recorded_totals: DataFrame
    recorded_pages: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "RecordedSource":
        """Load recorded responses from the ``api_totals`` and ``api_pages`` tables in ``data_dir``."""
        return cls(
            read_input(spark, data_dir, "api_totals"),
            read_input(spark, data_dir, "api_pages"),
        )

    def loads(self) -> DataFrame:
        return self.recorded_totals.select(LOAD_KEYS).distinct()

    def counted_countries(self) -> DataFrame:
        return self.recorded_totals.where(col("by_country").isNotNull()).select(
            *LOAD_KEYS, "by_country"
        )

    def totals(self, requests: DataFrame) -> DataFrame:
        join_keys = [*LOAD_KEYS, "by_country"]
        return join_null_safe(
            requests,
            _deduplicate_responses(self.recorded_totals, join_keys),
            join_keys,
            "left",
        )

    def pages(self, requests: DataFrame) -> DataFrame:
        # Deduplicate and join on one key to share a shuffle. Also comparing attempt lets a constant be pushed down
        # to the scan. Hint a sort-merge join, as bodies compress so well that Spark might otherwise broadcast them.
        join_key = struct(RESPONSE_KEYS)
        responses = _deduplicate_responses(
            self.recorded_pages.withColumn("answers", join_key), ["answers"]
        ).hint("merge")
        join_condition = (col("answers") == join_key) & (
            col("answers.attempt") == col("attempt")
        )
        return requests.join(responses, join_condition, "left").drop("answers")

    def portions(self, requests: DataFrame) -> Iterator[DataFrame]:
        yield requests

    def wait(self, seconds: float) -> None:
        """Do nothing: replaying recorded responses needs no backoff."""


def _deduplicate_responses(responses: DataFrame, keys: list[str]) -> DataFrame:
    return responses.select(*keys, "status", "body").dropDuplicates(keys)
