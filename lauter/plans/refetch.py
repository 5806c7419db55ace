"""Recover records that a load skipped because of pagination drift.

When pages shift mid-fetch, one record appears on two pages and another is skipped, so pages sharing an id are refetched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from lauter.functions.responses import page_request
from lauter.model import LOAD_KEYS, PAGE_KEYS
from lauter.operators.joins import join_null_safe
from lauter.operators.keyed import latest_by_key
from lauter.operators.pages import explode_records, first_valid_response_records
from lauter.plans.fetch import PageFetcher, RetryPolicy
from lauter.sources.feeds import FeedSource
from lauter.sources.files import materialize
from lauter.sources.versions import PublishedTable

_RECORD_KEYS = ["id", *LOAD_KEYS]


class PageRefetcher:
    """Refetches overlapping pages from ``source`` and stores the ``recovered`` records under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        source: FeedSource,
        path: str,
        retry: RetryPolicy = RetryPolicy(),
    ):
        self.fetcher = PageFetcher(spark, source, f"{path}/responses", retry)
        self.recovered = PublishedTable(spark, f"{path}/recovered")

    def run(self, responses: DataFrame) -> DataFrame:
        """Recover skipped records for the loads in ``responses``, writing each once per load as raw JSON.

        Returns one row per overlapping page: its ``request``, its ``overlapping_ids`` count, whether it was
        ``refetched`` and, if so, the number of ``recovered_ids`` that were missing from the original load.
        """
        original_ids = materialize(
            first_valid_response_records(responses, [])
            .select("id", *PAGE_KEYS)
            .distinct()
        )
        duplicate_ids = (
            original_ids.groupBy(_RECORD_KEYS).count().where(col("count") > 1)
        )
        duplicates_by_page = join_null_safe(
            original_ids, duplicate_ids, _RECORD_KEYS, "left_semi"
        ).groupBy(PAGE_KEYS)
        pages = materialize(duplicates_by_page.agg(count("*").alias("overlapping_ids")))

        self.fetcher.fetch(pages.select(PAGE_KEYS))
        valid_responses = self.fetcher.responses().where(col("error").isNull())
        recovered = materialize(
            explode_records(valid_responses)
            .join(original_ids, _RECORD_KEYS, "left_anti")
            .join(pages, PAGE_KEYS, "left_semi")
        )
        self.recovered.replace(
            latest_by_key(recovered, _RECORD_KEYS, ["page", "pos"]).select(
                *LOAD_KEYS, "id", "payload"
            )
        )

        recovered_counts = recovered.groupBy(PAGE_KEYS).agg(
            count_distinct("id").alias("recovered_ids")
        )
        refetched_pages = (
            valid_responses.select(*PAGE_KEYS, lit(True).alias("refetched"))
            .join(recovered_counts, PAGE_KEYS, "left")
            .fillna(0)
        )
        requested_pages = pages.select(
            *PAGE_KEYS, page_request("page").alias("request"), "overlapping_ids"
        )
        return requested_pages.join(refetched_pages, PAGE_KEYS, "left").fillna(False)
