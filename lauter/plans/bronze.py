"""Bronze layer: ingest paginated feeds into a raw JSON store and validate completeness."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lauter.functions.responses import PAGE_SIZE
from lauter.model import LOAD_KEYS
from lauter.operators.gates import (
    QualityGateError,
    count_mismatch_violations,
    filter_mismatches,
    page_violations,
    raise_on_violations,
)
from lauter.operators.joins import broadcast_if_small, join_null_safe, union_all
from lauter.operators.pages import load_sizes, plan_pages
from lauter.plans.control_totals import reconcile_with_source
from lauter.plans.feed_store import FeedStore
from lauter.plans.fetch import PageFetcher, RetryPolicy
from lauter.sources import files
from lauter.sources.feeds import FeedSource
from lauter.sources.tables import AppendTable, PathTable

log = logging.getLogger(__name__)

STORE_FOLDER = "store"

_LOAD_SIZES_SCHEMA = (
    "feed_id bigint, load_date date, total bigint, pages_planned bigint"
)


class Bronze:
    """Fetches loads from ``source``, merges them into ``store`` and validates the result, all under ``path``.

    Every step is restartable because responses are logged before they are processed. Pass the result of
    ``list_loads`` as ``loads`` to avoid listing them from the source again.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: FeedSource,
        path: str,
        retry: RetryPolicy = RetryPolicy(),
        page_size: int = PAGE_SIZE,
    ):
        self.spark = spark
        self.source = source
        self.page_size = page_size
        self.fetcher = PageFetcher(spark, source, f"{path}/responses", retry)
        self.store = FeedStore(spark, f"{path}/{STORE_FOLDER}")
        self._sizes = AppendTable(spark, f"{path}/load_sizes", _LOAD_SIZES_SCHEMA)
        self._report = PathTable(spark, f"{path}/gate_report")
        self._gate_errors = PathTable(spark, f"{path}/gate_errors")

    def list_loads(self) -> DataFrame:
        """Return the source's currently available loads, materialized for reuse across steps."""
        return files.materialize(self.source.loads())

    def fetch(
        self, until: datetime.date | None = None, loads: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Fetch missing pages, optionally only for loads up to ``until``, without modifying the store.

        Returns the load sizes and the responses. Loads without a valid total appear in neither.
        """
        if loads is None:
            loads = self.list_loads()
        if until:
            loads = loads.where(col("load_date") <= until)
        loads_without_size = loads.join(self._sizes.read(), LOAD_KEYS, "left_anti")
        count_responses = self.source.totals(
            loads_without_size.withColumn("by_country", lit(None).cast("string"))
        )
        self._sizes.append(load_sizes(count_responses, self.page_size))
        sizes = files.materialize(
            self._sizes.read().join(loads, LOAD_KEYS, "left_semi")
        )

        since = loads.agg(F.min("load_date")).first()[0]
        self.fetcher.fetch(plan_pages(sizes), since)
        return sizes, self.fetcher.responses(since)

    def ingest(
        self, until: datetime.date | None = None, loads: DataFrame | None = None
    ) -> None:
        """Fetch the source's loads and merge the pending ones into the store."""
        self.store.merge(*self.fetch(until, loads))

    def verify(self, strict: bool = False, loads: DataFrame | None = None) -> DataFrame:
        """Validate each feed against its latest load, write the report, then run both quality gates.

        A feed passes if all pages of that load were fetched and the stored counts match its control totals,
        overall and per country. Violations are written to the ``gate_errors`` table. A ``QualityGateError``
        is raised if ``strict`` is set, and logged otherwise.
        """
        latest_loads = files.materialize(
            self.latest_loads(loads).join(self._sizes.read(), LOAD_KEYS, "left")
        )
        failed_pages = self.store.failed_pages().join(
            broadcast_if_small(latest_loads), LOAD_KEYS, "left_semi"
        )
        checks = files.materialize(
            reconcile_with_source(self.store.delivered(), self.source, latest_loads)
        )
        failed_feeds = union_all(filter_mismatches(checks), failed_pages).select(
            "feed_id", lit(False).alias("feed_passed")
        )
        self._report.replace(
            join_null_safe(checks, failed_feeds.distinct(), ["feed_id"], "left").fillna(
                True
            )
        )

        report = self.report()
        try:
            raise_on_violations(
                page_violations(failed_pages).union(count_mismatch_violations(report)),
                self._gate_errors,
            )
        except QualityGateError as error:
            if strict:
                raise
            log.warning("%s", error)
        return report

    def latest_loads(self, loads: DataFrame | None = None) -> DataFrame:
        """Return each feed's latest load, which is the one the quality gates validate."""
        if loads is None:
            loads = self.source.loads()
        return loads.groupBy("feed_id").agg(F.max("load_date").alias("load_date"))

    def report(self) -> DataFrame:
        """Return the latest report written by ``verify``."""
        return self._report.read()

    def passed_records(self) -> DataFrame:
        """Return the stored records of feeds that passed both quality gates."""
        passed_feeds = self.report().where("feed_passed AND scope = 'overall'")
        return self.store.records().join(passed_feeds, "feed_id", "left_semi")
