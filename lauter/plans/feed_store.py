"""Raw store for feed records, with a load ledger and maintenance operations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    explode,
    lit,
    struct,
    when,
)

from lauter.model import LOAD_KEYS
from lauter.operators.joins import broadcast_if_small, join_null_safe, union_all
from lauter.operators.pages import explode_records, plan_pages, find_unfetched_pages
from lauter.sources.files import materialize
from lauter.sources.tables import create_empty_df
from lauter.sources.versions import VersionedFolder

# Schemas of the tables that are published together. first_load is the load that inserted a record, and
# merged_loads lists the loads that contained it in the latest merge. Erased records have a null payload.
_TABLES = {
    "records": (
        "feed_id bigint, id string, load_date date, page int, pos int, country string, payload string, "
        "first_load date, merged_loads array<date>"
    ),
    "ledger": (
        "feed_id bigint, load_date date, total bigint, pages_planned bigint, pages_failed bigint, "
        "inserted bigint, replaced bigint"
    ),
    "failed_pages": "feed_id bigint, load_date date, page int, error string",
}


class FeedStore:
    """Stores the latest record for each feed and id as raw JSON under ``path``.

    Every change publishes the records atomically with the ledger of merged loads,
    so an interrupted run loses no data and no load is merged twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = VersionedFolder(spark, path)

    def records(self) -> DataFrame:
        """Return one row per feed and id with its JSON ``payload`` and first and last load, excluding tombstones."""
        return (
            self._current("records")
            .where(~_is_tombstone())
            .select("feed_id", "id", "load_date", "first_load", "payload")
        )

    def delivered(self) -> DataFrame:
        """Return ``feed_id``, ``id`` and raw ``country``, including tombstones since source totals still count them."""
        return self._current("records").select("feed_id", "id", "country")

    def ledger(self) -> DataFrame:
        """Return each merged load's page counts, inserted and replaced id counts, and running total ``stored``."""
        cumulative_window = Window.partitionBy("feed_id").orderBy("load_date")
        return self._current("ledger").withColumn(
            "stored", F.sum("inserted").over(cumulative_window)
        )

    def failed_pages(self) -> DataFrame:
        """Return the pages of merged loads that could not be fetched, with the last ``error``."""
        return self._current("failed_pages")

    def freshness(self) -> DataFrame:
        """Return each feed's latest and last complete load, with ``stored`` and delisted (``vanished``) counts."""
        feeds = self._feeds()
        load_counts = (
            self._current("records").groupBy(LOAD_KEYS).count().join(feeds, "feed_id")
        )
        delisted_count = F.sum(when(_is_delisted(), col("count")))
        feed_counts = load_counts.groupBy("feed_id").agg(
            F.sum("count").alias("stored"), delisted_count.alias("vanished")
        )
        feed_lag = feeds.withColumn(
            "days_behind", datediff("latest_load", "last_whole_load")
        )
        return feed_lag.join(feed_counts, "feed_id", "left").fillna(
            0, ["stored", "vanished"]
        )

    def merge(self, sizes: DataFrame, responses: DataFrame) -> None:
        """Merge the loads in ``sizes`` that are not in the ledger or have newly fetched pages in ``responses``.

        ``responses`` is a fetcher's response log. Keeps the latest record per id by load date, page and position.
        """
        valid_responses = responses.where(col("error").isNull())
        fetched_counts = sizes.join(
            valid_responses.groupBy(LOAD_KEYS).count(), LOAD_KEYS, "left"
        ).fillna(0)
        coverage = fetched_counts.withColumn(
            "pages_failed", col("pages_planned") - col("count")
        ).drop("count")
        pending_loads = materialize(
            coverage.join(
                self._current("ledger"), [*LOAD_KEYS, "pages_failed"], "left_anti"
            )
        )
        load_dates = [
            row["load_date"]
            for row in pending_loads.select("load_date").distinct().collect()
        ]
        if not load_dates:
            return
        logged_responses = responses.where(col("load_date").isin(load_dates))
        failed_pages = find_unfetched_pages(
            plan_pages(pending_loads.where(col("pages_failed") > 0)), logged_responses
        ).drop("attempt")
        pending_loads = broadcast_if_small(pending_loads)

        def replace_pending_rows(name: str, new_rows: DataFrame) -> DataFrame:
            return (
                self._current(name)
                .join(pending_loads, LOAD_KEYS, "left_anti")
                .unionByName(new_rows)
            )

        incoming = explode_records(
            valid_responses.join(pending_loads, LOAD_KEYS, "left_semi"), ["country"]
        )
        with self._folder.publish() as version:
            records_table = version.table("records")
            records_table.replace(_merge_records(self._current("records"), incoming))
            version.table("ledger").replace(
                replace_pending_rows(
                    "ledger", _ledger_entries(pending_loads, records_table.read())
                )
            )
            version.table("failed_pages").replace(
                replace_pending_rows("failed_pages", failed_pages)
            )

    def erase(self, ids: DataFrame) -> None:
        """Erase records that exactly match ``ids`` from all feeds and from the store's previous version.

        A tombstone with the id and country remains for as long as a feed lists the record, so the feed
        still passes the count gate and later loads do not restore the record.
        """
        ids_to_erase = ids.select("id", lit(True).alias("unwanted")).distinct()
        flagged_records = join_null_safe(
            self._current("records"), ids_to_erase, ["id"], "left"
        )
        payload = when(col("unwanted").isNull(), col("payload"))
        self._replace_records(
            flagged_records.withColumn("payload", payload).drop("unwanted")
        )
        self._folder.blank_idle_slots()

    def prune(self) -> None:
        """Delete records last seen before their feed's last complete load. Incomplete loads never cause deletes."""
        records = self._current("records")
        with_feed_dates = join_null_safe(records, self._feeds(), ["feed_id"])
        self._replace_records(
            with_feed_dates.where(~_is_delisted()).select(records.columns)
        )

    def _current(self, name: str) -> DataFrame:
        version = self._folder.latest()
        return (
            version.table(name).read()
            if version
            else create_empty_df(self.spark, _TABLES[name])
        )

    def _feeds(self) -> DataFrame:
        """Return each feed's ``latest_load`` and ``last_whole_load`` (all pages fetched, id count equal to total)."""
        is_complete = (col("pages_failed") == 0) & (
            col("inserted") + col("replaced") == col("total")
        )
        loads = self._current("ledger").groupBy("feed_id")
        return loads.agg(
            F.max("load_date").alias("latest_load"),
            F.max(when(is_complete, col("load_date"))).alias("last_whole_load"),
        )

    def _replace_records(self, records: DataFrame) -> None:
        with self._folder.publish() as version:
            for name in _TABLES:
                version.table(name).replace(
                    records if name == "records" else self._current(name)
                )


def _is_tombstone() -> Column:
    return col("payload").isNull()


def _is_delisted() -> Column:
    return coalesce(col("load_date") < col("last_whole_load"), lit(False))


def _merge_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep the latest record per feed and id by load date, page and position, in one shuffle for all loads."""
    is_incoming = col("first_load").isNull()
    merged = (
        union_all(existing.drop("merged_loads"), incoming.drop("attempt"))
        .groupBy("id", "feed_id")
        .agg(
            F.max(struct("load_date", "page", "pos", "country", "payload")).alias(
                "latest"
            ),
            F.max(_is_tombstone()).alias("erased"),
            coalesce(F.min("first_load"), F.min("load_date")).alias("first_load"),
            collect_set(when(is_incoming, col("load_date"))).alias("merged_loads"),
        )
    )
    records = merged.select(
        "feed_id", "id", "latest.*", "first_load", "merged_loads", "erased"
    )
    return records.withColumn("payload", when(~col("erased"), col("payload"))).drop(
        "erased"
    )


def _ledger_entries(loads: DataFrame, merged: DataFrame) -> DataFrame:
    record_loads = merged.select(
        "feed_id", "first_load", explode("merged_loads").alias("load_date")
    )
    is_new = col("first_load") == col("load_date")
    merge_counts = record_loads.groupBy(LOAD_KEYS).agg(
        count_if(is_new).alias("inserted"), count_if(~is_new).alias("replaced")
    )
    return loads.join(merge_counts, LOAD_KEYS, "left").fillna(0)
