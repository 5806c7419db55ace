"""Snapshot history of the cleaned table: writes, point-in-time reads, erasure and retention."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    lit,
    substring_index,
    to_date,
    when,
)

from lauter.model import TRACKED_FIELDS
from lauter.operators.clean import drop_missing_ids
from lauter.operators.joins import join_null_safe
from lauter.operators.keyed import delete_keys, earliest_by_key
from lauter.operators.snapshots import build_daily_snapshots
from lauter.sources.files import materialize
from lauter.sources.tables import CatalogTable

SNAPSHOT_DATE = "snapshot_date"


class SnapshotHistory:
    """Stores one snapshot per load date in the catalog table ``name``, partitioned by ``snapshot_date``.

    An empty snapshot keeps its partition so that reads for that date do not fall back to an older one.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.table = CatalogTable(spark, name, [SNAPSHOT_DATE], rebalance=False)

    def record(self, snapshot: DataFrame, snapshot_date: datetime.date) -> None:
        """Overwrite only the ``snapshot_date`` partition with ``snapshot``, whose rows must have an ``id``."""
        date_col = lit(snapshot_date).alias(SNAPSHOT_DATE)
        self._write(
            snapshot.select("*", date_col),
            sizes=snapshot.agg(date_col, count("*").alias("rows")),
        )

    def record_loads(self, loads: DataFrame) -> None:
        """Write a snapshot for every date in the raw ``loads``, overwriting only those partitions."""
        snapshots = build_daily_snapshots(loads, TRACKED_FIELDS).withColumnRenamed(
            "load_date", SNAPSHOT_DATE
        )
        sizes = loads.groupBy(col("load_date").alias(SNAPSHOT_DATE)).agg(
            count("id").alias("rows")
        )
        self._write(snapshots, sizes)

    def dates(self) -> DataFrame:
        """Return every ``snapshot_date``, including empty snapshots, using only partition metadata."""
        date_col = to_date(substring_index("partition", "=", -1))
        return self.table.partition_names().select(date_col.alias(SNAPSHOT_DATE))

    def latest_date(
        self, max_date: datetime.date = datetime.date.max
    ) -> datetime.date | None:
        """Return the latest snapshot date on or before ``max_date``, if any."""
        return (
            self.dates()
            .where(col(SNAPSHOT_DATE) <= max_date)
            .agg(F.max(SNAPSHOT_DATE))
            .first()[0]
        )

    def as_of(self, as_of_date: datetime.date) -> DataFrame:
        """Return the latest snapshot on or before ``as_of_date``, scanning only its partition."""
        return self.table.read().where(
            col(SNAPSHOT_DATE) == lit(self.latest_date(as_of_date))
        )

    def erase(self, requests: DataFrame) -> DataFrame:
        """Erase the ids in ``requests`` (removal_id, requested_at, id), rewriting only the affected partitions.

        Returns one receipt (removal_id, outcome, rows_erased) per request. Receipts contain no erased data.
        """
        history = self.table.read()
        first_requests = earliest_by_key(
            drop_missing_ids(requests), ["id"], ["requested_at", "removal_id"]
        )
        ids_to_erase = first_requests.select("id", col("removal_id").alias("erased_by"))
        matched_rows = join_null_safe(history, ids_to_erase, ["id"])
        receipts = materialize(
            _build_erasure_receipts(
                requests,
                matched_rows.groupBy("id", "erased_by").agg(count("*").alias("rows")),
            )
        )

        row_counts = history.groupBy(SNAPSHOT_DATE).agg(count("*").alias("held"))
        erased_counts = matched_rows.groupBy(SNAPSHOT_DATE).agg(
            count("*").alias("erased")
        )
        affected_dates = materialize(
            row_counts.join(erased_counts, SNAPSHOT_DATE).withColumn(
                "rows", col("held") - col("erased")
            )
        )
        # Safe to broadcast: there is at most one row per date.
        affected_rows = history.join(
            broadcast(affected_dates), SNAPSHOT_DATE, "left_semi"
        )
        self._write(delete_keys(affected_rows, requests, "id"), sizes=affected_dates)
        return receipts

    def expire(self, retention_days: int) -> DataFrame:
        """Drop only the snapshots outside the ``retention_days`` calendar days ending on the latest snapshot date.

        Returns ``kept``, ``rows_before`` and ``ids_lost`` (the number of ids whose last snapshot is dropped) per date.
        """
        if retention_days < 1:
            raise ValueError("The retention must be at least one day")
        history = self.table.read()
        is_retained = datediff(lit(self.latest_date()), SNAPSHOT_DATE) < retention_days
        row_counts = history.groupBy(SNAPSHOT_DATE).agg(count("*").alias("rows_before"))
        last_seen = history.groupBy("id").agg(F.max(SNAPSHOT_DATE).alias(SNAPSHOT_DATE))
        expired_id_counts = (
            last_seen.where(~is_retained)
            .groupBy(SNAPSHOT_DATE)
            .agg(count("*").alias("ids_lost"))
        )
        dates = self.dates().withColumn("kept", is_retained)
        report = materialize(
            dates.join(row_counts, SNAPSHOT_DATE, "left")
            .join(expired_id_counts, SNAPSHOT_DATE, "left")
            .fillna(0)
        )
        self.table.drop_partitions(dates.where("NOT kept"))
        return report

    def _write(self, snapshots: DataFrame, sizes: DataFrame) -> None:
        """Overwrite the partitions in ``sizes`` with ``snapshots``, truncating those where ``rows`` is 0."""
        self.table.replace_partitions(snapshots)
        self.table.empty_partitions(sizes.where(col("rows") == 0))


def _build_erasure_receipts(requests: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Build one receipt per request from each matched id's row count (``rows``) and ``erased_by`` request."""
    is_first_request = col("erased_by") == col("removal_id")
    outcome = (
        when(col("id").isNull(), "no_id")
        .when(col("erased_by").isNull(), "not_found")
        .when(is_first_request, "erased")
        .otherwise("repeat")
    )
    rows_erased = when(is_first_request, col("rows")).otherwise(0)
    requests_with_counts = join_null_safe(requests, match_counts, ["id"], "left")
    return requests_with_counts.select(
        "removal_id", outcome.alias("outcome"), rows_erased.alias("rows_erased")
    )
