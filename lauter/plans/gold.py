"""Gold layer: pre-aggregated brewery counts for dashboards."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from lauter.model import COUNT_COL, DIMENSIONS
from lauter.operators.rollup import (
    LEVEL_COLUMN,
    OVERALL,
    apply_count_deltas,
    count_by,
    compute_count_deltas,
    build_kpi_table,
    roll_up_counts,
)
from lauter.sources.versions import PublishedTable, VersionedFolder


class Gold:
    """Gold tables under ``path``: ``city_type`` with counts per city and type, ``kpi`` with all eight rollup levels.

    A failed write leaves the table's previous version intact.
    """

    def __init__(self, spark: SparkSession, path: str, table_format: str = "parquet"):
        self.city_type = PublishedTable(spark, f"{path}/city_type", format=table_format)
        self.kpi = PublishedTable(spark, f"{path}/kpi", format=table_format)

    def publish_city_type(self, silver: DataFrame) -> None:
        """Overwrite the detail table with counts aggregated from silver."""
        self.city_type.replace(count_by(silver, DIMENSIONS))

    def publish(self, silver: DataFrame) -> None:
        """Overwrite both tables. Silver is scanned once; coarser levels are rolled up from the detail table."""
        self.publish_city_type(silver)
        self.kpi.replace(build_kpi_table(self.city_type.read()))

    def total(self) -> Column:
        """Return the published overall count as a scalar subquery."""
        return (
            self.kpi.read()
            .where(col(LEVEL_COLUMN) == OVERALL)
            .select(COUNT_COL)
            .scalar()
        )


class IncrementalKpi:
    """Incrementally updates a KPI table under ``path`` from daily snapshots and tracks the last applied date."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        """Return the current counts, with each group's count before the last update as ``previous``."""
        return self._folder.table("kpi").read()

    def applied_date(self) -> datetime.date | None:
        """Return the date of the last applied snapshot, if any."""
        version = self._folder.latest()
        return (
            datetime.date.fromisoformat(version.label)
            if version and version.label
            else None
        )

    def recount(self, snapshot: DataFrame, snapshot_date: datetime.date | None) -> None:
        """Recompute all counts from the snapshot for ``snapshot_date``."""
        counts = roll_up_counts(count_by(snapshot, DIMENSIONS))
        self._publish(
            counts.withColumn("previous", lit(0).cast("bigint")), snapshot_date
        )

    def advance(
        self, before: DataFrame, after: DataFrame, snapshot_date: datetime.date
    ) -> None:
        """Apply the count deltas between two snapshots, unless ``snapshot_date`` or a later date is already applied."""
        applied_date = self.applied_date()
        if applied_date and applied_date >= snapshot_date:
            return
        group_key = struct(DIMENSIONS)
        transitions = before.select("id", group_key.alias("before")).join(
            after.select("id", group_key.alias("after")), "id", "full"
        )
        current = self.read()
        updated = apply_count_deltas(
            current,
            roll_up_counts(compute_count_deltas(transitions)),
            [*DIMENSIONS, LEVEL_COLUMN],
        )
        self._publish(updated.select(current.columns), snapshot_date)

    def _publish(self, counts: DataFrame, snapshot_date: datetime.date | None) -> None:
        with self._folder.publish(
            label=snapshot_date and snapshot_date.isoformat()
        ) as version:
            version.table("kpi").replace(counts)
