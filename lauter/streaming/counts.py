"""Incremental id counts per group, where a later delivery can reassign an id to another group."""

from abc import abstractmethod
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lauter.model import COUNT_COL, DIMENSIONS
from lauter.operators.clean import clean_records, drop_missing_ids
from lauter.operators.rollup import (
    apply_count_deltas,
    compute_count_deltas,
    roll_up_counts,
)
from lauter.sources import files
from lauter.sources.tables import create_empty_df
from lauter.sources.versions import VersionedFolder
from lauter.streaming.job import StreamJob
from lauter.streaming.upserts import is_replayed_batch

# Approximate number of ids per state store entry. Ids are bucketed because each entry costs a call into Python.
IDS_PER_BUCKET = 64

_STATE_SCHEMA = (
    "deliveries array<struct<id: string, day: bigint, number: bigint, group: string>>"
)
_GROUP_CHANGE_SCHEMA = "before string, after string"


class IncrementalCountJob(StreamJob):
    """Counts each id in a delivery stream once, in the group of its highest-ranked delivery.

    The state store holds that delivery for each id and only group changes are emitted, so a batch touches only
    the state buckets of its own ids. The bucket count is derived from ``expected_ids`` and fixed on the first run.
    Counts are published with their batch id, which makes batch retries idempotent.
    """

    inputs = ["brewery_loads"]
    latest_decides: bool

    def __init__(self, spark: SparkSession, path: str, expected_ids: int = 10_000_000):
        super().__init__(spark, path)
        self._expected_ids = expected_ids
        self._counts = VersionedFolder(spark, f"{path}/counts")

    @abstractmethod
    def group(self) -> Column:
        """Return the grouping key of a cleaned delivery as a struct."""

    def to_published_groups(self, deltas_df: DataFrame) -> DataFrame:
        """Convert per-group count deltas to the grain of the published table."""
        return deltas_df

    def start(self, deliveries_df: DataFrame, **trigger) -> list[StreamingQuery]:
        order_cols = {
            "day": unix_date("load_date").cast("bigint"),
            "number": F.col("delivery_no"),
        }
        rank_cols = [
            (col if self.latest_decides else bitwise_not(col)).alias(name)
            for name, col in order_cols.items()
        ]
        ranked_df = clean_records(drop_missing_ids(deliveries_df)).select(
            "id", *rank_cols, to_json(self.group()).alias("group")
        )
        bucket = pmod(xxhash64("id"), lit(self._buckets()))
        by_bucket = (
            ranked_df.mapInPandas(_deduplicate_deliveries, ranked_df.schema)
            .withColumn("bucket", bucket)
            .groupBy("bucket")
        )
        group_changes_df = by_bucket.applyInPandasWithState(
            _update_bucket_state,
            _GROUP_CHANGE_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        writer = group_changes_df.writeStream.foreachBatch(self._count).option(
            "checkpointLocation", f"{self.path}/progress"
        )
        return [writer.trigger(**trigger).start()]

    def read(self) -> DataFrame:
        published = self._counts.latest()
        return (
            published.table("counts").read()
            if published
            else self._changes_from(create_empty_df(self.spark, _GROUP_CHANGE_SCHEMA))
        )

    def _buckets(self) -> int:
        metadata_path = f"{self.path}/buckets.json"
        if not files.read_json_file(self.spark, metadata_path):
            files.write_json_file(
                self.spark,
                metadata_path,
                {"buckets": self._expected_ids // IDS_PER_BUCKET + 1},
            )
        return files.read_json_file(self.spark, metadata_path)["buckets"]

    def _count(self, group_changes_df: DataFrame, batch_id: int) -> None:
        published = self._counts.latest()
        if is_replayed_batch(published, group_changes_df, batch_id):
            return
        deltas_df = self._changes_from(group_changes_df)
        counts_df = (
            published.table("counts").read() if published else deltas_df.limit(0)
        )
        updated_df = apply_count_deltas(
            counts_df, deltas_df, deltas_df.drop(COUNT_COL).columns
        )
        with self._counts.publish(label=batch_id) as version:
            version.table("counts").replace(updated_df.select(deltas_df.columns))

    def _changes_from(self, group_changes_df: DataFrame) -> DataFrame:
        (group_field,) = self._no_input()[0].select(self.group()).schema
        parsed_df = group_changes_df.withColumns(
            {
                name: from_json(name, group_field.dataType)
                for name in group_changes_df.columns
            }
        )
        return self.to_published_groups(compute_count_deltas(parsed_df))


def _deduplicate_deliveries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the highest-ranked delivery per id in each batch, reducing hot-key skew before the shuffle."""
    for batch in batches:
        yield batch.sort_values(["day", "number"]).drop_duplicates("id", keep="last")


def _update_bucket_state(
    bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store the highest-ranked delivery per id in a bucket, and emit a (before, after) row per group change."""
    best_by_id = (
        {delivery[0]: tuple(delivery) for delivery in state.get[0]}
        if state.exists
        else {}
    )
    previous_groups = {}
    for batch in batches:
        for delivery in zip(
            *(batch[name].tolist() for name in ("id", "day", "number", "group"))
        ):
            current = best_by_id.get(delivery[0])
            if current is None or delivery > current:
                previous_groups.setdefault(delivery[0], current and current[-1])
                best_by_id[delivery[0]] = delivery
    if previous_groups:
        state.update((list(best_by_id.values()),))
    if group_changes := [
        (group, best_by_id[key][-1])
        for key, group in previous_groups.items()
        if group != best_by_id[key][-1]
    ]:
        yield pd.DataFrame(group_changes, columns=["before", "after"])


class KpiStream(IncrementalCountJob):
    """Maintains the KPI table at all eight aggregation levels, counting each id by its latest delivery."""

    latest_decides = True

    def group(self) -> Column:
        return struct(DIMENSIONS)

    def to_published_groups(self, deltas_df: DataFrame) -> DataFrame:
        return roll_up_counts(deltas_df)


class ArrivalsStream(IncrementalCountJob):
    """Counts ids by the date and country of their earliest delivery. Late data corrects previous counts."""

    latest_decides = False

    def group(self) -> Column:
        return struct(F.col("load_date").alias("first_seen"), "country")

    def read(self) -> DataFrame:
        return super().read().withColumnRenamed(COUNT_COL, "arrivals")
