"""Streaming jobs that maintain the bronze, silver and current-records tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from lauter.functions.json import is_object, string_schema
from lauter.model import PLACE_FIELDS, RECORD_FIELDS
from lauter.operators.clean import clean_records, drop_missing_ids
from lauter.operators.joins import union_all
from lauter.operators.json_schema import parse_documents
from lauter.operators.keyed import latest_by_key
from lauter.operators.pages import explode_records, with_outcome
from lauter.sources.folders import (
    cluster_for_write,
    decode_partition_values,
    encode_partition_values,
)
from lauter.sources.inputs import SCHEMAS
from lauter.sources.tables import AppendTable
from lauter.streaming.job import StreamJob, UpsertingJob


class BronzeStream(UpsertingJob):
    """Upserts the latest raw record per feed and id from page responses. Invalid responses are quarantined."""

    inputs = ["api_pages"]
    keys = ["id", "feed_id"]
    order = ["load_date", "page", "attempt", "pos"]

    def changes(self, responses_df: DataFrame) -> DataFrame:
        return responses_df

    def to_stored_rows(self, batch_df: DataFrame) -> DataFrame:
        return latest_by_key(explode_records(batch_df), self.keys, self.order)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        super().merge(batch_df, batch_id)
        invalid_df = (
            with_outcome(batch_df).where(col("records").isNull()).drop("records")
        )
        invalid_df.write.mode("overwrite").parquet(
            f"{self.path}/quarantine/batch_id={batch_id}"
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined raw responses with their ``error``."""
        return AppendTable(
            self.spark,
            f"{self.path}/quarantine",
            SCHEMAS["api_pages"] + ", error string",
        ).read()


class SilverStream(StreamJob):
    """Parses raw objects into cleaned rows, partitioned by location. File sinks provide exactly-once appends."""

    inputs = ["bronze_objects"]

    def start(self, objects_df: DataFrame, **trigger) -> list[StreamingQuery]:
        def start_sink(
            df: DataFrame, name: str, partition_by: list[str]
        ) -> StreamingQuery:
            writer = (
                df.writeStream.format("parquet")
                .partitionBy(partition_by)
                .trigger(**trigger)
            )
            return writer.option(
                "checkpointLocation", f"{self.path}/progress/{name}"
            ).start(f"{self.path}/{name}")

        invalid_df = objects_df.where(~is_object("payload"))
        return [
            start_sink(
                cluster_for_write(self._stored(objects_df), PLACE_FIELDS),
                "silver",
                PLACE_FIELDS,
            ),
            start_sink(invalid_df, "quarantine", []),
        ]

    def read(self) -> DataFrame:
        table = AppendTable(
            self.spark, f"{self.path}/silver", self._stored(*self._no_input()).schema
        )
        return decode_partition_values(table.read(), PLACE_FIELDS)

    def quarantine(self) -> DataFrame:
        """Return the raw objects whose payload is not a JSON object."""
        return AppendTable(
            self.spark, f"{self.path}/quarantine", SCHEMAS["bronze_objects"]
        ).read()

    @staticmethod
    def _stored(objects_df: DataFrame) -> DataFrame:
        records_df = parse_documents(
            objects_df, string_schema(RECORD_FIELDS), ["object_key"], objects_only=True
        )
        return encode_partition_values(clean_records(records_df), PLACE_FIELDS)


class CurrentRecordsStream(UpsertingJob):
    """Maintains the latest record per id from streams of deliveries and removal requests.

    The state holds only max aggregates, so a removal has the same effect whether it is processed before or
    after its record. A delivery received after the last removal restores the record.
    """

    inputs = ["brewery_loads", "removal_requests"]
    keys = ["id"]

    def changes(self, deliveries_df: DataFrame, removals_df: DataFrame) -> DataFrame:
        record = struct("load_date", "delivery_no", "name", "brewery_type").alias(
            "record"
        )
        events_df = union_all(
            deliveries_df.select("id", "received_at", record),
            removals_df.select("id", "requested_at"),
        )
        latest_df = (
            drop_missing_ids(events_df)
            .groupBy("id")
            .agg(*[F.max(name).alias(name) for name in events_df.columns[1:]])
        )
        status = (
            when(col("requested_at").isNull(), "live")
            .when(col("received_at") > col("requested_at"), "restored")
            .otherwise("removed")
        )
        active_record = when(status != "removed", col("record"))
        value_cols = [
            active_record[name].alias(name)
            for name in ("load_date", "name", "brewery_type")
        ]
        return latest_df.where(col("record").isNotNull()).select(
            "id", status.alias("status"), *value_cols
        )
