"""Raw store with one JSON document per id, supporting upserts, deletes and pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from lauter.functions.json import to_json_document
from lauter.functions.text import object_key
from lauter.model import RECORD_FIELDS
from lauter.operators.clean import drop_missing_ids
from lauter.operators.keyed import delete_keys, latest_by_key, upsert
from lauter.operators.snapshots import latest_date
from lauter.sources.versions import VersionedFolder

_KEY = "object_key"
_DELIVERY_ORDER = ["load_date", "delivery_no"]


def to_documents(records: DataFrame) -> DataFrame:
    """Convert exported records to documents (object_key, payload), keeping the last record per key."""
    latest_records = latest_by_key(
        records.withColumn(_KEY, object_key("id")), [_KEY], ["record_no"]
    )
    return latest_records.select(_KEY, to_json_document(RECORD_FIELDS).alias("payload"))


class ObjectStore:
    """Stores objects (object_key, written_at, payload) under ``path``. Reads return ``initial`` until the first write.

    Every write publishes a new version, so an interrupted run loses no data. The previous version
    stays on disk, unread, until the next write reuses its slot.
    """

    def __init__(self, spark: SparkSession, path: str, initial: DataFrame):
        self.folder = VersionedFolder(spark, path)
        self._initial = initial

    def read(self) -> DataFrame:
        """Return the current objects. Those merged from a load also have its ``load_date`` and ``delivery_no``."""
        version = self.folder.latest()
        return version.table("objects").read() if version else self._initial

    def merge(self, loads: DataFrame) -> None:
        """Upsert the latest record per id. Late-arriving rows from older loads never overwrite newer objects."""
        latest_records = latest_by_key(drop_missing_ids(loads), ["id"], _DELIVERY_ORDER)
        documents = latest_records.select(
            object_key("id").alias(_KEY),
            col("received_at").alias("written_at"),
            to_json_document(
                [name for name in RECORD_FIELDS if name in loads.columns]
            ).alias("payload"),
            *_DELIVERY_ORDER,
        )
        self.replace(upsert(self.read(), documents, [_KEY], _DELIVERY_ORDER))

    def delete(self, ids: DataFrame) -> None:
        """Delete the objects that exactly match ``ids``."""
        self.replace(
            delete_keys(
                self.read(),
                drop_missing_ids(ids).select(object_key("id").alias(_KEY)),
                _KEY,
            )
        )

    def prune(self, loads: DataFrame) -> DataFrame:
        """Delete objects missing from the latest load; return their keys with last listed and last written dates."""
        last_listed = (
            drop_missing_ids(loads)
            .groupBy(object_key("id").alias(_KEY))
            .agg(F.max("load_date").alias("last_listed"))
        )
        objects = self.read()
        objects_with_dates = objects.join(last_listed, _KEY, "left").withColumn(
            "latest", latest_date(loads)
        )
        delisted = objects_with_dates.where(
            col("latest").isNotNull() & ~col("last_listed").eqNullSafe(col("latest"))
        )
        with self.folder.publish() as version:
            pruned_table = version.table("pruned")
            pruned_table.replace(
                delisted.select(
                    _KEY, "last_listed", to_date("written_at").alias("last_written")
                )
            )
            version.table("objects").replace(
                delete_keys(objects, pruned_table.read(), _KEY)
            )
        return pruned_table.read()

    def replace(self, objects: DataFrame) -> None:
        """Overwrite the entire store with ``objects``."""
        with self.folder.publish() as version:
            version.table("objects").replace(objects)
