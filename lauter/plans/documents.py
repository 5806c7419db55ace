"""Build silver and gold from existing raw documents, and erase records across all three layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lauter.model import PLACE_FIELDS
from lauter.operators.json_schema import MAX_COLUMNS
from lauter.plans.gold import Gold
from lauter.plans.object_store import ObjectStore
from lauter.plans.silver import refresh_silver
from lauter.sources.versions import PublishedTable


class DocumentRun:
    """Builds ``silver`` and ``gold`` under ``output``. ``schema`` defaults to the union of all document fields."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = tuple(PLACE_FIELDS),
        table_format: str = "parquet",
        max_columns: int = MAX_COLUMNS,
    ):
        self.schema = schema
        self.max_columns = max_columns
        self.silver = PublishedTable(
            spark, f"{output}/silver", partition_by, table_format
        )
        self.gold = Gold(spark, f"{output}/gold", table_format)

    def publish(self, documents: DataFrame) -> None:
        """Overwrite silver with one row per ``payload``, then rebuild both gold tables from it."""
        refresh_silver(
            documents, self.silver, schema=self.schema, max_columns=self.max_columns
        )
        self.gold.publish(self.silver.read())

    def erase(self, store: ObjectStore, ids: DataFrame) -> None:
        """Erase ids from the raw store, silver and gold, including their previous versions.

        Every step overwrites a whole table, so an interrupted erasure can be completed by rerunning it.
        """
        store.delete(ids)
        self.publish(store.read())
        for table in (store, self.silver, self.gold.city_type, self.gold.kpi):
            table.folder.blank_idle_slots()
