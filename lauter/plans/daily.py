"""Daily pipeline: run bronze, silver and gold in order, each reading the previous layer's output."""

import datetime
import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from lauter.model import PLACE_FIELDS, RECORD_FIELDS, TRACKED_FIELDS
from lauter.operators.json_schema import (
    MAX_COLUMNS,
    TooManyFieldsError,
    infer_schema,
    too_wide,
)
from lauter.plans.bronze import STORE_FOLDER, Bronze
from lauter.plans.feed_store import FeedStore
from lauter.plans.fetch import RetryPolicy
from lauter.plans.gold import Gold
from lauter.plans.history import SnapshotHistory
from lauter.plans.silver import refresh_silver, refresh_silver_validated
from lauter.sources import files
from lauter.sources.feeds import FeedSource
from lauter.sources.live import open_source
from lauter.sources.tables import create_empty_df
from lauter.sources.versions import PublishedTable

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


class LayerNotReadyError(RuntimeError):
    """Raised when a layer is started before an upstream layer has finished for the day."""


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a daily run.

    Attributes:
        retry: Attempt limit and backoff for failed page requests.
        strict: Fail the run when a feed fails a quality gate, instead of excluding the feed from silver.
        prune: Delete records that a feed no longer lists from the raw store before reconciling counts.
        validate: Enforce the declared schema in silver instead of inferring one, and quarantine invalid records.
        max_columns: Maximum number of undeclared fields to infer in silver. Feeds that would exceed it are excluded.
        partition_by: Partition columns for silver.
        table_format: Spark data source format for silver and gold.
        history_table: Name of a catalog table that stores a daily snapshot of silver.
    """

    retry: RetryPolicy = RetryPolicy()
    strict: bool = False
    prune: bool = False
    validate: bool = False
    max_columns: int = MAX_COLUMNS
    partition_by: Sequence[str] = tuple(PLACE_FIELDS)
    table_format: str = "parquet"
    history_table: str | None = None


@dataclass(frozen=True)
class Progress:
    """Checkpoint of the latest run: its date, finished layers, and whether an erasure has yet to propagate to gold."""

    day: datetime.date | None = None
    finished: tuple[str, ...] = ()
    erasing: bool = False

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "Progress":
        """Load the checkpoint from ``output``, or return an empty one if none exists."""
        checkpoint = files.read_json_file(spark, f"{output}/progress.json")
        if not checkpoint:
            return cls()
        day = checkpoint["day"] and datetime.date.fromisoformat(checkpoint["day"])
        return cls(day, tuple(checkpoint["finished"]), checkpoint.get("erasing", False))

    def save(self, spark: SparkSession, output: str) -> None:
        """Write this checkpoint to ``output``."""
        checkpoint = {
            "day": self.day and self.day.isoformat(),
            "finished": self.finished,
            "erasing": self.erasing,
        }
        files.write_json_file(spark, f"{output}/progress.json", checkpoint)


class DailyRun:
    """Runs the three layers under ``output`` and checkpoints the latest day's progress."""

    def __init__(
        self,
        spark: SparkSession,
        source: FeedSource,
        output: str,
        options: RunOptions = RunOptions(),
    ):
        self.spark = spark
        self.options = options
        self.bronze = Bronze(spark, source, f"{output}/bronze", options.retry)
        self.silver = PublishedTable(
            spark, f"{output}/silver", options.partition_by, options.table_format
        )
        self.quarantine = PublishedTable(spark, f"{output}/quarantine")
        self.gold = Gold(spark, f"{output}/gold", options.table_format)
        self._too_wide = PublishedTable(spark, f"{output}/too_wide")
        self._schema_note = f"{output}/silver_schema.json"
        self._output = output

    def progress(self) -> Progress:
        """Return the current checkpoint for the output folder."""
        return Progress.load(self.spark, self._output)

    def too_wide_feeds(self) -> DataFrame:
        """Return the feeds excluded from the last silver refresh for having too many distinct ``fields``."""
        if self._too_wide.folder.latest() is None:
            return create_empty_df(self.spark, "feed_id bigint, fields bigint")
        return self._too_wide.read()

    def run(self, layers: Sequence[str] = LAYERS, redo: bool = False) -> None:
        """Run the given layers, skipping finished ones unless ``redo``, which also invalidates downstream layers.

        Bronze starts a new day if the source has a new load date. The source is only queried if bronze is included.
        """
        if unknown := set(layers) - set(LAYERS):
            raise ValueError(f"Unknown layers {sorted(unknown)}; choose from {LAYERS}")
        loads = None
        if "bronze" in layers:
            loads = self.bronze.list_loads()
            day = loads.agg(F.max("load_date")).first()[0]
            if day != self.progress().day:
                self._note(day=day, finished=())
        steps = {
            "bronze": lambda: self._run_bronze(loads),
            "silver": self._run_silver,
            "gold": self._run_gold,
        }
        for layer in sorted(layers, key=LAYERS.index):
            if redo or layer not in self.progress().finished:
                self._run_layer(layer, steps[layer])

    def _run_layer(self, layer: str, step: Callable[[], None]) -> None:
        progress = self.progress()
        upstream_layers = LAYERS[: LAYERS.index(layer)]
        if unfinished := [
            name for name in upstream_layers if name not in progress.finished
        ]:
            raise LayerNotReadyError(
                f"Cannot run {layer}: {unfinished[0]} is unfinished"
            )
        log.info("Running %s for %s", layer, progress.day)
        self._note(finished=upstream_layers)
        step()
        self._note(finished=(*upstream_layers, layer))

    def _note(self, **changes) -> None:
        replace(self.progress(), **changes).save(self.spark, self._output)

    def _run_bronze(self, loads: DataFrame) -> None:
        self.bronze.ingest(loads=loads)
        if self.options.prune:
            self.bronze.store.prune()
        self.bronze.verify(self.options.strict, loads)

    def _run_silver(self) -> None:
        records = self.bronze.passed_records()
        if self._too_wide.folder.latest():
            self._too_wide.replace(self.too_wide_feeds().limit(0))
        if self.options.validate:
            objects = records.select(
                concat_ws("/", "feed_id", "id").alias("object_key"),
                "feed_id",
                "payload",
            )
            refresh_silver_validated(
                objects, self.silver, self.quarantine, keep=["feed_id"]
            )
        else:
            self._refresh_inferred(records)
        if files.exists(self.spark, self._schema_note):
            files.write_json_file(self.spark, self._schema_note, {})
        if self.options.history_table and (day := self.progress().day):
            snapshot = self.silver.read().select("feed_id", "id", *TRACKED_FIELDS)
            SnapshotHistory(self.spark, self.options.history_table).record(
                snapshot, day
            )

    def _refresh_inferred(self, records: DataFrame) -> None:
        max_columns = self.options.max_columns
        try:
            refresh_silver(
                records,
                self.silver,
                keep=["feed_id"],
                schema=self._schema_of(records, max_columns),
            )
        except TooManyFieldsError:
            self._too_wide.replace(
                too_wide(records, "feed_id", RECORD_FIELDS, max_columns)
            )
            log.warning(
                "Feeds with too many different fields are held back; see %s",
                self._too_wide.path,
            )
            remaining_records = records.join(
                self.too_wide_feeds(), "feed_id", "left_anti"
            )
            refresh_silver(
                remaining_records,
                self.silver,
                keep=["feed_id"],
                max_columns=max_columns,
            )

    def _schema_of(self, records: DataFrame, max_columns: int) -> StructType:
        """Return the inferred schema, cached until silver is written so that a restart can skip inference.

        The cache is valid only for the same record and gate report files. Spark generates new names on every write.
        """
        cache_key = hashlib.sha256(
            repr((sorted(records.inputFiles()), max_columns)).encode()
        ).hexdigest()
        cached = files.read_json_file(self.spark, self._schema_note)
        if cached and cached["basis"] == cache_key:
            return StructType.fromJson(cached["schema"])
        schema = infer_schema(records, RECORD_FIELDS, max_columns)
        files.write_json_file(
            self.spark,
            self._schema_note,
            {"basis": cache_key, "schema": schema.jsonValue()},
        )
        return schema

    def _run_gold(self) -> None:
        self.gold.publish(self.silver.read())
        if self.progress().erasing:
            if self.quarantine.folder.latest() and not self.options.validate:
                self.quarantine.replace(self.quarantine.read().limit(0))
            for table in (
                self.silver,
                self.quarantine,
                self.gold.city_type,
                self.gold.kpi,
            ):
                table.folder.blank_idle_slots()
            self._note(erasing=False)


def run_daily(
    spark: SparkSession,
    source: str,
    output: str,
    layers: Sequence[str] = LAYERS,
    options: RunOptions = RunOptions(),
) -> DailyRun:
    """Run the layers from a location supported by ``open_source`` into ``output`` and return the ``DailyRun``."""
    daily_run = DailyRun(spark, open_source(spark, source), output, options)
    daily_run.run(layers)
    return daily_run


def open_raw_store(spark: SparkSession, output: str) -> FeedStore:
    """Open the daily run's raw store under ``output``, for maintenance that does not need a source."""
    return FeedStore(spark, f"{output}/bronze/{STORE_FOLDER}")


def erase(spark: SparkSession, output: str, ids: DataFrame) -> None:
    """Erase ids from the raw store under ``output`` and mark silver and gold for rebuild on the next run."""
    progress = Progress.load(spark, output)
    replace(progress, finished=progress.finished[:1], erasing=True).save(spark, output)
    open_raw_store(spark, output).erase(ids)
