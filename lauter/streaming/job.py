"""Base classes for streaming jobs, and a helper that replays stored tables through a job."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from lauter.session import create_child_session
from lauter.sources.files import new_work_folder
from lauter.sources.inputs import SCHEMAS, read_input
from lauter.sources.tables import create_empty_df
from lauter.streaming.upserts import UpsertTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``path`` and resumes from them on restart.

    It reads one stream per entry in ``inputs``, using the declared schema of the input table with that name.
    """

    inputs: Sequence[str]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def start(self, *streams: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start consuming ``streams``. Keyword arguments are passed to ``DataStreamWriter.trigger``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def open(
        self, *input_dirs: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Open a Parquet file stream on each input's landing directory."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return [
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(input_dir)
            for name, input_dir in zip(self.inputs, input_dirs, strict=True)
        ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(*streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _no_input(self) -> list[DataFrame]:
        """Return an empty DataFrame per input, used to derive the output schema before any data arrives."""
        return [create_empty_df(self.spark, SCHEMAS[name]) for name in self.inputs]


class UpsertingJob(StreamJob):
    """A streaming job that upserts each micro-batch of changed rows into ``table``, keyed by ``keys``."""

    keys: Sequence[str]
    order: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = UpsertTable(spark, f"{path}/table", self.keys, self.order)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the stream of changes to merge into the table."""

    def to_stored_rows(self, batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch into the rows to upsert, one per key."""
        return batch_df

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent, since the batch is replayed after a failure."""
        self.table.apply(self.to_stored_rows(batch_df), batch_id)

    def start(self, *streams: DataFrame, **trigger) -> list[StreamingQuery]:
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge)
        )
        return [
            writer.option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .start()
        ]

    def read(self) -> DataFrame:
        return self._no_stored_rows() if self.table.is_empty() else self.table.read()

    def _no_stored_rows(self) -> DataFrame:
        return self.to_stored_rows(self.changes(*self._no_input()))


def replay(
    spark: SparkSession,
    job_factory: Callable[[SparkSession], StreamJob],
    data_dir: str,
    num_waves: int = 3,
) -> DataFrame:
    """Stream the full input tables in ``data_dir`` through a job and return its output.

    Rows arrive out of order in ``num_waves`` waves, as in a backfill. The job stops after each wave,
    and a new instance from ``job_factory`` resumes from the checkpoint for the next.
    """
    job = job_factory(spark)
    landing_dir = new_work_folder(spark, "landing")
    num_scan_tasks = 0
    for name in job.inputs:
        input_df = read_input(spark, data_dir, name)
        wave = pmod(xxhash64(*input_df.columns), lit(num_waves))
        input_df.withColumn("wave", wave).write.partitionBy("wave").parquet(
            f"{landing_dir}/{name}"
        )
        num_scan_tasks += input_df.rdd.getNumPartitions()

    # Each batch commits every state store partition, even empty ones, so use fewer partitions for small inputs.
    num_partitions = min(
        max(spark.sparkContext.defaultParallelism, num_scan_tasks),
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )
    session = create_child_session(
        spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    )
    for last_wave in range(num_waves):
        wave_glob = "wave={" + ",".join(map(str, range(last_wave + 1))) + "}"
        resumed_job = job_factory(session)
        resumed_job.catch_up(
            *resumed_job.open(
                *[f"{landing_dir}/{name}/{wave_glob}" for name in job.inputs]
            )
        )
    return job.read()
