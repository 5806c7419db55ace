"""An idempotent merge-on-read upsert sink on plain Parquet, with periodic compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lauter.operators.joins import union_all
from lauter.operators.keyed import latest_by_key, upsert
from lauter.sources.tables import UnfinishedTableError
from lauter.sources.versions import Version, VersionedFolder

_BATCH_ID_COLUMN = "batch_id"


class CheckpointResetError(RuntimeError):
    """Raised when a stream's checkpoint was reset, so its batch ids no longer match those committed to the table."""


def is_replayed_batch(
    published: Version | None, batch_df: DataFrame, batch_id: int
) -> bool:
    """Return whether this batch is a replay of the last ``published`` one, as happens after a failure."""
    if published is None or published.label < batch_id:
        return False
    if published.label > batch_id:
        raise CheckpointResetError(
            f"{published.path} is at batch {published.label}, but the stream sent {batch_id}"
        )
    # Force evaluation: a stateful query commits its state only after the batch has been computed.
    batch_df.write.format("noop").mode("append").save()
    return True


class UpsertTable:
    """A table with one row per key: the highest by ``order``, with the latest batch breaking ties.

    Batches are stored as is and deduplicated on read. Every ``compact_every`` batches, the table is
    compacted into a full snapshot, after which the storage of earlier batches is reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        compact_every: int = 16,
    ):
        self._folder = VersionedFolder(spark, path, slots=2 * compact_every)
        self._keys = list(keys)
        self._order = [*order, _BATCH_ID_COLUMN]
        self._compact_every = compact_every

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, skipping it if it is a replay of the last committed batch."""
        live_versions = self._live_versions()
        if is_replayed_batch(
            live_versions[-1] if live_versions else None, df, batch_id
        ):
            return
        df = df.withColumn(_BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
        if len(live_versions) == self._compact_every:
            df = upsert(_union_versions(live_versions), df, self._keys, self._order)
        with self._folder.publish(label=batch_id) as version:
            version.table("rows").replace(df)

    def is_empty(self) -> bool:
        """Return True if no batch has been applied yet."""
        return self._folder.latest() is None

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        live_versions = self._live_versions()
        if not live_versions:
            raise UnfinishedTableError(f"No batch has reached {self._folder.path}")
        return latest_by_key(
            _union_versions(live_versions), self._keys, self._order
        ).drop(_BATCH_ID_COLUMN)

    def _live_versions(self) -> list[Version]:
        """Return the latest full snapshot and the batches committed after it."""
        versions = self._folder.versions()
        return (
            versions[-1 - versions[-1].number % self._compact_every :]
            if versions
            else []
        )


def _union_versions(versions: Sequence[Version]) -> DataFrame:
    return union_all(*[version.table("rows").read() for version in versions])
