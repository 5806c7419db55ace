"""Atomic overwrites through versioning, safe even when the new version is derived from the current one."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lauter.sources import files
from lauter.sources.tables import PathTable, UnfinishedTableError, create_empty_df


@dataclass(frozen=True)
class Version:
    """A set of tables published together. ``label`` identifies the input they were built from."""

    spark: SparkSession
    path: str
    number: int
    label: int | str | None

    def table(self, name: str) -> PathTable:
        """Return the named table in this version."""
        return PathTable(self.spark, f"{self.path}/{name}")


@dataclass(frozen=True)
class VersionedFolder:
    """Single-writer blue-green publishing that rotates versions through a fixed number of slots.

    A commit marker makes a version current once all its tables are written, so a failed run leaves the
    current version intact. Slots are reused, which bounds the storage used by old versions.
    """

    spark: SparkSession
    path: str
    slots: int = 2

    def versions(self) -> list[Version]:
        """List the committed versions that are still retained, oldest first."""
        committed = []
        for name in files.list_folder(self.spark, self.path):
            if name.endswith(".json") and (
                marker := files.read_json_file(self.spark, f"{self.path}/{name}")
            ):
                committed.append(
                    Version(
                        self.spark,
                        self._slot(marker["number"]),
                        marker["number"],
                        marker["label"],
                    )
                )
        return sorted(committed, key=lambda version: version.number)

    def latest(self) -> Version | None:
        """Return the current version, or None if none has been committed."""
        return next(reversed(self.versions()), None)

    def current(self) -> Version:
        """Return the current version, or raise if none has been committed."""
        version = self.latest()
        if version is None:
            raise UnfinishedTableError(f"{self.path} holds no finished version")
        return version

    def table(self, name: str) -> PathTable:
        """Return the named table in the current version."""
        return self.current().table(name)

    @contextmanager
    def publish(self, label: int | str | None = None) -> Iterator[Version]:
        """Yield the next version for writing, and commit it if the ``with`` block succeeds."""
        current = self.latest()
        number = current.number + 1 if current else 0
        slot_path = self._slot(number)
        if number >= self.slots:
            files.write_json_file(self.spark, f"{slot_path}.json", {})
        yield Version(self.spark, slot_path, number, label)
        files.write_json_file(
            self.spark, f"{slot_path}.json", {"number": number, "label": label}
        )

    def blank_idle_slots(self) -> None:
        """Overwrite every old or uncommitted version with an empty table, as required for data erasure."""
        current = self.latest()
        for slot_path in map(self._slot, range(self.slots)):
            if files.exists(self.spark, slot_path) and not (
                current and slot_path == current.path
            ):
                files.write_json_file(self.spark, f"{slot_path}.json", {})
                PathTable(self.spark, slot_path).replace(
                    create_empty_df(self.spark, "blank boolean")
                )

    def _slot(self, number: int) -> str:
        return f"{self.path}/slot-{number % self.slots}"


@dataclass(frozen=True)
class PublishedTable:
    """An atomically overwritten table whose previous version stays readable until the new one is committed."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    _opened: dict[int, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def folder(self) -> VersionedFolder:
        """The underlying versioned folder. External readers can load ``folder.current().path`` as a plain table."""
        return VersionedFolder(self.spark, self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which may be derived from this table."""
        self._opened.clear()
        with self.folder.publish() as version:
            PathTable(self.spark, version.path, self.partition_by, self.format).replace(
                df
            )

    def read(self) -> DataFrame:
        """Read the latest committed version. Versions are immutable, so the file listing is reused across reads."""
        version = self.folder.current()
        df = self._opened.get(version.number)
        if df is None:
            self._opened.clear()
            df = self._opened[version.number] = PathTable(
                self.spark, version.path
            ).read()
        # Re-alias the columns on each read to avoid ambiguous references in self-joins.
        return df.toDF(*df.columns)
