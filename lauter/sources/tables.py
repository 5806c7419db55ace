"""Output tables supporting full overwrite, append and partition-level overwrite."""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lauter.sources import files
from lauter.sources.folders import (
    cluster_for_write,
    decode_partition_values,
    encode_partition_values,
)

log = logging.getLogger(__name__)

_PARTITIONS_PER_STATEMENT = 200

# Plain file formats. Others, such as Delta, manage their own schema and reject a user-specified one.
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")

# Overwrite all partitions and allow schema changes, regardless of the session config.
_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "overwriteSchema": "true",
}


class UnfinishedTableError(RuntimeError):
    """A table was read that has never been written, or whose last write stopped partway."""


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def check_not_reading_from(df: DataFrame, path: str) -> None:
    """Raise if ``df`` reads from ``path``, since an overwrite would delete the input before it is read."""

    def normalize_uri(uri: str) -> str:
        parts = urlsplit(uri)
        return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"

    if not files.exists(df.sparkSession, path):
        return
    target = normalize_uri(files.qualify_path(df.sparkSession, path))
    if any(
        normalize_uri(input_file).startswith(target) for input_file in df.inputFiles()
    ):
        raise ValueError(f"Cannot replace {path} with rows that are read from it")


@dataclass(frozen=True)
class PathTable:
    """A path-based table whose rows, partitions and schema are fully overwritten on each write.

    The schema is saved to a sidecar file after each successful write. This keeps partition values such as '007'
    as strings, preserves the columns of an empty table, and prevents reads of a partially written table.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"

    @property
    def _schema_note(self) -> str:
        return f"{self.path}/_schema.json"

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        check_not_reading_from(df, self.path)
        if files.exists(self.spark, self._schema_note):
            files.write_json_file(self.spark, self._schema_note, {})
        output_df = cluster_for_write(
            encode_partition_values(df, self.partition_by), self.partition_by
        )
        writer = (
            output_df.write.format(self.format)
            .mode("overwrite")
            .options(**_FULL_OVERWRITE_OPTIONS)
        )
        writer.partitionBy(*self.partition_by).save(self.path)
        layout = {"partition_by": list(self.partition_by), "format": self.format}
        files.write_json_file(
            self.spark, self._schema_note, output_df.schema.jsonValue() | layout
        )
        log.info("Wrote %s", self.path)

    def read(self) -> DataFrame:
        """Read the table, preserving the column order it was written with."""
        metadata = files.read_json_file(self.spark, self._schema_note)
        if not metadata:
            raise UnfinishedTableError(f"{self.path} holds no finished table")
        schema = StructType.fromJson(metadata)
        table_format = metadata.get("format", self.format)
        reader = self.spark.read.format(table_format)
        if table_format in _FILE_FORMATS:
            reader = reader.schema(schema)
        return decode_partition_values(
            reader.load(self.path).to(schema.toNullable()),
            metadata.get("partition_by", ()),
        )


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table with a declared schema. Rows are written without a shuffle."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which may be derived from this table."""
        df.write.mode("append").partitionBy(*self.partition_by).parquet(self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)


@dataclass(frozen=True)
class CatalogTable:
    """A managed, partitioned Parquet table that supports overwriting and dropping individual partitions.

    For tables with a few large partitions, disable ``rebalance`` to skip the shuffle before each write.
    """

    spark: SparkSession
    name: str
    partition_by: Sequence[str]
    rebalance: bool = True

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table and decode its partition values."""
        return decode_partition_values(self.spark.table(self.name), self.partition_by)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        writer = (
            self._arranged(df)
            .write.format("parquet")
            .mode("overwrite")
            .partitionBy(*self.partition_by)
        )
        # This option is persisted with the table, so later overwrites replace only the affected partitions.
        writer.option("partitionOverwriteMode", "dynamic").saveAsTable(self.name)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        if not self.exists():
            self.replace(df)
            return
        self._arranged(df).to(self.spark.table(self.name).schema).write.insertInto(
            self.name, overwrite=True
        )

    def partition_names(self) -> DataFrame:
        """List partitions from the catalog as ``column=value`` paths, without scanning data."""
        return self.spark.sql(
            f"SHOW PARTITIONS IDENTIFIER({_to_sql_literal(self.name)})"
        )

    def drop_partitions(self, partitions_df: DataFrame) -> None:
        """Drop the partitions listed in ``partitions_df``."""
        for specs in self._specs(partitions_df):
            self._alter("DROP IF EXISTS " + ", ".join(specs))

    def empty_partitions(self, partitions_df: DataFrame) -> None:
        """Truncate the partitions listed in ``partitions_df``, creating any that are missing."""
        for specs in self._specs(partitions_df):
            self._alter("DROP IF EXISTS " + ", ".join(specs))
            self._alter("ADD IF NOT EXISTS " + " ".join(specs))

    def _arranged(self, df: DataFrame) -> DataFrame:
        return cluster_for_write(
            encode_partition_values(df, self.partition_by),
            self.partition_by if self.rebalance else (),
        )

    def _specs(self, partitions_df: DataFrame) -> Iterator[tuple[str, ...]]:
        """Return SQL partition specs in batches, one batch per statement."""

        def format_spec(row: Row) -> str:
            return (
                "PARTITION ("
                + ", ".join(
                    f"`{name}` = {_to_sql_literal(row[name])}"
                    for name in self.partition_by
                )
                + ")"
            )

        encoded_df = encode_partition_values(partitions_df, self.partition_by)
        distinct_df = encoded_df.select(
            [col(name).cast("string") for name in self.partition_by]
        ).distinct()
        return batched(
            map(format_spec, distinct_df.toLocalIterator()), _PARTITIONS_PER_STATEMENT
        )

    def _alter(self, action: str) -> None:
        self.spark.sql(f"ALTER TABLE IDENTIFIER({_to_sql_literal(self.name)}) {action}")


def _to_sql_literal(text: str | None) -> str:
    """Quote ``text`` as a SQL literal. Dollar signs are also escaped to prevent Spark variable substitution."""
    return (
        "NULL"
        if text is None
        else "'"
        + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


def create_temp_table_name(spark: SparkSession, name: str) -> str:
    """Create a database in the session's shared directory and return a unique qualified table name in it."""
    database = f"lauter_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {_to_sql_literal(files.new_work_folder(spark, name))}"
    )
    return f"{database}.{name}"
