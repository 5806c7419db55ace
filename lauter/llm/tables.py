"""Corpus table readers and document key helpers."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from lauter.functions.columns import quoted_col
from lauter.sources.files import get_size_bytes

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for CPU-intensive work, repartitioning across all cores if it has only a few small files."""
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    is_small = (
        len(files) < n_cores
        and get_size_bytes(spark, f"{data_dir}/{name}.parquet")
        < n_cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(n_cores) if is_small else df


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that sorts by id. Rows share a key only if both id and text hash match."""
    return struct(
        quoted_col(id_col).alias("id"),
        xxhash64(quoted_col(text_col)).alias("text_hash"),
    )


def to_keyed_structs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each document's key as ``doc``, nesting its columns in ``row`` to avoid clashes with operator columns."""
    return docs.select(
        document_key(id_col, text_col).alias("doc"), struct("*").alias("row")
    )
