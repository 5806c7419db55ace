"""Partitioning by arbitrary strings, including those that are not valid folder names.

A partition value that is too long for a folder name, or would not round-trip through Spark, is replaced by its hash.
The original value is stored in a data column, which is null for all other rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length, sha2, when

from lauter.functions.columns import any_of

_HASH_PREFIX = "~sha256~"
_ORIGINAL_VALUE_PREFIX = "~text~"

# Maximum length of a folder name. Escaping can expand each byte of a value to three.
_MAX_NAME_BYTES = 255

# Values that are read back as null or as a hash, that file systems reject, or whose folder Spark treats as hidden.
_UNSAFE_VALUE_PATTERN = (
    rf"\A(?:\z|__HIVE_DEFAULT_PARTITION__\z|{_HASH_PREFIX})|\x00|\._COPYING_\z"
)


def encode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Hash ``partition_by`` values that are unsafe as folder names, keeping the originals in extra columns."""
    columns = {}
    for name in (
        name for name, dtype in df.dtypes if name in partition_by and dtype == "string"
    ):
        value = col(name)
        is_unsafe = (
            3 * octet_length(value) >= _MAX_NAME_BYTES - len(name.encode())
        ) | value.rlike(_UNSAFE_VALUE_PATTERN)
        columns[name] = when(
            is_unsafe, concat(lit(_HASH_PREFIX), sha2(value, 256))
        ).otherwise(value)
        columns[_ORIGINAL_VALUE_PREFIX + name] = when(is_unsafe, value)
    return df.withColumns(columns)


def decode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Reverse ``encode_partition_values``. Unhashed partitions are read separately to preserve partition pruning."""
    original_cols = {
        name: _ORIGINAL_VALUE_PREFIX + name
        for name in partition_by
        if _ORIGINAL_VALUE_PREFIX + name in df.columns
    }
    if not original_cols:
        return df
    any_hashed = any_of(map(_is_hashed, original_cols))
    decoded = df.where(any_hashed).withColumns(
        {name: coalesce(original, name) for name, original in original_cols.items()}
    )
    return df.where(~any_hashed).union(decoded).drop(*original_cols.values())


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write: small partitions get one file and large ones are split across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _is_hashed(name: str) -> Column:
    return col(name).isNotNull() & col(name).startswith(_HASH_PREFIX)
