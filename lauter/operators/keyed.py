"""Top-k, deduplication, upsert and delete by key.

Every operator reduces a key's rows map-side before the shuffle, so hot keys do not cause skew. Spark sorts
the rows by key to do so, which is fastest with the highest-cardinality key first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

from lauter.functions.columns import ColumnOrName
from lauter.operators.joins import join_null_safe, union_all


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a group is never shuffled in full.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= k)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values. Nulls sort lowest."""
    return _select_row_by_key(df, keys, order_by, max_by)


def earliest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the smallest ``order_by`` values."""
    return _select_row_by_key(df, keys, order_by, min_by)


def _select_row_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct([name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(df.columns)


def upsert(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge ``batch`` into ``existing``, keeping the latest row per key. Keys not in the batch are retained."""
    return latest_by_key(union_all(existing, batch), keys, order_by)


def delete_keys(df: DataFrame, keys_to_delete: DataFrame, key: str) -> DataFrame:
    """Drop the rows of ``df`` whose key appears in ``keys_to_delete``. Null keys delete nothing."""
    return join_null_safe(
        df, keys_to_delete.select(key).dropna().distinct(), [key], "left_anti"
    )
