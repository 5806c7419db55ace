"""Null-safe joins, salted joins for skewed keys, size-checked broadcasts and unions by name."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lauter.functions.columns import all_of

# Maximum number of items to broadcast, at roughly 100 bytes each.
MAX_BROADCAST_ITEMS = 500_000

# Maximum number of hot keys to salt, which bounds their broadcast size. Any other key has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result.

    Both sides are shuffled even if one was just grouped by ``keys``, which is the plan shape that
    adaptive query execution (AQE) needs for skew join optimization. For that reason, also use this to
    join group aggregates back to their rows.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def join_salted(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, rows_per_salt: int
) -> DataFrame:
    """Inner join with salting, for skewed many-to-many keys whose small inputs produce a large output.

    Left rows of hot keys are hashed on ``spread_by`` into salt buckets of about ``rows_per_salt`` rows,
    and right rows are replicated to every bucket. All other keys use a single bucket.
    """
    key_counts = left.groupBy(key).count().where(col("count") > rows_per_salt)
    hot_keys = key_counts.orderBy(desc("count"), key).limit(MAX_HOT_KEYS)
    salt_counts = broadcast(
        hot_keys.select(key, ceil(col("count") / rows_per_salt).alias("_shares"))
    )
    num_salts = coalesce("_shares", lit(1))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salt_counts, key, "left")
            .withColumn("_salt", salt)
            .drop("_shares")
            .repartition(num_partitions, key, "_salt")
        )

    salted_left = add_salt(left, pmod(xxhash64(spread_by), num_salts))
    replicated_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return salted_left.join(replicated_right.hint("merge"), [key, "_salt"]).drop(
        "_salt"
    )


def broadcast_if_small(
    df: DataFrame, items: Column | None = None, limit: int = MAX_BROADCAST_ITEMS
) -> DataFrame:
    """Hint a broadcast join if ``df`` has at most ``limit`` items, and a sort-merge join otherwise.

    ``items`` is the number of items per row and defaults to one.
    """
    total_items = df.agg(F.sum(lit(1) if items is None else items)).first()[0] or 0
    return broadcast(df) if total_items <= limit else df.hint("merge")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
