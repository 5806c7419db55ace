"""Approximate aggregations using bounded-size sketches, where an exact result would shuffle every id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from lauter.functions.json import string_schema
from lauter.model import DIMENSIONS
from lauter.operators.clean import (
    clean_records,
    clean_geolocated_records,
    drop_missing_ids,
)
from lauter.operators.rollup import roll_up

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 1_000
_EXTENT_QUANTILES = {"low": 0.05, "mid": 0.5, "high": 0.95}

# This many counters keep the error of a frequent-items sketch below 0.04% of the total row count.
_FREQUENT_ITEMS_CAPACITY = 10_000
_MERGE_TASKS = 256


def build_id_sketches(loads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the ids in each group of cleaned records; null if the group has no ids."""
    id_hash = when(col("id").isNotNull(), xxhash64("id"))
    sketch = when(count("id") > 0, hll_sketch_agg(id_hash, _HLL_BITS))
    return clean_records(loads).groupBy(*keys).agg(sketch.alias("sketch"))


def _estimate_distinct_ids() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("breweries")


def estimate_distinct_kpi(loads: DataFrame) -> DataFrame:
    """Estimate all-time distinct ids at all eight grouping levels by merging the finest-grained sketches."""
    estimates = roll_up(
        build_id_sketches(drop_missing_ids(loads), DIMENSIONS), _estimate_distinct_ids()
    )
    return estimates.select(*DIMENSIONS, "grouping_id", "breweries")


def estimate_rolling_distinct(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct ids over the trailing ``days`` from ``build_id_sketches`` output by load date and country."""
    window_end_date = explode(
        array([date_add("load_date", offset) for offset in range(days)])
    )
    exploded = sketches.where(col("sketch").isNotNull()).withColumn(
        "load_date", window_end_date
    )
    window_sketches = exploded.join(
        sketches.select("load_date").distinct(), "load_date", "left_semi"
    )
    return window_sketches.groupBy("load_date", "country").agg(_estimate_distinct_ids())


def estimate_country_extents(records: DataFrame) -> DataFrame:
    """Return each country's valid point count and approximate 5%, 50% and 95% quantiles of both coordinates."""

    def build_quantile_columns(col_name: str, prefix: str) -> list[Column]:
        quantiles = percentile_approx(
            col_name, list(_EXTENT_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        return [
            quantiles[index].alias(f"{prefix}_{name}")
            for index, name in enumerate(_EXTENT_QUANTILES)
        ]

    grouped = (
        clean_geolocated_records(records)
        .where(col("country").isNotNull())
        .groupBy("country")
    )
    return grouped.agg(
        count("*").alias("points"),
        *build_quantile_columns("latitude", "lat"),
        *build_quantile_columns("longitude", "lon"),
    )


def find_frequent_filters(requests: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find the filters whose estimated share of all requests is at least ``min_share``, in a single pass.

    The long tail of rare filters is never shuffled: tasks emit sketches, which are merged in two stages.
    """
    merge_bucket = spark_partition_id() % _MERGE_TASKS
    filters = requests.select(
        to_json(struct(DIMENSIONS)).alias("item"), merge_bucket.alias("part")
    )
    partial_sketches = filters.groupBy("part").agg(
        expr(f"approx_top_k_accumulate(item, {_FREQUENT_ITEMS_CAPACITY})").alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows instead of an undefined sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {_FREQUENT_ITEMS_CAPACITY})").alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_items = merged.select(
        "total", inline(expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})"))
    )
    frequent_items = top_items.where(col("count") >= min_share * col("total"))
    parsed = frequent_items.withColumn(
        "item", from_json("item", string_schema(DIMENSIONS))
    )
    return parsed.select("item.*", col("count").alias("requests"))
