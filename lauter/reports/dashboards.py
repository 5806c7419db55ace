"""Dashboard tables and KPI lookups. ``detail`` holds the counts per city and brewery type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    explode,
    grouping,
    lag,
    lit,
    when,
)

from lauter.model import COUNT_COL, DIMENSIONS, PLACE_FIELDS
from lauter.operators.joins import join_null_safe
from lauter.operators.keyed import top_per_group
from lauter.operators.ranking import rank_by_count
from lauter.operators.rollup import (
    LEVEL_COLUMN,
    LEVELS,
    STATE,
    STATE_TYPE,
    count_by,
    infer_filter_level,
    roll_up_counts,
)
from lauter.operators.snapshots import (
    build_daily_snapshots,
    with_calendar,
    with_snapshot_date,
)

# Brewery types that get their own column in pivoted tables.
BREWERY_TYPES = [
    "micro",
    "brewpub",
    "taproom",
    "nano",
    "planning",
    "regional",
    "closed",
    "contract",
    "large",
]


def _legacy_copy_count() -> Column:
    """Return a row's number of copies in the legacy layout: 2 at state/type level, 0 at state level, else 1."""
    return (
        when(col(LEVEL_COLUMN) == STATE_TYPE, 2)
        .when(col(LEVEL_COLUMN) == STATE, 0)
        .otherwise(1)
    )


def to_legacy_layout(kpi: DataFrame) -> DataFrame:
    """Convert the KPI table to the layout that older dashboards expect, which has no rollup level column."""
    return kpi.select(
        *DIMENSIONS,
        explode(array_repeat(COUNT_COL, _legacy_copy_count())).alias(COUNT_COL)
    )


def find_legacy_errors(kpi: DataFrame) -> DataFrame:
    """Find the filters for which the legacy layout returns no rows, multiple rows or an incorrect sum."""
    filters = kpi.groupBy(DIMENSIONS).agg(
        F.max(when(col(LEVEL_COLUMN) == infer_filter_level(), col(COUNT_COL))).alias(
            "true_count"
        ),
        F.sum(_legacy_copy_count()).alias("legacy_rows"),
        F.sum(_legacy_copy_count() * col(COUNT_COL)).alias("legacy_sum"),
    )
    return filters.where(
        "true_count IS NOT NULL AND (legacy_rows != 1 OR legacy_sum != true_count)"
    )


def compute_daily_kpi(loads: DataFrame) -> DataFrame:
    """Compute the KPI table for each load date's snapshot."""
    detail = count_by(
        build_daily_snapshots(loads, DIMENSIONS), ["load_date", *DIMENSIONS]
    )
    return roll_up_counts(detail, within=["load_date"])


def compute_kpi_trends(loads: DataFrame) -> DataFrame:
    """Extend ``compute_daily_kpi`` with each group's ``change`` since the previous load (null for the first load)."""
    kpi = compute_daily_kpi(loads)
    group_window = Window.partitionBy(*DIMENSIONS, LEVEL_COLUMN).orderBy("load_date")
    was_present = lag("load_date").over(group_window) == col("previous_load")
    previous_count = when(was_present, lag(COUNT_COL).over(group_window)).when(
        col("previous_load").isNotNull(), 0
    )
    return with_calendar(kpi, loads).select(
        *kpi.columns, (col(COUNT_COL) - previous_count).alias("change")
    )


def look_up_kpi(requests: DataFrame, kpi: DataFrame) -> DataFrame:
    """Look up each request in the KPI table. A filter that skips a hierarchy level is unsupported."""
    joined = join_null_safe(
        requests.withColumn(LEVEL_COLUMN, infer_filter_level()),
        kpi,
        [*DIMENSIONS, LEVEL_COLUMN],
        "left",
    )
    is_supported = col(LEVEL_COLUMN).isin(*LEVELS)
    outcome = (
        when(~is_supported, "unsupported")
        .when(col(COUNT_COL).isNull(), "miss")
        .otherwise("hit")
    )
    return joined.select(
        "request_id", outcome.alias("outcome"), _count_or_null(is_supported)
    )


def look_up_kpi_as_of(requests: DataFrame, loads: DataFrame) -> DataFrame:
    """Look up each request's count in the snapshot that was current on its ``as_of`` date."""
    dated_requests = with_snapshot_date(requests, loads).withColumn(
        LEVEL_COLUMN, infer_filter_level()
    )
    kpi = compute_daily_kpi(loads).withColumnRenamed("load_date", "snapshot_date")
    joined = join_null_safe(
        dated_requests, kpi, ["snapshot_date", *DIMENSIONS, LEVEL_COLUMN], "left"
    )
    is_supported = col(LEVEL_COLUMN).isin(*LEVELS) & col("snapshot_date").isNotNull()
    return joined.select("request_id", "snapshot_date", _count_or_null(is_supported))


def _count_or_null(is_supported: Column) -> Column:
    return when(is_supported, coalesce(COUNT_COL, lit(0))).alias(COUNT_COL)


def compute_drilldown_shares(detail: DataFrame) -> DataFrame:
    """Compute the share of the parent total and the sibling rank for each country, state and city."""
    level = (
        when(grouping("state") == 1, "country")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    grouping_sets = [
        PLACE_FIELDS[:length] for length in range(1, len(PLACE_FIELDS) + 1)
    ]
    nonzero = detail.where(col(COUNT_COL) > 0)
    places = nonzero.groupingSets(grouping_sets, *PLACE_FIELDS).agg(
        level.alias("level"), F.sum(COUNT_COL).alias(COUNT_COL)
    )
    parent_keys = {
        "parent_country": when(col("level") != "country", col("country")),
        "parent_state": when(col("level") == "city", col("state")),
    }
    ranked = rank_by_count(
        places.withColumns(parent_keys),
        ["level", *parent_keys],
        COUNT_COL,
        "sibling_rank",
        "parent_count",
    )
    share = col(COUNT_COL) / col("parent_count")
    return ranked.select(
        "level",
        *PLACE_FIELDS,
        COUNT_COL,
        "parent_count",
        share.alias("share"),
        "sibling_rank"
    )


def get_top_cities(detail: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` cities by brewery count for each non-null country and type."""
    candidates = detail.dropna(subset=["country", "city", "brewery_type"]).where(
        col(COUNT_COL) > 0
    )
    top_cities = top_per_group(
        candidates,
        ["country", "brewery_type"],
        [desc(COUNT_COL), "city", "state"],
        k,
        "position",
    )
    return top_cities.select(
        "country", "brewery_type", "position", "state", "city", COUNT_COL
    )


def pivot_type_counts(silver: DataFrame) -> DataFrame:
    """Pivot to one row per state with a count per brewery type, a count of all other values, and the total."""
    type_counts = {
        name: F.count(when(col("brewery_type") == name, col("id")))
        for name in BREWERY_TYPES
    }
    columns = type_counts | {
        "other_types": F.count("id") - sum(type_counts.values()),
        COUNT_COL: F.count("id"),
    }
    return silver.groupBy("country", "state").agg(
        *[count.alias(name) for name, count in columns.items()]
    )
