"""Reports on per-brewery changes between consecutive daily loads."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from lauter.functions.columns import concat_matching_names
from lauter.model import TRACKED_FIELDS
from lauter.operators.clean import drop_missing_ids
from lauter.operators.snapshots import (
    build_daily_snapshots,
    latest_date,
    build_timelines,
    with_calendar,
)


def _id_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("load_date")


def _get_distinct_id_dates(loads: DataFrame) -> DataFrame:
    return drop_missing_ids(loads).select("id", "load_date").distinct()


def compute_listing_spans(loads: DataFrame) -> DataFrame:
    """Return each id's first and last load dates, its load count, and whether it is in the latest load."""
    grouped = drop_missing_ids(loads).groupBy("id")
    spans = grouped.agg(
        F.min("load_date").alias("first_seen"),
        F.max("load_date").alias("last_seen"),
        count_distinct("load_date").alias("loads_seen"),
    )
    return spans.withColumn("still_listed", col("last_seen") == latest_date(loads))


def find_presence_gaps(loads: DataFrame) -> DataFrame:
    """Find each run of loads an id was missing from before it reappeared. Days without a load are ignored."""
    missed_loads = col("load_no") - lag("load_no").over(_id_window()) - 1
    intervals = with_calendar(_get_distinct_id_dates(loads), loads).select(
        "id",
        lag("load_date").over(_id_window()).alias("last_seen"),
        col("load_date").alias("seen_again"),
        missed_loads.cast("bigint").alias("missed_loads"),
    )
    return intervals.where(col("missed_loads") > 0)


def build_change_feed(loads: DataFrame) -> DataFrame:
    """Build a change data feed of the inserts, updates and deletes between consecutive snapshots."""

    def build_event(
        date_col: str, change_type: str, fields: Column | None = None
    ) -> Column:
        changed_fields = lit(fields).cast("string").alias("changed_fields")
        return struct(
            col(date_col).alias("load_date"),
            "id",
            lit(change_type).alias("change"),
            changed_fields,
        )

    before = col("before")
    after = col("after")
    changed = col("changed")
    events = array(
        when(
            col("previous_load").isNotNull() & before.isNull(),
            build_event("load_date", "insert"),
        ),
        when(
            before.isNotNull() & (changed != ""),
            build_event("load_date", "update", changed),
        ),
        when(
            col("next_load").isNotNull() & after.isNull(),
            build_event("next_load", "delete"),
        ),
    )
    changed_names = concat_matching_names(
        {name: ~before[name].eqNullSafe(col(name)) for name in TRACKED_FIELDS}
    )
    timelines = build_timelines(loads, TRACKED_FIELDS).withColumn(
        "changed", changed_names
    )
    return timelines.select(inline(events)).where(col("change").isNotNull())


def build_version_history(loads: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per id and run of loads with unchanged values; ``valid_to`` is exclusive."""
    values = struct(TRACKED_FIELDS)
    boundary_flags = {
        "opens": ~values.eqNullSafe(col("before")),
        "closes": ~values.eqNullSafe(col("after")),
    }
    boundary_rows = (
        build_timelines(loads, TRACKED_FIELDS)
        .withColumns(boundary_flags)
        .where("opens OR closes")
    )
    valid_to = when(col("closes"), col("next_load")).otherwise(
        lead("next_load").over(_id_window())
    )
    versions = boundary_rows.withColumn("valid_to", valid_to).where("opens")
    return versions.select(
        "id", col("load_date").alias("valid_from"), "valid_to", *TRACKED_FIELDS
    )


def compute_country_churn(loads: DataFrame) -> DataFrame:
    """Compute opening and closing counts and the five inflow and outflow counts per load and country."""
    country = col("country")
    before = col("before")
    after = col("after")
    inflow_type = (
        when(col("is_first"), "arrived")
        .when(before.isNull(), "returned")
        .when(~before["country"].eqNullSafe(country), "moved_in")
    )
    outflow_type = when(after.isNull(), "departed").when(
        ~after["country"].eqNullSafe(country), "moved_out"
    )

    def build_entry(date_col: str, balance: str, movement: Column) -> Column:
        return struct(
            col(date_col).alias("load_date"),
            lit(balance).alias("balance"),
            movement.alias("movement"),
        )

    # Each snapshot row contributes to its own load's closing count and the next load's opening count.
    timelines = build_timelines(loads, ["country"]).withColumn(
        "is_first", lag("load_date").over(_id_window()).isNull()
    )
    entry_pair = array(
        build_entry("load_date", "closing", inflow_type),
        build_entry("next_load", "opening", outflow_type),
    )
    entries = timelines.select(country, inline(entry_pair))
    columns = (
        "opening",
        "arrived",
        "returned",
        "moved_in",
        "departed",
        "moved_out",
        "closing",
    )
    counts = [
        count_if((col("balance") == name) | (col("movement") == name)).alias(name)
        for name in columns
    ]
    return (
        entries.where(col("load_date").isNotNull())
        .groupBy("load_date", "country")
        .agg(*counts)
    )


def count_type_transitions(loads: DataFrame) -> DataFrame:
    """Count transitions between brewery types, with their first and last dates. Presence gaps are ignored."""
    type_pairs = build_daily_snapshots(loads, ["brewery_type"]).select(
        "id",
        "load_date",
        lag("load_date").over(_id_window()).alias("listed_before"),
        lag("brewery_type").over(_id_window()).alias("from_type"),
        col("brewery_type").alias("to_type"),
    )
    changes = type_pairs.where(
        col("listed_before").isNotNull() & ~col("from_type").eqNullSafe(col("to_type"))
    )
    return changes.groupBy("from_type", "to_type").agg(
        count("*").alias("transitions"),
        count_distinct("id").alias("breweries"),
        F.min("load_date").alias("first_date"),
        F.max("load_date").alias("last_date"),
    )
