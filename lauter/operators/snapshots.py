"""Daily snapshots and the load calendar of a full-refresh table.

The calendar has at most one row per day, regardless of the record count. That makes it safe to
broadcast, and also bounds the size of every window over one id's snapshots.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    date_sub,
    desc,
    explode,
    get,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from lauter.operators.clean import clean_records, drop_missing_ids
from lauter.operators.keyed import latest_by_key


def build_daily_snapshots(loads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the cleaned ``fields`` of the latest delivery for each load date and id."""
    deliveries = drop_missing_ids(loads).select(
        "load_date", "id", "delivery_no", *fields
    )
    return clean_records(
        latest_by_key(deliveries, ["id", "load_date"], ["delivery_no"]).drop(
            "delivery_no"
        )
    )


def get_snapshot(
    loads: DataFrame, load_date: datetime.date | None, fields: Sequence[str]
) -> DataFrame:
    """Return the snapshot for ``load_date``, or an empty DataFrame if it is None."""
    return build_daily_snapshots(
        loads.where(col("load_date") == lit(load_date).cast("date")), fields
    ).drop("load_date")


def get_last_two_load_dates(
    loads: DataFrame,
) -> tuple[datetime.date | None, datetime.date | None]:
    """Return the previous and latest load dates, with None for any that does not exist."""
    dates = [
        row[0]
        for row in loads.select("load_date")
        .distinct()
        .orderBy(desc("load_date"))
        .take(2)
    ]
    latest, previous, *_ = [*dates, None, None]
    return previous, latest


def latest_date(loads: DataFrame) -> Column:
    """Return the latest load date as a scalar subquery."""
    return loads.agg(F.max("load_date")).scalar()


def aggregate_load_dates(loads: DataFrame) -> DataFrame:
    """Return a single row with the sorted, distinct load dates in ``dates``."""
    return (
        loads.select("load_date")
        .distinct()
        .agg(sort_array(collect_list("load_date")).alias("dates"))
    )


def build_load_calendar(loads: DataFrame) -> DataFrame:
    """Return each load date with its zero-based index and the previous and next load dates."""
    numbered = aggregate_load_dates(loads).select(
        "dates", posexplode("dates").alias("load_no", "load_date")
    )
    return numbered.select(
        "load_date",
        "load_no",
        get("dates", col("load_no") - 1).alias("previous_load"),
        get("dates", col("load_no") + 1).alias("next_load"),
    )


def with_calendar(df: DataFrame, loads: DataFrame) -> DataFrame:
    """Add the ``build_load_calendar`` columns by joining on ``load_date``."""
    return df.join(broadcast(build_load_calendar(loads)), "load_date")


def build_timelines(loads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return snapshot rows with the calendar columns and the same id's ``fields`` from the previous and next loads.

    The ``before`` and ``after`` structs are null if the id is missing from the adjacent load.
    """
    id_window = Window.partitionBy("id").orderBy("load_date")
    values = struct(*fields)

    def get_adjacent_values(offset: int, date_col: str) -> Column:
        return when(
            lag("load_date", offset).over(id_window) == col(date_col),
            lag(values, offset).over(id_window),
        )

    snapshots = with_calendar(build_daily_snapshots(loads, fields), loads)
    return snapshots.withColumns(
        {
            "before": get_adjacent_values(1, "previous_load"),
            "after": get_adjacent_values(-1, "next_load"),
        }
    )


def with_snapshot_date(requests: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``snapshot_date``: the latest load date on or before ``as_of``, or the latest overall if ``as_of`` is null.

    The as-of join runs as an equi-join with a broadcast table of calendar days, so the requests are not shuffled.
    """
    valid_to = coalesce(date_sub("next_load", 1), "load_date")
    date_lookup = build_load_calendar(loads).select(
        explode(sequence(unix_date("load_date"), unix_date(valid_to))).alias("_day"),
        col("load_date").alias("snapshot_date"),
    )
    keyed_requests = requests.withColumn(
        "_day", unix_date(least("as_of", latest_date(loads)))
    )
    return keyed_requests.join(broadcast(date_lookup), "_day", "left").drop("_day")
