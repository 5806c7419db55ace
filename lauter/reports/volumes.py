"""Daily record counts per country, used to check load completeness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    percentile,
    struct,
    try_divide,
    try_element_at,
)

from lauter.operators.rollup import count_by
from lauter.operators.snapshots import aggregate_load_dates, build_daily_snapshots


def build_country_time_series(loads: DataFrame) -> DataFrame:
    """Return one row per country and load date with its ``breweries`` count, filling gaps with 0."""
    counts = count_by(
        build_daily_snapshots(loads, ["country"]),
        ["load_date", "country"],
        name="breweries",
    )
    counts_by_date = map_from_entries(collect_list(struct("load_date", "breweries")))
    series = counts.groupBy("country").agg(counts_by_date.alias("by_date"))
    date_spine = series.withColumn(
        "dates", aggregate_load_dates(loads).scalar()
    ).withColumn("load_date", explode("dates"))
    brewery_count = coalesce(try_element_at("by_date", "load_date"), lit(0))
    return date_spine.select("load_date", "country", brewery_count.alias("breweries"))


def detect_volume_drops(
    loads: DataFrame, lookback: int = 7, min_ratio: float = 0.75
) -> DataFrame:
    """Flag counts below ``min_ratio`` times the ``baseline``, the median over the preceding ``lookback`` loads."""
    window = (
        Window.partitionBy("country").orderBy("load_date").rowsBetween(-lookback, -1)
    )
    with_baseline = build_country_time_series(loads).withColumn(
        "baseline", percentile("breweries", 0.5).over(window)
    )
    return with_baseline.withColumn(
        "alert", coalesce(col("breweries") < min_ratio * col("baseline"), lit(False))
    )


def forecast_counts(loads: DataFrame) -> DataFrame:
    """Fit a least-squares daily trend per country and forecast the count for the day after the latest load.

    The sums are exact, so a series without a trend has a slope of exactly 0.
    """

    def sum_as_decimal(value: Column) -> Column:
        return F.sum(value.cast("decimal(28, 0)"))

    latest_load_date = F.max("load_date").over(Window.partitionBy("country"))
    series = build_country_time_series(loads).withColumn(
        "forecast_date", date_add(latest_load_date, 1)
    )
    # Measure days relative to the forecast date, so that the intercept is the forecast.
    x = datediff("load_date", "forecast_date").cast("bigint")
    y = col("breweries")
    n = count("*")
    denominator = (
        n * sum_as_decimal(x * x) - sum_as_decimal(x) * sum_as_decimal(x)
    ).cast("double")
    slope = try_divide(
        (n * sum_as_decimal(x * y) - sum_as_decimal(x) * sum_as_decimal(y)).cast(
            "double"
        ),
        denominator,
    )
    intercept = try_divide(
        (
            sum_as_decimal(y) * sum_as_decimal(x * x)
            - sum_as_decimal(x) * sum_as_decimal(x * y)
        ).cast("double"),
        denominator,
    )
    return series.groupBy("country").agg(
        coalesce(slope, lit(0.0)).alias("slope"),
        F.max("forecast_date").alias("forecast_date"),
        coalesce(intercept, avg(y)).alias("forecast"),
    )
