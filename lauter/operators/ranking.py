"""Exact quantiles and ranks within groups of any size, without sorting a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, floor, lit, when

from lauter.functions.columns import any_of
from lauter.operators.joins import join_null_safe
from lauter.sources.files import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band_widths: Sequence[float],
) -> DataFrame:
    """Return each group's non-null count ``n`` and, for each named percentile p, the value at rank ceil(np/100).

    Values are counted in histogram bands, and cumulative counts identify the band containing each target
    rank. Only that band is subdivided, by the next of ``band_widths`` and finally into its distinct values,
    so no window spans more than one band's subdivisions. Each width must evenly divide the previous one.
    """
    row_count = col("_rows")
    rows_below = col("_below")

    def contains_percentile(percentile: int) -> Column:
        rank = expr(f"(n * {percentile:d} + 99) div 100")
        return (rows_below < rank) & (rank <= rows_below + row_count)

    def filter_target_bands(sub_bands: DataFrame, order_by: str) -> DataFrame:
        """Keep sub-bands containing a target rank, updating ``_below`` from the parent band's offset to their own."""
        band_window = Window.partitionBy(*keys, rows_below)
        n = coalesce("n", F.sum(row_count).over(band_window))
        cumulative = sub_bands.withColumns(
            {
                "n": n,
                "_below": rows_below
                + F.sum(row_count).over(band_window.orderBy(order_by))
                - row_count,
            }
        )
        return cumulative.where(
            any_of(contains_percentile(p) for p in percentiles.values())
        )

    value_counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    value_counts = value_counts.withColumns(
        {"n": lit(None).cast("bigint"), "_below": lit(0).cast("bigint")}
    )
    for width in band_widths:
        banded = materialize(value_counts).withColumn(
            "_band", floor(col(value_col) / width)
        )
        band_counts = banded.groupBy(*keys, "n", "_below", "_band").agg(
            F.sum(row_count).alias("_rows")
        )
        target_bands = filter_target_bands(band_counts, "_band").drop("_rows")
        value_counts = join_null_safe(
            banded.drop("n", "_below"), target_bands, [*keys, "_band"]
        )
    percentile_aggs = [
        F.max(when(contains_percentile(p), col(value_col))).alias(name)
        for name, p in percentiles.items()
    ]
    return (
        filter_target_bands(value_counts, value_col)
        .groupBy(*keys)
        .agg(F.max("n").alias("n"), *percentile_aggs)
    )


def rank_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, rank_col: str, total_col: str
) -> DataFrame:
    """Add each row's rank within its group by descending ``count_col``, and the group total. Ties share a rank.

    Only a group's distinct counts are sorted, and counts that sum to N have fewer than sqrt(2N) + 1 distinct values.
    """
    tie_counts = df.groupBy(*keys, count_col).agg(count("*").alias("_ties"))
    group_window = Window.partitionBy(*keys)
    preceding_rows = F.sum("_ties").over(group_window.orderBy(desc(count_col))) - col(
        "_ties"
    )
    ranks = tie_counts.withColumns(
        {
            total_col: F.sum(col("_ties") * col(count_col)).over(group_window),
            rank_col: preceding_rows + 1,
        }
    )
    return join_null_safe(df, ranks.drop("_ties"), [*keys, count_col])
