"""Counts at every level of a hierarchy, with and without a category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, grouping_id, inline, lit, struct

from lauter.model import COUNT_COL, DIMENSIONS
from lauter.operators.joins import union_all

LEVEL_COLUMN = "grouping_id"

# Levels by their grouping_id, in which a set bit marks a rolled-up dimension.
LEVELS = (0, 1, 2, 3, 6, 7, 14, 15)
CITY_TYPE, CITY, STATE_TYPE, STATE, COUNTRY_TYPE, COUNTRY, TYPE, OVERALL = LEVELS


def count_by(
    df: DataFrame, keys: Sequence[str], counted: str = "id", name: str = COUNT_COL
) -> DataFrame:
    """Per group, the number of rows in which ``counted`` is not null. Without keys there is always one row."""
    return df.groupBy(*keys).agg(count(counted).alias(name))


def roll_up(
    detail: DataFrame,
    *aggregates: Column,
    dimensions: Sequence[str] = DIMENSIONS,
    within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``detail`` on every level, in one pass and one shuffle.

    ``dimensions`` is a hierarchy from coarse to fine, followed by a category. The levels are the
    hierarchy's prefixes with and without the category, each also split by ``within``. Pass rows that are
    already aggregated at the finest level, so that groups are multiplied and not records.
    """
    *hierarchy, category = dimensions
    prefixes = [[*within, *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)]
    levels = [*prefixes, *([*prefix, category] for prefix in prefixes)]
    return detail.groupingSets(levels, *within, *dimensions).agg(
        *aggregates, grouping_id().alias(LEVEL_COLUMN)
    )


def roll_up_counts(detail: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The counts of every group that occurs, on all levels, from the counts per city and type."""
    return roll_up(detail, F.sum(COUNT_COL).alias(COUNT_COL), within=within)


def build_kpi_table(detail: DataFrame) -> DataFrame:
    """``roll_up_counts`` with an overall row even if there is nothing to count."""
    zero = detail.sparkSession.range(1, numPartitions=1).select(lit(0).alias(COUNT_COL))
    padded = union_all(detail.withColumn("occurs", lit(True)), zero)
    levels = roll_up(
        padded, F.sum(COUNT_COL).alias(COUNT_COL), F.max("occurs").alias("occurs")
    )
    return levels.where(col("occurs") | (col(LEVEL_COLUMN) == OVERALL)).drop("occurs")


def apply_count_deltas(
    counts: DataFrame, changes: DataFrame, keys: Sequence[str], measure: str = COUNT_COL
) -> DataFrame:
    """Add signed ``changes`` to ``counts``. ``previous`` is a group's count before; emptied groups go."""
    before = counts.select(*keys, measure, col(measure).alias("previous"))
    added = changes.select(*keys, measure, lit(0).alias("previous"))
    totals = before.unionByName(added).groupBy(*keys)
    return totals.agg(
        F.sum(measure).alias(measure), F.sum("previous").alias("previous")
    ).where(col(measure) != 0)


def compute_count_deltas(moves: DataFrame, measure: str = COUNT_COL) -> DataFrame:
    """Net change per group, for rows that say in which group a thing was ``before`` and is ``after``.

    Both are structs of the group's columns, null if the thing did not or does not exist.
    """
    moved = moves.where(~col("before").eqNullSafe(col("after")))
    signs = {"before": -1, "after": 1}
    sides = [
        struct(col(side).alias("group"), lit(sign).alias("sign"))
        for side, sign in signs.items()
    ]
    signed = (
        moved.select(inline(array(*sides)))
        .where(col("group").isNotNull())
        .select("group.*", "sign")
    )
    return signed.groupBy(signed.columns[:-1]).agg(F.sum("sign").alias(measure))


def infer_filter_level() -> Column:
    """The level that a row's dimensions name when null is read as 'all'. It may be none of ``LEVELS``."""
    bits = [
        col(name).isNull().cast("bigint") * 2**bit
        for bit, name in enumerate(reversed(DIMENSIONS))
    ]
    return sum(bits[1:], bits[0])
