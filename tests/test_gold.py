"""Tests for the gold tables: overwrites, consistency across rollup levels, and incremental updates."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from lauter.model import COUNT_COL, DIMENSIONS
from lauter.operators.rollup import LEVEL_COLUMN, LEVELS, count_by, roll_up_counts
from lauter.plans.gold import Gold, IncrementalKpi
from tests.helpers import day, with_task_failure, make_df, rows

SILVER_SCHEMA = (
    "id string, country string, state string, city string, brewery_type string"
)
MONDAY_ROWS = [
    ("a", "A", "N", "X", "micro"),
    ("b", "A", None, "X", None),
    ("c", "B", "N", "X", "nano"),
]
TUESDAY_ROWS = [
    ("a", "A", "N", "X", "micro"),
    ("b", "A", "N", "X", "micro"),
    ("d", None, None, None, None),
]
WEDNESDAY_ROWS = [("b", "A", "N", "Y", "micro"), ("c", "B", "N", "X", "nano")]


def test_publish_overwrites_both_tables_with_consistent_rollups(spark, tmp_path):
    gold = Gold(spark, str(tmp_path))
    for table in (gold.city_type, gold.kpi):
        table.replace(make_df(spark, "stale int", [(1,)]))
    gold.publish(
        make_df(
            spark,
            SILVER_SCHEMA,
            [*MONDAY_ROWS, MONDAY_ROWS[0], (None, "C", "N", "X", "micro")],
        )
    )

    kpi_df = gold.kpi.read()
    detail_df = gold.city_type.read()
    assert detail_df.columns == [*DIMENSIONS, COUNT_COL]
    assert rows(kpi_df.where(col(LEVEL_COLUMN) == 0).drop(LEVEL_COLUMN)) == rows(
        detail_df
    )
    assert rows(kpi_df.groupBy(LEVEL_COLUMN).sum(COUNT_COL)) == [
        (level, 4) for level in LEVELS
    ]
    assert rows(detail_df.where("country = 'C'"), COUNT_COL) == [(0,)]


def test_aggregation_failure_leaves_published_tables_unchanged(spark, tmp_path):
    gold = Gold(spark, str(tmp_path))
    gold.publish(make_df(spark, SILVER_SCHEMA, MONDAY_ROWS))
    published_rows = rows(gold.city_type.read()), rows(gold.kpi.read())
    with pytest.raises(SparkRuntimeException, match="stopped partway"):
        gold.publish(with_task_failure(make_df(spark, SILVER_SCHEMA, TUESDAY_ROWS)))
    assert (rows(gold.city_type.read()), rows(gold.kpi.read())) == published_rows


def test_incremental_updates_match_full_recompute_and_are_idempotent(spark, tmp_path):
    monday_df, tuesday_df, wednesday_df = (
        make_df(spark, SILVER_SCHEMA, records)
        for records in (MONDAY_ROWS, TUESDAY_ROWS, WEDNESDAY_ROWS)
    )
    IncrementalKpi(spark, str(tmp_path)).recount(monday_df, day(3))
    for previous_df, current_df, date in [
        (monday_df, tuesday_df, 4),
        (monday_df, tuesday_df, 4),
        (tuesday_df, wednesday_df, 5),
    ]:
        kpi = IncrementalKpi(spark, str(tmp_path))
        kpi.advance(previous_df, current_df, day(date))
        assert kpi.applied_date() == day(date)
        assert rows(kpi.read().drop("previous")) == rows(
            roll_up_counts(count_by(current_df, DIMENSIONS))
        )
