"""Test physical plan properties that matter at scale but are not visible in results on small datasets."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from lauter.model import RESPONSE_KEYS
from lauter.operators.joins import broadcast_if_small, join_null_safe
from lauter.operators.keyed import delete_keys, latest_by_key, top_per_group
from lauter.queries.catalog import discover_queries
from lauter.sources.live import DryRunSource
from tests.helpers import get_executed_plan

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_executed_plan(discover_queries()[name](spark, awkward_dir))


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which every third row has the same key."""
    return spark.range(0, 120_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "id", "uuid() AS v"
    )


def test_rollup_uses_single_column_pruned_scan(plan_of):
    plan = plan_of("kpi_rollup")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "id",
        "brewery_type",
        "city",
        "state",
        "country",
    ]
    assert plan.count("Expand") == 1


def test_country_scan_uses_partition_pruning(plan_of):
    assert re.search(
        r"PartitionFilters: \[[^\]]*= Tirsk & Ombra", plan_of("silver_country_scan")
    )


def test_throttle_query_pushes_down_status_filter_and_prunes_body(plan_of):
    plan = plan_of("throttle_episodes")
    assert "In(status, [403,429])" in plan
    assert "body" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_as_of_lookup",
        "coordinate_country_check",
        "coordinate_state_check",
        "load_volume_alerts",
    ],
)
def test_range_conditions_use_equi_joins_without_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", plan_of(name))


def test_keyed_operators_reduce_rows_before_shuffle(skewed):
    def get_pre_shuffle_plan(df):
        return get_executed_plan(df.where("key = 'hot'")).split("Exchange")[1]

    assert "partial_max_by" in get_pre_shuffle_plan(
        latest_by_key(skewed, ["key"], ["id"])
    )
    assert "3, Partial" in get_pre_shuffle_plan(
        top_per_group(skewed, ["key"], ["v"], 3, "rank")
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda left, right: join_null_safe(left, right, ["key"]),
        lambda left, right: delete_keys(left, right, "key"),
    ],
    ids=["attach", "delete"],
)
def test_join_with_group_counts_uses_aqe_skew_join(configure, skewed, join):
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    configure(NO_AUTOMATIC_BROADCAST | skew_settings)
    assert "skew=true" in get_executed_plan(
        join(skewed, skewed.groupBy("key").count()).agg(F.max("v"))
    )


@pytest.mark.parametrize(
    "limit, strategy", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_limit(spark, limit, strategy):
    assert strategy in get_executed_plan(
        spark.range(100).join(broadcast_if_small(spark.range(10), limit=limit), "id")
    )


def test_page_scan_shuffles_bodies_once_and_pushes_down_attempt_filter(plan_of):
    lines = plan_of("rest_page_scan").splitlines()
    (scan_index,) = [index for index, line in enumerate(lines) if "api_pages" in line]
    ancestor_lines = list(
        takewhile(
            lambda line: not line.lstrip().startswith(":"), reversed(lines[:scan_index])
        )
    )
    assert sum("Exchange" in line for line in ancestor_lines) == 1
    assert "EqualTo(attempt,1)" in lines[scan_index]


def test_dry_run_does_not_pass_bodies_to_client(spark, awkward_dir):
    source = DryRunSource.at(spark, awkward_dir)
    plan = get_executed_plan(
        source.pages(source.recorded_pages.select(RESPONSE_KEYS).distinct())
    )
    (arguments,) = re.findall(r"MapInArrow send_all\((.*?)\)", plan)
    assert "status" in arguments and "body" not in arguments
