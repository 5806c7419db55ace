"""Test the generic operators against expected results computed in plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauter.model import COUNT_COL
from lauter.operators.clean import conform_to_schema
from lauter.operators.gates import (
    MAX_REPORTED_MESSAGES,
    QualityGateError,
    validate_counts,
    validate_pages,
    reconcile_counts,
)
from lauter.operators.joins import join_null_safe, join_salted
from lauter.operators.keyed import delete_keys, earliest_by_key, latest_by_key, upsert
from lauter.operators.pages import plan_pages
from lauter.operators.ranking import exact_percentiles, rank_by_count
from lauter.operators.rollup import apply_count_deltas, compute_count_deltas, roll_up
from tests.helpers import day, make_df, sort_rows, rows

VERSIONED_SCHEMA = "key string, version int, value string"


def test_deduplication_selects_one_whole_row_per_key(spark):
    versions_df = make_df(
        spark,
        VERSIONED_SCHEMA,
        [("a", 1, "old"), ("a", 2, None), ("a", None, "none"), (None, 1, "x")],
    )
    assert rows(latest_by_key(versions_df, ["key"], ["version"])) == [
        (None, 1, "x"),
        ("a", 2, None),
    ]
    assert rows(earliest_by_key(versions_df, ["key"], ["version"])) == [
        (None, 1, "x"),
        ("a", None, "none"),
    ]


def test_upsert_preserves_other_keys_and_is_idempotent(spark):
    existing_df = make_df(
        spark,
        VERSIONED_SCHEMA,
        [("kept", 1, "a"), ("changed", 1, "b"), ("newer", 5, "c")],
    )
    batch_df = make_df(
        spark,
        VERSIONED_SCHEMA,
        [("changed", 2, "B"), ("newer", 2, "late"), ("new", 2, "d")],
    )
    upserted_df = upsert(existing_df, batch_df, ["key"], ["version"])
    assert rows(upserted_df, "key", "value") == [
        ("changed", "B"),
        ("kept", "a"),
        ("new", "d"),
        ("newer", "c"),
    ]
    assert rows(upsert(upserted_df, batch_df, ["key"], ["version"])) == rows(
        upserted_df
    )


def test_delete_keys_ignores_null_keys(spark):
    existing_df = make_df(spark, "key string", [("a",), ("A",), (None,)])
    assert rows(
        delete_keys(
            existing_df, make_df(spark, "key string", [("a",), ("a",), (None,)]), "key"
        )
    ) == [(None,), ("A",)]


def test_null_safe_full_join_returns_each_key_once(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("left", 2)])
    right_df = make_df(spark, "key string, b int", [(None, 3), ("", 4)])
    assert rows(join_null_safe(left_df, right_df, ["key"], "full")) == [
        (None, 1, 3),
        ("", None, 4),
        ("left", 2, None),
    ]


def test_salted_join_returns_each_pair_once(spark):
    left_rows = [(0 if n % 3 == 0 else n, n) for n in range(90)]
    right_rows = [(key, n) for n, key in enumerate([0, 0, 0, 1, 2, 1000])]
    input_dfs = make_df(spark, "key int, a int", left_rows), make_df(
        spark, "key int, b int", right_rows
    )
    expected = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key == right_key
    ]
    assert rows(
        join_salted(*input_dfs, "key", spread_by="a", rows_per_salt=4)
    ) == sort_rows(expected)


def test_conform_to_schema_renames_reorders_and_adds_missing_columns(spark):
    schema = StructType.fromDDL("country string, state string, total bigint")
    conformed_df = conform_to_schema(
        make_df(spark, "n int, country string, extra int", [(2, "A", 0)]),
        schema,
        {"n": "total"},
    )
    assert conformed_df.schema == schema
    assert rows(conformed_df) == [("A", None, 2)]


def test_roll_up_supports_custom_dimensions(spark):
    sales_df = make_df(
        spark,
        "shop string, drink string, n bigint",
        [("a", "ale", 1), ("b", "ale", 2), (None, "mead", 4)],
    )
    rollup_df = roll_up(sales_df, F.sum("n").alias("n"), dimensions=["shop", "drink"])
    assert rows(rollup_df.where("drink IS NULL"), "grouping_id", "shop", "n") == [
        (1, None, 4),
        (1, "a", 1),
        (1, "b", 2),
        (3, None, 7),
    ]


def test_count_deltas_update_counts_and_drop_empty_groups(spark):
    counts_df = make_df(spark, f"city string, {COUNT_COL} bigint", [("A", 1), ("B", 2)])
    changes = [(("A",), ("B",)), (None, (None,)), (("B",), ("B",))]
    deltas_df = compute_count_deltas(
        make_df(
            spark, "before struct<city: string>, after struct<city: string>", changes
        )
    )
    assert rows(apply_count_deltas(counts_df, deltas_df, ["city"])) == [
        (None, 1, 0),
        ("B", 3, 2),
    ]


@pytest.mark.parametrize("widths", [[0.5], [7], [10_000], [32, 4]], ids=str)
def test_percentiles_are_exact_for_any_bucket_widths(spark, widths):
    rng = random.Random(1)
    groups = {
        key: [rng.randrange(-40, 40) for _ in range(size)]
        for key, size in [(None, 200), ("a", 21), ("b", 1)]
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    percentiles_df = exact_percentiles(
        make_df(spark, "key string, v int", records),
        ["key"],
        "v",
        {"m": 50, "h": 95},
        widths,
    )
    assert rows(percentiles_df) == sort_rows(
        (
            key,
            len(values),
            *[sorted(values)[math.ceil(len(values) * p / 100) - 1] for p in (50, 95)],
        )
        for key, values in groups.items()
    )


def test_equal_counts_share_a_rank(spark):
    counts_df = make_df(
        spark, "parent string, n bigint", [(None, 5), (None, 5), (None, 2), ("p", 1)]
    )
    ranked_df = rank_by_count(counts_df, ["parent"], "n", "rank", "total")
    assert rows(ranked_df, "n", "rank", "total") == [
        (1, 1, 1),
        (2, 3, 12),
        (5, 1, 12),
        (5, 1, 12),
    ]


def test_plan_pages_emits_each_page_once_for_large_load(spark):
    page_counts_df = make_df(
        spark,
        "feed_id bigint, load_date date, pages_planned bigint",
        [(1, day(1), 2001)],
    )
    assert rows(plan_pages(page_counts_df), "page") == [
        (page,) for page in range(1, 2002)
    ]


def test_count_validation_reports_every_mismatch_type(spark):
    counts_df = make_df(
        spark,
        "country string, actual bigint",
        [("Fine", 1), ("Low", 1), ("High", 3), (None, 1)],
    )
    totals_df = make_df(
        spark,
        "country string, expected bigint",
        [("Fine", 1), ("Low", 2), ("High", 2), ("Gone", 1)],
    )
    report_df = reconcile_counts(counts_df, totals_df, ["country"])
    expected_statuses = {
        None: "unexpected",
        "Fine": "ok",
        "Gone": "missing",
        "High": "excess",
        "Low": "short",
    }
    assert dict(rows(report_df, "country", "status")) == expected_statuses
    with pytest.raises(
        QualityGateError, match="4 faults.*Gone.*missing.*High.*excess.*Low.*short"
    ):
        validate_counts(report_df)
    validate_counts(report_df.where("country = 'Fine'"))


def test_page_validation_records_all_failures_beyond_message_limit(spark):
    page_numbers = range(1, 7 * MAX_REPORTED_MESSAGES)
    pages_df = make_df(
        spark,
        "feed_id bigint, load_date date, page int",
        [(7, day(1), page) for page in page_numbers],
    )
    with pytest.raises(
        QualityGateError,
        match=f"{len(page_numbers)} faults.*feed 7 on 2025-03-01: page 1 still fails;",
    ) as exc_info:
        validate_pages(pages_df)
    error = exc_info.value
    expected = sorted(
        f"feed 7 on 2025-03-01: page {page} still fails" for page in page_numbers
    )
    assert list(error.messages()) == expected
    assert error.path in str(error)
    assert (
        rows(spark.read.parquet(error.path), "message")
        == rows(error.offenders, "message")
        == list(zip(expected))
    )
    validate_pages(pages_df.limit(0))
