"""Tests that sketch estimates stay within their error bounds and that samples are unbiased and reproducible."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from lauter.queries import estimates
from lauter.queries.common_sql import SNAPSHOTS_CTES
from lauter.reports.quality import stratified_sample
from lauter.reports.sketches import estimate_distinct_kpi, find_frequent_filters
from tests.helpers import rows, query_rows


def index_by_key(records):
    return {tuple(row[:-1]): row[-1] for row in records}


def assert_close_counts(estimated, exact):
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_approx_distinct_counts_at_all_rollup_levels(spark, data_dir):
    exact_sql = f"""
    WITH {SNAPSHOTS_CTES}
    SELECT country, state, city, brewery_type, grouping(country, state, city, brewery_type), count(DISTINCT id)
    FROM deliveries GROUP BY ROLLUP (country, state, city), CUBE (brewery_type) HAVING count(*) > 0"""
    estimated = estimates.approx_distinct_kpi(spark, data_dir).collect()
    assert_close_counts(
        index_by_key(estimated), index_by_key(query_rows(data_dir, exact_sql))
    )


def test_approx_distinct_count_when_cardinality_exceeds_sketch_size(spark):
    dimension_exprs = [
        "'A' AS country",
        "'N' AS state",
        "string(id % 7) AS city",
        "'micro' AS brewery_type",
    ]
    loads_df = spark.range(400_000).selectExpr(
        "string(id % 150000) AS id", *dimension_exprs
    )
    assert estimate_distinct_kpi(loads_df).where("grouping_id = 15").first()[
        "breweries"
    ] == pytest.approx(150_000, rel=0.05)


def test_approx_distinct_counts_over_trailing_week(spark, data_dir):
    exact_sql = f"""
    WITH {SNAPSHOTS_CTES}
    SELECT c.load_date, country, count(DISTINCT id)
    FROM calendar c JOIN deliveries d ON d.load_date BETWEEN c.load_date - 6 AND c.load_date GROUP BY ALL"""
    estimated = estimates.approx_weekly_distinct(spark, data_dir).collect()
    assert_close_counts(
        index_by_key(estimated), index_by_key(query_rows(data_dir, exact_sql))
    )


def test_country_extent_quantiles_are_within_rank_error(spark, data_dir):
    sorted_coords_sql = (
        "list(latitude ORDER BY latitude), list(longitude ORDER BY longitude)"
    )
    exact = query_rows(
        data_dir,
        f"SELECT country, {sorted_coords_sql} FROM points WHERE country IS NOT NULL GROUP BY country",
    )
    extents = {
        row["country"]: row
        for row in estimates.approx_country_extents(spark, data_dir).collect()
    }
    assert len(extents) == len(exact)
    for country, *axes in exact:
        n = extents[country]["points"]
        for axis, values in zip(("lat", "lon"), axes):
            assert len(values) == n
            for suffix, quantile in (("low", 0.05), ("mid", 0.5), ("high", 0.95)):
                value = extents[country][f"{axis}_{suffix}"]
                ranks = range(
                    bisect_left(values, value) + 1, bisect_right(values, value) + 1
                )
                assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_frequent_filters_are_included_and_rare_filters_excluded(spark, data_dir):
    exact_sql = "SELECT country, state, city, brewery_type, count(*) FROM dashboard_requests GROUP BY ALL"
    exact = index_by_key(query_rows(data_dir, exact_sql))
    estimated = index_by_key(
        estimates.approx_popular_filters(spark, data_dir).collect()
    )
    total = sum(exact.values())
    assert {
        key for key, count in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    assert all(
        exact[key] >= 0.004 * total and abs(exact[key] - count) <= 0.001 * total
        for key, count in estimated.items()
    )


def test_frequent_filters_are_found_when_long_tail_exceeds_sketch_size(spark):
    city_expr = "CASE WHEN id % 200 = 0 THEN 'popular' WHEN id % 300 = 1 THEN 'rare' ELSE string(id) END AS city"
    null_exprs = [
        f"string(NULL) AS {name}" for name in ("country", "state", "brewery_type")
    ]
    result_df = find_frequent_filters(
        spark.range(300_000).selectExpr(city_expr, *null_exprs)
    )
    assert rows(result_df, "city", "requests") == [
        ("popular", pytest.approx(1500, abs=300))
    ]


def test_audit_sample_covers_every_stratum(spark, data_dir):
    stratum_sizes = index_by_key(
        query_rows(
            data_dir, "SELECT country, brewery_type, count(*) FROM records GROUP BY ALL"
        )
    )
    records = set(
        query_rows(
            data_dir, "SELECT record_no, id, name, country, brewery_type FROM records"
        )
    )
    sample = estimates.audit_sample(spark, data_dir).collect()
    assert len({row[:5] for row in sample} & records) == len(sample)
    assert Counter(row[3:5] for row in sample) == {
        stratum: min(size, 10) for stratum, size in stratum_sizes.items()
    }
    assert all(row["stratum_rows"] == stratum_sizes[row[3:5]] for row in sample)
    assert sum(row["weight"] for row in sample) == pytest.approx(len(records))


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    population_df = spark.range(10_000).selectExpr("id", "id div 10 AS stratum")

    def sample_ids(df, seed):
        return [
            key
            for (key,) in rows(stratified_sample(df, ["stratum"], "id", 3, seed), "id")
        ]

    sample = sample_ids(population_df, 1)
    assert (
        sample
        == sample_ids(population_df.repartition(5), 1)
        != sample_ids(population_df, 2)
    )
    assert all(
        240 <= count <= 360 for count in Counter(key % 10 for key in sample).values()
    )
