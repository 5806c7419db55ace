"""Test spatial joins against brute-force results on dense, polar and antimeridian points."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, rand, spark_partition_id, when

from lauter.functions.geo import position
from lauter.operators.nearest import build_candidate_pairs, nearest_neighbours
from lauter.operators.similar import (
    SIGNATURE_CLASSES_BY_DENSITY,
    find_similar_neighbours,
)
from tests.helpers import assert_same_rows, make_df, haversine_m


def generate_clustered_points(rng, count, spreads):
    """Generate clusters of varying density, with about a third of the points at identical coordinates."""
    points = []
    for _ in range(count):
        latitude, longitude = rng.choice(
            [(48.1, 11.5), (0.0, 180.0), (89.999, 0.0), (0.0, 0.0)]
        )
        spread = rng.choice(spreads)
        latitude = min(90.0, latitude + rng.uniform(-spread, spread))
        longitude = (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180
        points.append((48.1, 11.5) if rng.random() < 1 / 3 else (latitude, longitude))
    return points


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(b, start=1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (left != right),
                )
            )
    return costs[-1]


def test_nearest_neighbours_match_brute_force(spark):
    points = {
        f"p{n}": point
        for n, point in enumerate(
            generate_clustered_points(random.Random(5), 500, [1e-8, 1e-4, 0.02, 1])
        )
    }
    expected = []
    for point_id, point in points.items():
        distances = {
            other_id: haversine_m(*point, *coords)
            for other_id, coords in points.items()
            if other_id != point_id
        }
        radius_m = min(min(distances.values()) + 0.001, 10_000)
        nearest_id = min(
            (
                other_id
                for other_id, distance in distances.items()
                if distance <= radius_m
            ),
            default=None,
        )
        expected.append((point_id, nearest_id, distances.get(nearest_id)))

    points_df = make_df(
        spark,
        "id string, latitude double, longitude double",
        [(point_id, *coords) for point_id, coords in points.items()],
    )
    assert_same_rows(
        map(tuple, nearest_neighbours(points_df, 10_000).collect()), expected
    )


@pytest.mark.parametrize(
    "classes_kept",
    [SIGNATURE_CLASSES_BY_DENSITY, {0: 2}, {5: 2, 20: 3, 60: 5}],
    ids=str,
)
def test_name_blocking_in_dense_areas_preserves_all_matches(spark, classes_kept):
    rng = random.Random(6)

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", *"abcdefg é😀"])
                + name[index + rng.randrange(2) :]
            )
        return name or "x"

    names = ["hop inn", "hop inn brewing", "ab", "tap room"]
    points = generate_clustered_points(rng, 300, [1e-4, 2e-3])
    listings = sorted(
        (f"p{n}", add_typos(rng.choice(names)), *point)
        for n, point in enumerate(points)
    )
    all_pairs = (
        (a, b, haversine_m(*a[2:], *b[2:])) for a, b in combinations(listings, 2)
    )
    nearby_pairs = [
        (a[0], b[0], edit_distance(a[1], b[1]), distance)
        for a, b, distance in all_pairs
        if distance <= 150
    ]

    listings_df = make_df(
        spark, "id string, name string, latitude double, longitude double", listings
    )
    matches_df = find_similar_neighbours(listings_df, 150.0, 2, classes_kept)
    assert_same_rows(
        map(tuple, matches_df.collect()),
        [pair for pair in nearby_pairs if pair[2] <= 2],
    )


def test_sparse_to_dense_candidate_pairs_are_distributed_across_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    spread = when(col("id") < 100, 0.4).otherwise(0.02)
    coords = {
        "latitude": 48 + (rand(1) - 0.5) * spread,
        "longitude": 11 + (rand(2) - 0.5) * spread,
    }
    pairs_df = build_candidate_pairs(
        spark.range(0, 60_000, 1, 4)
        .withColumns(coords)
        .withColumn("position", position()),
        10_000,
        0.001,
    )
    partition_counts = [
        count
        for _, count in pairs_df.where("id < 100")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_counts) > 500_000
    assert max(partition_counts) < sum(partition_counts) / 5
