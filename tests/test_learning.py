"""Tests for the ML models: accuracy on held-out rows and invariants that hold for any input."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lauter.learning.matcher import (
    MATCH_FIELDS,
    count_agreement_patterns,
    match_listings,
)
from lauter.learning.states import suggest_states
from lauter.learning.types import suggest_types
from lauter.queries import estimates
from tests.helpers import (
    make_df,
    haversine_m,
    make_input_df,
    measure_max_join_rows,
    rows,
    query_rows,
)

MIN_EXAMPLES = 1_000


def filter_by_role(predictions, role):
    return [row for row in predictions if row["role"] == role]


def share(conditions):
    conditions = list(conditions)
    return sum(conditions) / len(conditions)


def test_type_classifier_predicts_known_labels_and_beats_majority_baseline(
    spark, data_dir
):
    predictions = estimates.brewery_type_classifier(spark, data_dir).collect()
    assert sorted(row[:1] for row in predictions) == query_rows(
        data_dir, "SELECT record_no FROM records ORDER BY ALL"
    )
    label_counts = Counter(row["label"] for row in filter_by_role(predictions, "train"))
    assert all(row["predicted_type"] in label_counts for row in predictions)
    if label_counts.total() >= MIN_EXAMPLES:
        test_rows = filter_by_role(predictions, "test")
        majority_label = max(label_counts, key=label_counts.get)
        baseline_accuracy = share(row["label"] == majority_label for row in test_rows)
        assert (
            share(row["label"] == row["predicted_type"] for row in test_rows)
            >= baseline_accuracy + 0.15
        )


def test_predicted_states_belong_to_country_and_meet_accuracy_threshold(
    spark, data_dir
):
    predictions = estimates.state_from_coordinates(spark, data_dir).collect()
    expected_keys = query_rows(
        data_dir, "SELECT record_no FROM points WHERE country IS NOT NULL ORDER BY ALL"
    )
    assert sorted(row[:1] for row in predictions) == expected_keys
    states_by_country = defaultdict(set)
    for row in filter_by_role(predictions, "train"):
        states_by_country[row["country"]].add(row["state"])
    assert all(
        row["predicted_state"] in (states_by_country[row["country"]] or {None})
        for row in predictions
    )
    if len(filter_by_role(predictions, "train")) >= MIN_EXAMPLES:
        assert (
            share(
                row["state"] == row["predicted_state"]
                for row in filter_by_role(predictions, "test")
            )
            >= 0.85
        )


def test_discriminative_token_predicts_type_case_insensitively(spark):
    suffixes = {"brewpub": "Inn", "micro": "Bräu", "nano": "Small Batch"}
    labels = [list(suffixes)[n % 3] for n in range(90)]
    examples = [
        {"name": f"Brand{n} {suffixes[label]}", "brewery_type": f" {label.title()}"}
        for n, label in enumerate(labels)
    ]
    edge_cases = [
        {"name": "NEW 😀 BRÄU", "brewery_type": ""},
        {"name": None},
        {"name": ""},
    ]
    records_df = make_input_df(
        spark,
        "brewery_records",
        [row | {"record_no": n} for n, row in enumerate(examples + edge_cases)],
    )
    *labelled, unlabelled, unnamed, blank = (
        suggest_types(records_df).orderBy("record_no").collect()
    )
    assert (
        share(
            row["label"] == row["predicted_type"]
            for row in filter_by_role(labelled, "test")
        )
        == 1
    )
    assert (unlabelled["role"], unlabelled["predicted_type"]) == ("predict", "micro")
    assert unnamed["predicted_type"] == blank["predicted_type"]


def test_diagonal_state_boundary_is_learned_despite_label_noise(spark):
    rng, records = random.Random(4), []
    for n in range(1500):
        lat = rng.uniform(-3, 3)
        lon = rng.uniform(174, 180)
        is_mislabelled = n % 20 == 1
        state = "Upper" if (lat > lon - 177) != is_mislabelled else "007"
        records.append(
            {
                "record_no": n,
                "country": "A",
                "state": state,
                "latitude": str(lat),
                "longitude": str(lon),
            }
        )
    records.append(
        {"record_no": -1, "country": "Unlabelled", "latitude": "0", "longitude": "177"}
    )
    predictions = suggest_states(
        make_input_df(spark, "brewery_records", records)
    ).collect()
    assert (
        share(
            row["state"] == row["predicted_state"]
            for row in filter_by_role(predictions, "test")
        )
        >= 0.9
    )
    assert [
        row["predicted_state"] for row in filter_by_role(predictions, "predict")
    ] == [None]


def test_held_out_rows_do_not_leak_into_training(spark):
    record = {"name": "Hop Inn", "country": "A", "latitude": "1", "longitude": "1"}
    examples = [
        record | {"record_no": n, "state": "held", "brewery_type": "held"}
        for n in (5, 10, 15)
    ]
    examples.append(
        record
        | {"record_no": 1, "state": "seen", "brewery_type": "seen", "longitude": "-170"}
    )
    records_df = make_input_df(spark, "brewery_records", examples)
    assert rows(suggest_types(records_df), "predicted_type") == [("seen",)] * 4
    assert rows(suggest_states(records_df), "predicted_state") == [("seen",)] * 4


def compute_spherical_centroid(points):
    points_rad = [
        (math.radians(latitude), math.radians(longitude))
        for latitude, longitude in points
    ]
    x, y = (
        sum(math.cos(lat) * trig_fn(lon) for lat, lon in points_rad)
        for trig_fn in (math.cos, math.sin)
    )
    z = sum(math.sin(lat) for lat, _ in points_rad)
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def test_points_are_assigned_to_nearest_hub_and_clusters_are_compact(spark, data_dir):
    points = {
        row[0]: row[1:]
        for row in query_rows(
            data_dir, "SELECT record_no, latitude, longitude FROM points"
        )
    }
    assignments = estimates.brewery_hubs(spark, data_dir).collect()
    assert sorted(row["record_no"] for row in assignments) == sorted(points)
    hubs = {row[1:4] for row in assignments}
    assert len(hubs) == len({hub_id for hub_id, *_ in hubs if hub_id in range(20)})
    for record_no, _, *centroid, distance_km in assignments:
        min_distance_m = min(haversine_m(*points[record_no], *hub[1:]) for hub in hubs)
        assert [
            haversine_m(*points[record_no], *centroid),
            distance_km * 1000,
        ] == pytest.approx([min_distance_m] * 2, abs=0.01)
    global_centroid = compute_spherical_centroid(points.values())
    total_sum_of_squares = sum(
        (haversine_m(*point, *global_centroid) / 1000) ** 2 for point in points.values()
    )
    assert (
        sum(row["distance_km"] ** 2 for row in assignments)
        <= 0.03 * total_sum_of_squares
    )


def test_agreement_pattern_counts_match_pairwise_comparison(spark):
    rng = random.Random(8)
    listings = [
        tuple(rng.choice(["x", "x", "y", None]) for _ in MATCH_FIELDS)
        for _ in range(60)
    ]
    expected_counts = Counter(
        sum(
            1 << bit
            for bit, (left, right) in enumerate(zip(a, b))
            if left is not None and left == right
        )
        for a, b in combinations(listings, 2)
    )
    actual_counts = count_agreement_patterns(
        make_df(spark, ", ".join(f"{field} string" for field in MATCH_FIELDS), listings)
    )
    assert actual_counts == [
        expected_counts[pattern] for pattern in range(2 ** len(MATCH_FIELDS))
    ]


def generate_listings_with_duplicates(rng):
    """Generate synthetic listings with ids of the form 'brewery/copy'. Chain locations share a name and website."""
    listings = []
    for brewery_no in range(1500):
        brand = (
            f"chain {brewery_no % 12}" if brewery_no < 120 else f"brand {brewery_no}"
        )
        town = rng.randrange(40)
        original = {
            "id": f"{brewery_no}/0",
            "name": f"{brand} Brewing",
            "website_url": f"https://www.{brand.replace(' ', '')}.example/",
            "phone": "000-000" if brewery_no % 9 == 0 else f"+999 ({brewery_no}) 55",
            "street": f"{rng.randrange(300)} Street {rng.randrange(30)}",
            "postal_code": f"{town:05}",
            "country": "Aland",
            "latitude": str(town + rng.random() / 5),
            "longitude": str(town + rng.random() / 5),
        }
        listings.append(original)
        if brewery_no % 15 == 0:
            duplicate = original | {
                "id": f"{brewery_no}/1",
                "name": original["name"].upper(),
            }
            duplicate["phone"] = original["phone"].replace(" ", "-")
            duplicate.update(
                rng.sample(
                    [
                        ("name", brand),
                        ("phone", None),
                        ("website_url", None),
                        ("latitude", None),
                    ],
                    2,
                )
            )
            listings.append(duplicate)
    return [listing | {"record_no": n} for n, listing in enumerate(listings)]


def test_matcher_finds_duplicates_without_merging_chain_locations(spark):
    listings = generate_listings_with_duplicates(random.Random(9))
    clusters = defaultdict(list)
    for row in match_listings(
        make_input_df(spark, "brewery_records", listings)
    ).collect():
        clusters[row["cluster_id"]].append(row["id"])
    predicted_pairs = {
        pair
        for members in clusters.values()
        for pair in combinations(sorted(members), 2)
    }
    true_pairs = {
        (row["id"][:-1] + "0", row["id"])
        for row in listings
        if row["id"].endswith("/1")
    }
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(true_pairs)


def test_matcher_assigns_each_id_to_one_consistent_cluster(spark, data_dir):
    assignments = estimates.learned_listing_matcher(spark, data_dir).collect()
    assert sorted(row[:1] for row in assignments) == query_rows(
        data_dir, "SELECT id FROM listings ORDER BY ALL"
    )
    cluster_sizes = Counter(row["cluster_id"] for row in assignments)
    assert all(
        row["cluster_size"] == cluster_sizes[row["cluster_id"]] for row in assignments
    )
    assert all(
        (row["evidence"] is None) == (row["cluster_size"] == 1) for row in assignments
    )


def test_rarest_of_many_labels_can_be_predicted(spark):
    examples = [
        {"name": f"Word{n % 150} Brewing", "brewery_type": f"type {n % 150}"}
        for n in range(1_199)
    ]
    records = [row | {"record_no": 5 * n + 1} for n, row in enumerate(examples)]
    predictions = suggest_types(
        make_input_df(spark, "brewery_records", records)
    ).collect()
    assert all(row["predicted_type"] == row["label"] for row in predictions)


def test_token_join_does_not_fan_out_per_type(spark):
    examples = [
        {"name": f"Brand{n} Old Brewing Co", "brewery_type": f"type {n % 10}"}
        for n in range(500)
    ]
    records_df = make_input_df(
        spark,
        "brewery_records",
        [row | {"record_no": 5 * n + 1} for n, row in enumerate(examples)],
    )
    predictions = []
    assert (
        0
        < measure_max_join_rows(
            spark, lambda: predictions.extend(suggest_types(records_df).collect())
        )
        <= 5 * len(examples)
    )
    assert sum(row["predicted_type"] == row["label"] for row in predictions) == len(
        examples
    )


def test_tie_break_selects_smallest_label_seen_with_token(spark):
    examples = [
        {"name": "Ales" if n < 20 else "Inn", "brewery_type": f"type {n:02}"}
        for n in range(60)
    ]
    records_df = make_input_df(
        spark,
        "brewery_records",
        [row | {"record_no": 5 * n + 1} for n, row in enumerate(examples)],
    )
    assert (
        rows(suggest_types(records_df), "predicted_type")
        == [("type 00",)] * 20 + [("type 20",)] * 40
    )
