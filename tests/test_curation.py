"""Tests for spelling variants and curated listings against a pure-Python reference implementation."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, product

from lauter.model import COORDINATES, DIMENSIONS, PLACE_FIELDS, RECORD_FIELDS
from lauter.operators.rollup import LEVELS
from lauter.queries import quality
from lauter.queries.geography_sql import COORDINATE_REPAIR
from tests.helpers import (
    folded,
    sort_rows,
    find_connected_components,
    rows,
    query_rows,
    write_tables,
)


def expected_variants(data_dir):
    count_query = "SELECT country, state, city, count(*) FROM records WHERE city IS NOT NULL GROUP BY ALL"
    variant_groups = defaultdict(dict)
    for country, state, city, record_count in query_rows(data_dir, count_query):
        variant_groups[country, state, folded(city)][city] = record_count
    return [
        (
            country,
            state,
            city,
            record_count,
            min(variant_counts, key=lambda name: (-variant_counts[name], name)),
        )
        for (country, state, normalized_city), variant_counts in variant_groups.items()
        for city, record_count in variant_counts.items()
        if normalized_city and len(variant_counts) > 1
    ]


def get_cleaned_rows(data_dir, relation):
    """Return the rows with a non-null ID as dicts, latest first."""
    columns = ["record_no", *RECORD_FIELDS]
    query = f"SELECT {', '.join(columns)} FROM {relation} WHERE id IS NOT NULL ORDER BY record_no DESC"
    return [dict(zip(columns, row)) for row in query_rows(data_dir, query)]


def expected_corrected_listings(data_dir):
    canonical_cities = {row[:3]: row[4] for row in expected_variants(data_dir)}
    points = {
        row[0]: row[1:]
        for row in query_rows(
            data_dir, "SELECT record_no, latitude, longitude FROM points"
        )
    }
    points |= {row[0]: row[2:] for row in query_rows(data_dir, COORDINATE_REPAIR)}
    listings = get_cleaned_rows(data_dir, "listings")
    for listing in listings:
        listing["city"] = canonical_cities.get(
            tuple(listing[field] for field in PLACE_FIELDS), listing["city"]
        )
        listing["brewery_type"] = (listing["brewery_type"] or "").strip(" ").lower()
        listing.update(zip(COORDINATES, points.get(listing["record_no"], (None, None))))
    return listings


def get_contact_keys(listing):
    place = tuple(listing[field] for field in PLACE_FIELDS)
    phone = re.sub("[^0-9]", "", listing["phone"] or "")
    website = (
        re.sub("^https?://", "", (listing["website_url"] or "").lower())
        .removeprefix("www.")
        .rstrip("/")
    )
    location_keys = {
        "street": "".join(filter(str.isalnum, (listing["street"] or "").lower()))
    }
    for grid_offsets in (
        product((0, 0.001), repeat=2) if listing["latitude"] is not None else ()
    ):
        location_keys[grid_offsets] = tuple(
            math.floor((listing[field] + offset) * 500)
            for field, offset in zip(COORDINATES, grid_offsets)
        )
    match_keys = {
        key_type: website and location and (website, location)
        for key_type, location in location_keys.items()
    }
    match_keys["phone"] = phone.strip("0") and phone
    return {
        (place, key_type, value)
        for key_type, value in match_keys.items()
        if value and all(place)
    }


def expected_breweries(data_dir):
    listings = expected_corrected_listings(data_dir)
    match_keys = [get_contact_keys(listing) for listing in listings]
    indices = range(len(listings))
    for cluster in find_connected_components(
        indices,
        [(a, b) for a, b in combinations(indices, 2) if match_keys[a] & match_keys[b]],
    ):
        values = {
            field: [listings[i][field] for i in sorted(cluster)]
            for field in RECORD_FIELDS
        }
        non_blank_values = {
            field: [v for v in values[field] if v is not None and str(v).strip(" ")]
            for field in RECORD_FIELDS
        }
        latest_values = {
            field: candidates[0] if candidates else None
            for field, candidates in non_blank_values.items()
        }
        yield latest_values | {"id": min(values["id"]), "listings": len(cluster)}


def count_by_grouping_sets(records):
    return Counter(
        (
            *[
                None if level >> (3 - bit) & 1 else record[dimension]
                for bit, dimension in enumerate(DIMENSIONS)
            ],
            level,
        )
        for record in records
        for level in LEVELS
    )


def test_spelling_variants_match_reference(spark, data_dir):
    assert rows(quality.place_spelling_variants(spark, data_dir)) == sort_rows(
        expected_variants(data_dir)
    )


def test_listings_are_corrected_before_merging(spark, tmp_path):
    # The listings and phone numbers are synthetic test data.
    fields = ["id", "name", "brewery_type", "city", "latitude", "longitude", "phone"]
    input_rows = [
        ("b", "Hop Inn", "micro", "Bree", "20.5", "10.5", "999 1"),
        ("a", " ", " Nano", "BRÉE", "80", "80", "999-1"),
        ("c", "Old name", None, "Bree", "11", "21", "999 1"),
        ("c", "Tap Room", None, "Bree", "11", None, "999 2"),
        (None, "No id", None, "Bree", "11", "21", "999 1"),
    ]
    place = {"country": "Aland ", "state": "North"}
    records = [
        dict(zip(fields, row), record_no=n, **place) for n, row in enumerate(input_rows)
    ]
    bounding_box = {
        "box_id": 1,
        "country": "Aland",
        "min_lat": 10,
        "max_lat": 12,
        "min_lon": 20,
        "max_lon": 22,
    }
    curated_df = quality.curated_listings(
        spark,
        write_tables(tmp_path, brewery_records=records, country_bounds=[bounding_box]),
    )
    assert rows(curated_df, *fields, "listings") == [
        ("a", "Hop Inn", "nano", "Bree", 10.5, 20.5, "999-1", 2),
        ("c", "Tap Room", None, "Bree", None, None, "999 2", 1),
    ]


def test_curated_listings_and_kpi_counts_match_reference(spark, data_dir):
    breweries = list(expected_breweries(data_dir))
    assert rows(quality.curated_listings(spark, data_dir)) == sort_rows(
        tuple(row.values()) for row in breweries
    )

    curated_counts = count_by_grouping_sets(breweries)
    uncurated_counts = count_by_grouping_sets(get_cleaned_rows(data_dir, "records"))
    expected = [
        (*group[:-1], curated_counts[group], uncurated_counts[group], group[-1])
        for group in curated_counts | uncurated_counts
    ]
    assert rows(quality.kpi_curated(spark, data_dir)) == sort_rows(expected)


def test_keeps_chain_locations_separate_and_merges_duplicates_at_same_address(
    spark, tmp_path
):
    fields = ["id", "street", "latitude", "longitude"]
    input_rows = [
        ("a", "1 Mill Lane", "10.1", "20.1"),
        ("b", "1 mill lane.", None, None),
        ("c", "Mill Ln", "10.0999", "20.1001"),
        ("d", "7 Quay", "10.12", "20.1"),
        ("e", None, None, None),
        ("f", None, None, None),
    ]
    shared_fields = {
        "country": "Aland",
        "state": "North",
        "city": "Bree",
        "website_url": "chain.example",
    }
    records = [
        dict(zip(fields, row), record_no=n, **shared_fields)
        for n, row in enumerate(input_rows)
    ]
    curated_df = quality.curated_listings(
        spark, write_tables(tmp_path, brewery_records=records)
    )
    assert rows(curated_df, "id", "listings") == [
        ("a", 3),
        ("d", 1),
        ("e", 1),
        ("f", 1),
    ]
