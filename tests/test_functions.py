"""Unit tests for column expressions. All malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import map_keys

from lauter.functions.geo import distance_m, position
from lauter.functions.json import (
    extract_fields,
    to_single_line,
    parse_object,
    to_json_document,
    variant_type,
)
from lauter.functions.responses import (
    page_error,
    required_page_count,
    record_count,
    total_request,
    parse_total,
)
from lauter.functions.text import (
    normalise_unicode,
    object_key,
    normalise_phone,
    normalise_url,
    to_number,
    trim_to_null,
)
from tests.awkward import BAD_BODIES, NON_OBJECT_PAYLOADS
from tests.helpers import make_df, haversine_m


def assert_maps(spark, expression, cases):
    """Assert that ``expression`` maps each key of ``cases`` (as ``body``, with status 200) to its value."""
    input_df = make_df(
        spark, "body string, status int", [(text, 200) for text in cases]
    )
    assert dict(input_df.select("body", expression).collect()) == cases


def test_trim_to_null_strips_only_spaces(spark):
    cases = {" a b ": "a b", "\ta ": "\ta ", "  ": None, "": None, None: None}
    assert_maps(spark, trim_to_null("body"), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_accepts_only_decimal_and_scientific_notation(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases = {" 1.50 ": 1.5, "-.5": -0.5, "+2.": 2.0, "1E-2": 0.01}
    invalid_cases = dict.fromkeys(
        ["", "n/a", "16,37", "NaN", "Infinity", "1.5d", "0x10", "1_000", "1e", None]
    )
    assert_maps(spark, to_number("body"), valid_cases | invalid_cases)


def test_object_keys(spark):
    assert_maps(
        spark,
        object_key("body"),
        {"a/1": "Bronze/a/1", "": "Bronze/", None: "Bronze/None"},
    )


def test_normalises_phone_numbers_and_urls(spark):
    assert_maps(
        spark,
        normalise_phone("body"),
        {"+999 (1) 20": "999120", "000-000": None, "١٢": None, "none": None},
    )
    url_cases = {
        "HTTPS://WWW.A.example//": "a.example",
        "www.www.a.example": "www.a.example",
        "http://": None,
    }
    assert_maps(spark, normalise_url("body"), url_cases)


def test_normalise_unicode_ignores_case_accents_and_punctuation(spark):
    assert_maps(
        spark,
        normalise_unicode("body"),
        {"St. Brée": "stbree", "ﬁve ５": "five5", "--": None, None: None},
    )


def test_non_object_payloads_parse_to_null(spark):
    assert_maps(
        spark, extract_fields("body", ["id"]), dict.fromkeys(NON_OBJECT_PAYLOADS)
    )
    assert_maps(
        spark, map_keys(parse_object("body")), dict.fromkeys(NON_OBJECT_PAYLOADS)
    )


def test_to_single_line_preserves_parse_result(spark):
    cases = {'{\r\n"id": "a\\nb"\n}': "a\nb", '{"id": "raw\nbreak"}': None}
    assert_maps(spark, extract_fields(to_single_line("body"), ["id"])["id"], cases)


def test_variant_type_classifies_json_values(spark):
    expected_types = {
        '"3"': "string",
        "3": "long",
        "3.0": "double",
        "1e2": "double",
        str(2**63): "double",
        "true": "boolean",
    }
    expected_types |= {
        "[]": "array",
        "{}": "struct",
        "null": None,
        '1, "v": "last"': "string",
    }
    cases = {
        f'{{"v": {value}}}': type_name for value, type_name in expected_types.items()
    } | {"{}": None}
    assert_maps(spark, variant_type(parse_object("body")["v"]), cases)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.none() | st.text(), min_size=1))
def test_arbitrary_text_round_trips_through_json(spark, texts):
    serialised_df = make_df(
        spark, "name string", [(text,) for text in texts]
    ).withColumn("payload", to_json_document(["name"]))
    for name, payload, parsed in serialised_df.select(
        "*", extract_fields("payload", ["name"])["name"]
    ).collect():
        assert json.loads(payload) == {"name": name}
        assert parsed == name


def test_total_request_url_encodes_country(spark):
    cases = {
        "Tirsk & Ñ*~": "breweries/meta?by_country=Tirsk+%26+%C3%91*%7E",
        None: "breweries/meta",
    }
    assert_maps(spark, total_request("body"), cases)


def test_page_count_is_derived_from_total(spark):
    page_counts = {
        "0": 1,
        "49": 1,
        '"050"': 2,
        "100": 3,
        "1.0": None,
        "-1": None,
        "1234567890": None,
        "null": None,
    }
    assert_maps(
        spark,
        required_page_count(parse_total()),
        {f'{{"total": {total}}}': n for total, n in page_counts.items()},
    )


def test_record_count_is_null_for_invalid_pages(spark):
    assert_maps(
        spark,
        record_count(),
        dict.fromkeys(BAD_BODIES) | {" [ ] ": 0, '[{"id": ""}, {"id": 0}]': 2},
    )


def test_page_error_reports_first_failed_check(spark):
    cases = [
        (None, "[]", "no_answer"),
        (500, "[]", "http_status"),
        (200, "{}", "not_array"),
    ]
    cases += [(200, "[{}]", "bad_record"), (299, "[]", None)]
    responses_df = make_df(spark, "status int, body string, wanted string", cases)
    assert [
        row[0] for row in responses_df.select(page_error(record_count())).collect()
    ] == [case[2] for case in cases]


def test_distance_matches_haversine(spark):
    pairs = [
        (0.0, 179.9, 0.0, -179.9),
        (89.9, 0.0, 89.9, 180.0),
        (10.0, 20.0, -10.0, -160.0),
        (1.0, 2.0, 1.0, 2.0),
    ]
    points_df = make_df(spark, "a double, b double, c double, d double", pairs)
    distances = [
        row[0]
        for row in points_df.select(
            distance_m(position("a", "b"), position("c", "d"))
        ).collect()
    ]
    assert distances == pytest.approx([haversine_m(*pair) for pair in pairs])
