"""Test silver job output beyond the columns exposed by the queries. All documents are synthetic test data."""

import pytest
from pyspark.sql.types import StructType

from lauter.model import PLACE_FIELDS, RECORD_FIELDS
from lauter.operators import json_schema
from lauter.plans.silver import (
    merge_into_silver,
    refresh_silver,
    refresh_silver_validated,
)
from lauter.queries.raw_store import json_scan_inferred, json_schema_inference
from lauter.sources.tables import CatalogTable, PathTable, create_temp_table_name
from tests.helpers import make_df, rows


def objects(spark, *payloads):
    return make_df(
        spark,
        "object_key string, payload string",
        [(f"k{n}", payload) for n, payload in enumerate(payloads)],
    )


def test_unknown_fields_pass_through_with_inferred_types(spark, tmp_path):
    silver = PathTable(spark, str(tmp_path), PLACE_FIELDS)
    documents_df = objects(
        spark,
        '{"id": "a", "taps": 3, "score": 1, "hours": {"mon": [9, 17]}, "a.b": " x ", "Name": true}',
        '{"id": "b", "taps": null, "score": 2.5, "hours": {"tue": []}, "name": "lower"}',
    )
    refresh_silver(documents_df, silver)
    first, second = (
        row.asDict(recursive=True) for row in silver.read().orderBy("id").collect()
    )
    extra_fields = {
        name: value for name, value in first.items() if name not in RECORD_FIELDS
    }
    assert extra_fields == {
        "taps": 3,
        "score": 1.0,
        "hours": {"mon": [9, 17], "tue": None},
        "a.b": " x ",
        "Name_": True,
    }
    assert (second["name"], second["score"]) == ("lower", 2.5)

    refresh_silver(objects(spark, '{"id": "c"}'), silver)
    assert (silver.read().columns, rows(silver.read(), "id")) == (
        RECORD_FIELDS,
        [("c",)],
    )


def test_schema_inference_rejects_too_many_columns(spark):
    with pytest.raises(ValueError, match="declare a schema"):
        json_schema.infer_schema(
            objects(spark, '{"a": 1, "b": 2}', '{"c": 3}'), max_columns=2
        )


def test_inferred_scan_non_null_counts_match_field_profile(spark, data_dir):
    scan_df = json_scan_inferred(spark, data_dir)
    records = scan_df.drop("object_key").collect()
    non_null_counts = [
        sum(value is not None for value in column) for column in zip(*records)
    ]
    assert non_null_counts == [
        count
        for _, count in rows(json_schema_inference(spark, data_dir), "field", "filled")
    ]


def test_validation_keeps_declared_columns_and_quarantines_invalid_payloads(
    spark, tmp_path
):
    silver = PathTable(spark, str(tmp_path / "silver"), PLACE_FIELDS)
    quarantine = PathTable(spark, str(tmp_path / "rejects"))
    rejected = ['{"id": "cut\n', '{"name": 1}', '{"id": "x", "street": 1, "city": []}']
    refresh_silver_validated(
        objects(spark, *rejected, '{"id": "ok", "latitude": 2, "extra": 1}'),
        silver,
        quarantine,
    )
    assert silver.read().columns == ["object_key", *RECORD_FIELDS]
    assert rows(silver.read(), "id", "latitude") == [("ok", 2.0)]
    assert rows(quarantine.read()) == [
        ("k0", rejected[0], "unparsed", None),
        ("k1", rejected[1], "no_id", None),
        ("k2", rejected[2], "wrong_type", "city"),
    ]


def test_merge_rewrites_only_changed_partitions(spark):
    schema = "id string, name string, city string"
    before = [
        ("same", None, "Still"),
        ("edited", "x", "007"),
        ("moved", "x", "Emptied"),
        ("gone", "x", None),
    ]
    after = [("same", None, "Still"), ("edited", None, "007"), ("moved", "x", "New")]
    silver = CatalogTable(spark, create_temp_table_name(spark, "silver"), ["city"])
    silver.replace(make_df(spark, schema, before))
    initial_files = set(silver.read().inputFiles())

    changes_df = merge_into_silver(make_df(spark, schema, after), silver)
    expected = [
        (None, 0, 0, 1),
        ("007", 0, 1, 0),
        ("Emptied", 0, 0, 1),
        ("New", 1, 0, 0),
        ("Still", 0, 0, 0),
    ]
    assert (rows(changes_df), rows(silver.read())) == (expected, sorted(after))
    merged_files = set(silver.read().inputFiles())
    assert [path.split("/")[-2] for path in merged_files & initial_files] == [
        "city=Still"
    ]

    merge_into_silver(make_df(spark, schema, after), silver)
    assert set(silver.read().inputFiles()) == merged_files


def test_duplicate_nested_keys_do_not_drop_fields(spark, tmp_path):
    silver = PathTable(spark, str(tmp_path))
    refresh_silver(
        objects(spark, '{"id":"3","n":1}', '{"id":"4","n":"x","geo":{"k":1,"k":2}}'),
        silver,
    )
    assert rows(silver.read(), "id", "n", "geo") == [
        ("3", "1", None),
        ("4", "x", '{"k":1,"k":2}'),
    ]


def test_type_mismatch_nulls_only_affected_fields(spark, tmp_path):
    silver = PathTable(spark, str(tmp_path))
    schema = StructType.fromDDL("taps int, hours array<int>, open boolean")
    refresh_silver(
        objects(spark, '{"taps": "many", "hours": [9, {}], "open": true, "id": "a"}'),
        silver,
        schema=schema,
    )
    assert rows(silver.read(), "id", "taps", "hours", "open") == [
        ("a", None, None, True)
    ]


def test_numbers_read_as_strings_preserve_original_formatting(spark, tmp_path):
    silver = PathTable(spark, str(tmp_path))
    payloads = [
        '{"id": 1.10, "name": [1e400, "2.50"], "latitude": 1.50}',
        '{"id": 1.1, "name": "0.10]"}',
    ]
    refresh_silver(objects(spark, *payloads), silver)
    assert rows(silver.read(), "id", "name", "latitude") == [
        ("1.1", "0.10]", None),
        ("1.10", '[1e400,"2.50"]', 1.5),
    ]
