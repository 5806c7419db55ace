"""Test the object store (one document per ID): idempotency, late-arriving rows and partial failures."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from lauter.plans.documents import DocumentRun
from lauter.plans.object_store import ObjectStore
from tests.helpers import (
    day,
    with_task_failure,
    find_files_containing,
    make_df,
    make_input_df,
    make_timestamp,
    rows,
)

# The truncated document is synthetic test data.
STORED_PAYLOADS = {
    "Bronze/a": '{"id": "a", "phone": "1"}',
    "Bronze/broken": '{ "id": "bro\n',
}


@pytest.fixture
def store(spark, tmp_path):
    objects = [
        {"object_key": key, "written_at": make_timestamp(1), "payload": payload}
        for key, payload in STORED_PAYLOADS.items()
    ]
    return ObjectStore(
        spark, str(tmp_path), make_input_df(spark, "bronze_objects", objects)
    )


def make_delivery_df(spark, delivery_no, load_day, name):
    row = {
        "delivery_no": delivery_no,
        "load_date": day(load_day),
        "id": "a",
        "name": name,
    }
    return make_input_df(spark, "brewery_loads", [row])


def read_payloads(store):
    return dict(rows(store.read(), "object_key", "payload"))


def test_merge_is_idempotent_and_ignores_stale_loads(spark, store):
    store.merge(make_delivery_df(spark, 1, 3, "new"))
    merged = read_payloads(store)
    record = json.loads(merged["Bronze/a"])
    assert (record["name"], record["city"], "phone" in record) == ("new", None, False)
    assert merged["Bronze/broken"] == STORED_PAYLOADS["Bronze/broken"]

    store.merge(make_delivery_df(spark, 1, 3, "new"))
    store.merge(make_delivery_df(spark, 2, 2, "late"))
    assert read_payloads(store) == merged


def test_prune_reports_removed_objects_and_retains_the_rest(spark, store):
    assert rows(store.prune(make_delivery_df(spark, 1, 3, "x"))) == [
        ("Bronze/broken", None, day(1))
    ]
    assert read_payloads(store) == {"Bronze/a": STORED_PAYLOADS["Bronze/a"]}


def test_failed_delete_leaves_store_unchanged(spark, store):
    ids_df = make_df(spark, "id string", [("a",)])
    store.delete(ids_df)
    store.delete(ids_df)
    with pytest.raises(SparkRuntimeException, match="stopped partway"):
        store.delete(with_task_failure(make_df(spark, "id string", [("broken",)])))
    assert read_payloads(store) == {"Bronze/broken": STORED_PAYLOADS["Bronze/broken"]}


def test_erase_purges_record_from_all_layers_and_versions(spark, tmp_path):
    records = [{"id": "a", "city": "Lonely Town"}, {"id": "b", "city": "Bree"}]
    objects = [
        {"object_key": f"Bronze/{record['id']}", "payload": json.dumps(record)}
        for record in records
    ]
    store = ObjectStore(
        spark, f"{tmp_path}/raw", make_input_df(spark, "bronze_objects", objects)
    )
    run = DocumentRun(spark, str(tmp_path))
    store.replace(store.read())
    run.publish(store.read())
    assert find_files_containing(tmp_path, "Lonely Town") and list(
        tmp_path.rglob("*Lonely*")
    )

    run.erase(store, make_df(spark, "id string", [("a",)]))
    assert (
        find_files_containing(tmp_path, "Lonely Town")
        == list(tmp_path.rglob("*Lonely*"))
        == []
    )
    assert (list(read_payloads(store)), rows(run.gold.city_type.read(), "city")) == (
        ["Bronze/b"],
        [("Bree",)],
    )
