"""Tests for the history table: which files each operation modifies and what remains on disk."""

import pytest

from lauter.plans.history import SnapshotHistory
from lauter.sources.tables import create_temp_table_name
from tests.helpers import day, get_executed_plan, make_input_df, make_timestamp, rows


def loads(spark, ids_by_date):
    date_id_pairs = [
        (date, record_id) for date, ids in ids_by_date.items() for record_id in ids
    ]
    records = [
        {"delivery_no": n, "load_date": day(date), "id": record_id}
        for n, (date, record_id) in enumerate(date_id_pairs)
    ]
    return make_input_df(spark, "brewery_loads", records)


def get_partition_days(files):
    return sorted({int(path.split("/")[-2][-2:]) for path in files})


def get_input_files(history):
    return set(history.table.read().inputFiles())


def read_ids_on_disk(spark, files):
    """Return all ids under the table directory that contains ``files``, bypassing the catalog."""
    table_dir = next(iter(files)).rsplit("/", 2)[0]
    return {
        record_id
        for (record_id,) in rows(
            spark.read.option("recursiveFileLookup", True).parquet(table_dir), "id"
        )
    }


@pytest.fixture
def history(spark):
    snapshot_history = SnapshotHistory(spark, create_temp_table_name(spark, "history"))
    snapshot_history.record_loads(loads(spark, {1: "ab", 2: "b", 5: "c"}))
    return snapshot_history


def test_reloading_date_overwrites_only_its_partition(spark, history):
    files_before = get_input_files(history)
    history.record_loads(loads(spark, {2: "bd"}))
    assert get_partition_days(get_input_files(history) & files_before) == [1, 5]
    assert rows(history.as_of(day(4)), "snapshot_date", "id") == [
        (day(2), "b"),
        (day(2), "d"),
    ]
    assert (
        "= 2025-03-02"
        in get_executed_plan(history.as_of(day(4))).split("PartitionFilters")[1]
    )


def test_erasure_purges_id_from_disk_and_emptied_snapshot_stays_empty(spark, history):
    files_before = get_input_files(history)
    requests_df = make_input_df(
        spark,
        "removal_requests",
        [{"removal_id": 1, "requested_at": make_timestamp(9), "id": "b"}],
    )
    assert rows(history.erase(requests_df)) == [(1, "erased", 2)]
    assert read_ids_on_disk(spark, files_before) == {"a", "c"}
    assert get_partition_days(get_input_files(history) & files_before) == [5]
    assert rows(history.as_of(day(2))) == []


def test_expiry_deletes_old_files_without_rewriting_others(spark, history):
    files_before = get_input_files(history)
    assert rows(history.expire(4), "kept", "ids_lost") == [
        (False, 1),
        (True, 0),
        (True, 0),
    ]
    history.expire(4)
    assert get_input_files(history) < files_before
    assert get_partition_days(get_input_files(history)) == [2, 5]
    assert read_ids_on_disk(spark, files_before) == {"b", "c"}
    with pytest.raises(ValueError, match="at least one day"):
        history.expire(0)
