"""Test output tables: round trips, overwrites and partial write failures."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from lauter.sources import files
from lauter.sources.json_folder import JsonFolder, read_documents
from lauter.sources.tables import (
    AppendTable,
    CatalogTable,
    PathTable,
    UnfinishedTableError,
    create_temp_table_name,
)
from lauter.sources.versions import PublishedTable, VersionedFolder
from tests.helpers import list_data_files, with_task_failure, make_df, rows, count_tasks

EDGE_CASE_PARTITION_VALUES = [
    "007",
    "1e3",
    "A/B",
    "x=1",
    "100% O'Neil: ?",
    "${env:HOME}\\",
    "\tÉ😀",
    "_hidden",
    "null",
    None,
]
EDGE_CASE_PARTITION_VALUES += [
    "é" * 3000,
    "/" * 83,
    "/" * 84,
    "__HIVE_DEFAULT_PARTITION__",
    "",
    "a\x00b",
    "x._COPYING_",
    "~sha256~",
]


def cities(spark, names, size=1):
    return make_df(spark, "city string, size int", [(name, size) for name in names])


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
@pytest.mark.parametrize(
    "names",
    [EDGE_CASE_PARTITION_VALUES, ["007", "010"], []],
    ids=["odd", "numeric", "empty"],
)
def test_round_trip_preserves_partition_values_and_schema(
    spark, tmp_path, names, table_format
):
    table = PathTable(spark, str(tmp_path), ["city"], table_format)
    input_df = cities(spark, names)
    table.replace(input_df)
    assert table.read().dtypes == input_df.dtypes
    assert rows(table.read()) == rows(input_df)


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_removes_stale_partitions_and_columns(
    spark, configure, tmp_path, session_mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": session_mode})
    table = PathTable(spark, str(tmp_path), ["city"])
    table.replace(cities(spark, ["old", "both"]))
    table.replace(make_df(spark, "city string, note string", [("both", "new")]))
    assert rows(table.read()) == [("both", "new")]


def test_replace_rejects_input_read_from_same_table(spark, tmp_path):
    table = PathTable(spark, str(tmp_path / "a table"))
    table.replace(cities(spark, ["a"]))
    with pytest.raises(ValueError, match="read from it"):
        table.replace(table.read().where("size > 0"))
    assert rows(table.read()) == [("a", 1)]


def test_reading_partially_written_table_raises(spark, tmp_path):
    table = PathTable(spark, str(tmp_path))
    table.replace(cities(spark, ["a"]))
    with pytest.raises(SparkRuntimeException, match="stopped partway"):
        table.replace(with_task_failure(cities(spark, ["b"])))
    with pytest.raises(UnfinishedTableError):
        table.read()


def test_write_splits_only_skewed_partitions_across_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id < 20, 'small', 'hot') AS city", "id"
    )
    PathTable(spark, str(tmp_path), ["city"]).replace(skewed_df)
    assert len(list_data_files(tmp_path / "city=hot")) > 4
    assert len(list_data_files(tmp_path / "city=small")) == 1


def test_append_table_starts_empty_and_supports_self_append(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "log"), "city string, size int")
    assert rows(table.read()) == []
    table.append(cities(spark, ["a"]))
    table.append(table.read().selectExpr("city", "size + 1 AS size"))
    assert rows(table.read()) == [("a", 1), ("a", 2)]


def test_catalog_table_selectively_replaces_and_drops_edge_case_partitions(spark):
    table = CatalogTable(spark, create_temp_table_name(spark, "cities"), ["city"])
    table.replace(cities(spark, [*EDGE_CASE_PARTITION_VALUES, "kept"]))
    table.replace_partitions(cities(spark, EDGE_CASE_PARTITION_VALUES, size=2))
    assert dict(rows(table.read(), "city", "size")) == dict.fromkeys(
        EDGE_CASE_PARTITION_VALUES, 2
    ) | {"kept": 1}
    table.drop_partitions(cities(spark, EDGE_CASE_PARTITION_VALUES))
    assert rows(table.read(), "city") == [("kept",)]


def test_json_folder_writes_one_line_per_document(spark, tmp_path):
    # The malformed documents are synthetic test data.
    folder = JsonFolder(spark, str(tmp_path))
    folder.replace(
        make_df(spark, "payload string", [('{\n"id": "é"}',), ('{"cut',), ("",)])
    )
    assert rows(folder.read()) == [("",), ('{\t"id": "é"}',), ('{"cut',)]


def test_failed_publish_preserves_current_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for label in ("first", "second", "third"):
        with folder.publish(label) as version:
            version.table("cities").replace(cities(spark, [label]))
    with pytest.raises(InterruptedError), folder.publish("fourth") as version:
        version.table("cities").replace(cities(spark, ["lost"]))
        raise InterruptedError
    assert [version.label for version in folder.versions()] == ["third"]
    assert rows(folder.table("cities").read(), "city") == [("third",)]


def test_read_json_file_returns_none_for_truncated_file(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"number": ')
    assert files.read_json_file(spark, str(tmp_path / "note.json")) is None


def test_work_folders_are_under_checkpoint_dir(spark):
    assert files.new_work_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_published_table_preserves_rows_on_write_failure(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), ["city"])
    for name in ("first", "second"):
        table.replace(cities(spark, [name]))
        with pytest.raises(SparkRuntimeException, match="stopped partway"):
            table.replace(with_task_failure(cities(spark, ["lost"])))
        assert rows(table.read(), "city") == [(name,)]


def test_large_document_file_is_read_line_by_line(spark, tmp_path):
    (tmp_path / "large").write_text('{"id": 1}\n{"id": 2}\n')
    (tmp_path / "small").write_text('{\n"id": 3}')
    documents_df = read_documents(spark, str(tmp_path), max_document_bytes=10)
    assert rows(documents_df) == [('{\n"id": 3}',), ('{"id": 1}',), ('{"id": 2}',)]


def test_partition_discovery_is_cached_per_published_version(
    spark, configure, tmp_path
):
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "1"})
    writer = PublishedTable(spark, str(tmp_path), ["city"])
    reader = PublishedTable(spark, str(tmp_path))
    writer.replace(cities(spark, ["a", "b", "b", None]))
    assert count_tasks(spark, reader.read) > 0
    assert count_tasks(spark, reader.read) == 0
    left_df, right_df = reader.read(), reader.read()
    assert rows(
        left_df.join(right_df, left_df.city < right_df.city),
        left_df.city,
        right_df.city,
    ) == [("a", "b"), ("a", "b")]

    writer.replace(cities(spark, []))
    writer.replace(cities(spark, ["c"]))
    assert rows(reader.read()) == [("c", 1)]


@pytest.mark.parametrize("split_bytes", ["16", "1m"])
def test_read_documents_is_independent_of_size_limit_and_split_size(
    spark, configure, tmp_path, split_bytes
):
    # The malformed documents are synthetic test data.
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    multiline_json = (
        '\n{\r\n  "id": 1,\n  "taps": [\n    {"id": 2},\n\n    {"id": 3}\n  ]\n}'
    )
    (tmp_path / "one object").write_text(f"\ufeff{multiline_json}\n")
    (tmp_path / "cut first").write_text('{"id":\n{"id": 4}\n{"id": 5}\n')
    (tmp_path / "never closed").write_text('{\n"id": 6,\n"name":\n')
    expected = sorted(
        [multiline_json, '{"id":', '{"id": 4}', '{"id": 5}', "{", '"id": 6,', '"name":']
    )
    for max_bytes in (10, 1000):
        assert (
            sorted(
                payload
                for (payload,) in rows(read_documents(spark, str(tmp_path), max_bytes))
            )
            == expected
        )


@pytest.mark.parametrize(
    ("rows_per_core", "tasks_per_core"), [(0, 1), (5, 1), (20, 2), (100, 3)]
)
def test_materialize_compact_preserves_rows_and_scales_partitions_with_row_count(
    spark, monkeypatch, rows_per_core, tasks_per_core
):
    monkeypatch.setattr(files, "ROWS_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    input_df = spark.range(100 * cores, numPartitions=3 * cores).where(
        f"id < {rows_per_core * cores}"
    )
    compacted_df = files.materialize_compact(input_df)
    assert compacted_df.rdd.getNumPartitions() == tasks_per_core * cores
    assert rows(compacted_df) == rows(input_df)
