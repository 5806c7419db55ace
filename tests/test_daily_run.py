"""Tests for the daily run and its CLI: layer ordering, restarts, quality gates and history."""

import json
from unittest.mock import Mock

import pytest

from lauter.cli import main
from lauter.model import COUNT_COL, RECORD_FIELDS
from lauter.operators import json_schema
from lauter.plans.daily import (
    LAYERS,
    DailyRun,
    LayerNotReadyError,
    Progress,
    RunOptions,
    erase,
    open_raw_store,
    run_daily,
)
from lauter.plans.documents import DocumentRun
from lauter.plans.drills import simulate_silver_failure
from lauter.plans.gold import Gold
from lauter.sources.feeds import RecordedSource
from lauter.sources.tables import UnfinishedTableError, create_temp_table_name
from tests.feeds import Recording, make_brewery
from tests.helpers import (
    list_data_files,
    day,
    find_files_containing,
    make_df,
    make_timestamp,
    rows,
    measure_scanned_rows,
    write_tables,
)


def get_overall_count(gold):
    return gold.kpi.read().where("grouping_id = 15").first()[COUNT_COL]


def test_run_resumes_after_silver_failure_without_rerunning_bronze(spark, tmp_path):
    recording = Recording().load(
        1, 1, [make_brewery(f"b{n}", city=f"City {n}") for n in range(20)]
    )
    simulate_silver_failure(spark, recording.source(spark), str(tmp_path))
    assert 0 < len(list_data_files(tmp_path / "silver")) < 20
    bronze_files = list_data_files(tmp_path / "bronze")

    source = recording.source(spark)
    run = DailyRun(spark, source, str(tmp_path))
    assert run.progress() == Progress(day(1), ("bronze",))
    with pytest.raises(UnfinishedTableError):
        run.silver.read()
    with pytest.raises(LayerNotReadyError, match="silver is unfinished"):
        run.run(["gold"])

    run.run()
    assert (source.requested, list_data_files(tmp_path / "bronze")) == (
        [],
        bronze_files,
    )
    assert run.silver.read().count() == get_overall_count(run.gold) == 20

    all_files = list_data_files(tmp_path)
    run.run()
    assert (run.progress().finished, list_data_files(tmp_path)) == (LAYERS, all_files)

    next_day_run = DailyRun(
        spark, recording.load(1, 2, []).source(spark), str(tmp_path)
    )
    next_day_run.run(["silver"], redo=True)
    assert next_day_run.progress() == Progress(day(1), ("bronze", "silver"))


def test_restart_reuses_inferred_schema_and_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    edge_cases = [
        make_brewery("a", taps=1),
        make_brewery("a", taps=2.5),
        make_brewery("b", city=None, Name="", geo={"k": [1]}, tags=[]),
    ]
    recording = (
        Recording()
        .load(1, 1, edge_cases, total=2)
        .load(2, 1, [])
        .load(3, 1, [make_brewery("c", held=1)], total=2)
    )
    recording.totals[1]["body"] = json.dumps({"total": 2})
    baseline_run = DailyRun(spark, recording.source(spark), str(tmp_path / "unbroken"))
    baseline_run.run()

    inference_spy = Mock(wraps=json_schema.field_census)
    monkeypatch.setattr(json_schema, "field_census", inference_spy)
    simulate_silver_failure(spark, recording.source(spark), str(tmp_path / "stopped"))
    restarted_run = DailyRun(spark, recording.source(spark), str(tmp_path / "stopped"))
    restarted_run.run()
    silver_df = restarted_run.silver.read()
    assert rows(silver_df, "id", "city", "taps", "geo.k") == [
        ("a", "007", 2.5, None),
        ("b", None, None, [1]),
    ]
    assert (silver_df.schema, rows(silver_df)) == (
        baseline_run.silver.read().schema,
        rows(baseline_run.silver.read()),
    )
    assert inference_spy.call_count == 1

    restarted_run.run(["silver"], redo=True)
    assert inference_spy.call_count == 2


def test_restart_reinfers_schema_when_records_or_column_limit_change(spark, tmp_path):
    source = (
        Recording()
        .load(1, 1, [make_brewery("a", taps=3), make_brewery("b", owner="x")])
        .source(spark)
    )
    output_dir = str(tmp_path)
    simulate_silver_failure(spark, source, output_dir)
    open_raw_store(spark, output_dir).erase(make_df(spark, "id string", [("b",)]))
    run = DailyRun(spark, source, output_dir)
    run.run(["silver"])
    assert run.silver.read().columns == ["feed_id", *RECORD_FIELDS, "taps"]

    Progress(day(1), ("bronze",)).save(spark, output_dir)
    simulate_silver_failure(spark, source, output_dir)
    limited_run = DailyRun(spark, source, output_dir, RunOptions(max_columns=0))
    limited_run.run(["silver"])
    assert (rows(limited_run.too_wide_feeds()), rows(limited_run.silver.read())) == (
        [(1, 1)],
        [],
    )


def test_run_lists_loads_once_even_with_malformed_loads(spark, configure, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    recording = (
        Recording()
        .load(1, 1, [make_brewery("a")], failures={1: 1})
        .load(2, 1, [])
        .load(None, 1, [make_brewery("b")])
    )
    recording.totals += [
        *recording.totals,
        recording.totals[0] | {"feed_id": 3, "body": None},
    ]
    input_dir = recording.write(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    run = DailyRun(spark, RecordedSource.at(spark, input_dir), output_dir)
    totals_scans, sizes_scans = measure_scanned_rows(
        spark, run.run, f"{input_dir}/api_totals", f"{output_dir}/bronze/load_sizes"
    )
    gate_results = set(rows(run.bronze.report(), "feed_id", "feed_passed"))
    assert gate_results == {(None, False), (1, True), (2, False), (3, False)}
    assert get_overall_count(run.gold) == 1
    # The source is queried four times: for loads, load totals, countries with totals, and per-country totals.
    assert (len(totals_scans), len(sizes_scans)) == (4, 2)


def test_each_run_picks_up_newly_available_loads(spark, tmp_path):
    source = (
        Recording()
        .load(1, 1, [make_brewery("a")])
        .load(1, 2, [make_brewery("a"), make_brewery("b")])
        .source(spark)
    )
    source.loads = Mock(return_value=source.loads().where("load_date = '2025-03-01'"))
    run = DailyRun(spark, source, str(tmp_path))
    run.run(["bronze"])
    assert (run.progress().day, rows(run.bronze.passed_records(), "id")) == (
        day(1),
        [("a",)],
    )
    del source.loads
    run.run(["bronze"])
    assert (run.progress().day, rows(run.bronze.passed_records(), "id")) == (
        day(2),
        [("a",), ("b",)],
    )


def test_strict_run_stops_before_silver_on_gate_failure(spark, tmp_path):
    input_dir = (
        Recording()
        .load(1, 1, [make_brewery("a")], total=2)
        .write(tmp_path / "recorded")
    )
    assert main(["run", input_dir, str(tmp_path / "out"), "--strict"]) == 1
    assert (tmp_path / "out/bronze/gate_report").exists()
    assert not (tmp_path / "out/silver").exists()


def test_two_days_with_pruning_and_history_then_erasure_and_expiry(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    history_table = create_temp_table_name(spark, "history")
    recording = Recording()
    for date, ids in [(1, "abc"), (2, "bcde")]:
        input_dir = recording.load(
            1, date, [make_brewery(record_id) for record_id in ids]
        ).write(tmp_path / f"day-{date}")
        assert (
            main(
                [
                    "run",
                    input_dir,
                    output_dir,
                    "--prune",
                    "--depth",
                    "1",
                    "--history",
                    history_table,
                ]
            )
            == 0
        )
    assert get_overall_count(Gold(spark, f"{output_dir}/gold")) == 4
    assert {
        tuple(path.split("/")[1:-1]) for path in list_data_files(f"{output_dir}/silver")
    } == {("country=Aland",)}
    assert rows(spark.table(history_table).groupBy("snapshot_date").count()) == [
        (day(1), 3),
        (day(2), 4),
    ]

    request = {"removal_id": 1, "requested_at": make_timestamp(3), "id": "b"}
    requests_dir = write_tables(tmp_path / "asked", removal_requests=[request])
    assert (
        main(
            [
                "erase",
                f"{requests_dir}/removal_requests.parquet",
                output_dir,
                "--history",
                history_table,
            ]
        )
        == 0
    )
    assert main(["expire", history_table, "--days", "1"]) == 0
    assert rows(open_raw_store(spark, output_dir).records(), "id") == [
        ("c",),
        ("d",),
        ("e",),
    ]
    assert rows(spark.table(history_table), "snapshot_date", "id") == [
        (day(2), record_id) for record_id in "cde"
    ]


def test_validation_quarantines_record_only_in_affected_feed(spark, tmp_path):
    recording = (
        Recording()
        .load(1, 1, [make_brewery("a", taps=3)])
        .load(2, 1, [make_brewery("a", phone=999)])
    )
    run = run_daily(
        spark,
        recording.write(tmp_path / "in"),
        str(tmp_path / "out"),
        options=RunOptions(validate=True),
    )
    assert run.silver.read().columns == ["feed_id", *RECORD_FIELDS]
    assert rows(run.quarantine.read(), "feed_id", "bad_field") == [(2, "phone")]
    assert get_overall_count(run.gold) == 1


def test_unknown_layers_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="platinum"):
        DailyRun(spark, Recording().source(spark), str(tmp_path)).run(["platinum"])


def test_erased_id_decrements_gold_count_and_is_not_reingested(spark, tmp_path):
    records = [
        make_brewery("a"),
        make_brewery("b", name="Forget Me"),
        make_brewery("c"),
    ]
    recording = Recording().load(1, 1, records)
    run = DailyRun(spark, recording.source(spark), str(tmp_path))
    run.run()
    erase(spark, str(tmp_path), make_df(spark, "id string", [("b",)]))
    run.run()
    assert (get_overall_count(run.gold), run.progress()) == (
        2,
        Progress(day(1), LAYERS),
    )
    assert find_files_containing(tmp_path, "Forget Me") == find_files_containing(
        tmp_path / "bronze/responses", "Forget Me"
    )

    next_day_run = DailyRun(
        spark,
        recording.load(1, 2, records).source(spark),
        str(tmp_path),
        RunOptions(strict=True),
    )
    next_day_run.run()
    assert rows(next_day_run.silver.read(), "id") == [("a",), ("c",)]


def test_feeds_exceeding_column_limit_do_not_block_other_feeds(spark, tmp_path):
    recording = Recording()
    for feed_id, extra_fields in enumerate(["", "ab", "cdefg", "bc", "xyz"], start=1):
        recording.load(
            feed_id, 1, [make_brewery("a", **dict.fromkeys(extra_fields, 1))]
        )
    run = DailyRun(
        spark, recording.source(spark), str(tmp_path), RunOptions(max_columns=4)
    )
    run.run()
    assert rows(run.too_wide_feeds()) == [(3, 5), (5, 3)]
    assert rows(run.silver.read(), "feed_id") == [(1,), (2,), (4,)]


@pytest.mark.parametrize(
    "schema, taps",
    [([], 3), (["--schema", "taps string"], "3")],
    ids=["inferred", "given"],
)
def test_builds_silver_and_gold_from_mixed_json_layouts(spark, tmp_path, schema, taps):
    # The truncated document is synthetic test data.
    contents = {
        "a": json.dumps(make_brewery("a", taps=3)),
        "b": json.dumps(make_brewery("b"), indent=2),
        "broken": '{"id": "bro',
        "more/lines.json": f"{json.dumps(make_brewery('c'))}\r\n{json.dumps(make_brewery('d'))}\n",
    }
    raw_dir = tmp_path / "Bronze"
    output_dir = str(tmp_path / "out")
    (raw_dir / "more").mkdir(parents=True)
    for name, text in contents.items():
        (raw_dir / name).write_bytes(text.encode())
    assert main(["build", str(raw_dir), output_dir, *schema]) == 0
    run = DocumentRun(spark, output_dir)
    assert rows(run.silver.read(), "id", "taps") == [
        (None, None),
        ("a", taps),
        ("b", None),
        ("c", None),
        ("d", None),
    ]
    assert rows(run.gold.city_type.read()) == [
        (None, None, None, None, 0),
        ("Aland", "North", "007", "micro", 4),
    ]
    assert {
        name: (raw_dir / name).read_bytes().decode() for name in contents
    } == contents
