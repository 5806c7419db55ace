"""Test streaming jobs with out-of-order data and failures that a simple replay does not exercise."""

import pytest
from pyspark.errors import StreamingQueryException

from lauter.cli import main
from lauter.model import COUNT_COL
from lauter.session import STREAM_SETTINGS, create_child_session
from lauter.streaming.counts import IDS_PER_BUCKET, ArrivalsStream, KpiStream
from lauter.streaming.layers import BronzeStream, CurrentRecordsStream, SilverStream
from lauter.streaming.monitors import CompletenessMonitor, FailureRateMonitor
from lauter.streaming.upserts import CheckpointResetError, UpsertTable
from tests.helpers import (
    list_data_files,
    day,
    make_df,
    make_input_df,
    make_timestamp,
    rows,
)


def write_inputs_and_run(job, **tables):
    """Append rows to the job's input folders, process all available data and return the result."""
    folders = [f"{job.path}/landing/{name}" for name in job.inputs]
    for name, folder in zip(job.inputs, folders):
        make_input_df(job.spark, name, tables.get(name, [])).write.mode(
            "append"
        ).parquet(folder)
    job.catch_up(*job.open(*folders))
    return job.read()


def make_delivery(delivery_no, date, country="A", received=None):
    time_fields = {
        "load_date": day(date),
        "received_at": make_timestamp(received or date),
    }
    return {
        "delivery_no": delivery_no,
        "id": "a",
        "name": "Hop Inn",
        "country": country,
        **time_fields,
    }


def make_response(page, body="[]", date=1, status=200):
    request = {"feed_id": 1, "load_date": day(date), "page": page, "attempt": 1}
    return request | {
        "fetched_at": make_timestamp(date),
        "status": status,
        "body": body,
    }


def test_upsert_table_ignores_replayed_batches_and_preserves_rows_on_compaction(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_every=2)
    expected = {}
    for batch_id in range(6):
        batch = {"always": batch_id, f"once {batch_id}": batch_id}
        table.apply(make_df(spark, "key string, value int", batch.items()), batch_id)
        table.apply(make_df(spark, "key string, value int", [("again", -1)]), batch_id)
        expected |= batch
        assert dict(rows(table.read())) == expected
    assert len(list(tmp_path.glob("slot-*.json"))) == 4


def test_upsert_table_raises_on_checkpoint_reset(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    batch_df = make_df(spark, "key string", [("a",)])
    table.apply(batch_df, 7)
    with pytest.raises(CheckpointResetError, match="at batch 7"):
        table.apply(batch_df, 0)


def test_group_change_is_counted_exactly_once_after_mid_batch_failure(spark, tmp_path):
    class FailingKpiStream(KpiStream):
        def to_published_groups(self, changes):
            raise InterruptedError

    write_inputs_and_run(
        KpiStream(spark, str(tmp_path)), brewery_loads=[make_delivery(1, 1, "A")]
    )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        write_inputs_and_run(
            FailingKpiStream(spark, str(tmp_path)),
            brewery_loads=[make_delivery(2, 2, "B")],
        )
    kpi_df = write_inputs_and_run(KpiStream(spark, str(tmp_path)))
    assert rows(kpi_df.where("grouping_id IN (7, 15)"), "country", COUNT_COL) == [
        (None, 1),
        ("B", 1),
    ]


def test_late_row_from_earlier_load_corrects_arrival_counts(spark, tmp_path):
    job = ArrivalsStream(spark, str(tmp_path))
    assert rows(
        write_inputs_and_run(job, brewery_loads=[make_delivery(1, 5, "A")])
    ) == [(day(5), "A", 1)]
    assert rows(
        write_inputs_and_run(job, brewery_loads=[make_delivery(2, 3, None)])
    ) == [(day(3), None, 1)]


def test_removal_can_precede_record_and_later_delivery_restores_it(spark, tmp_path):
    job = CurrentRecordsStream(spark, str(tmp_path))
    assert (
        rows(
            write_inputs_and_run(
                job,
                removal_requests=[
                    {"removal_id": 1, "requested_at": make_timestamp(4), "id": "a"}
                ],
            )
        )
        == []
    )
    assert rows(
        write_inputs_and_run(job, brewery_loads=[make_delivery(1, 4)]), "status", "name"
    ) == [("removed", None)]
    restored_df = write_inputs_and_run(
        job, brewery_loads=[make_delivery(2, 2, received=5)]
    )
    assert rows(restored_df, "status", "load_date") == [("restored", day(4))]


def test_bronze_stream_ignores_stale_loads_and_quarantines_invalid_responses(
    spark, tmp_path
):
    # The response bodies are synthetic test data.
    job = BronzeStream(spark, str(tmp_path))
    write_inputs_and_run(
        job,
        api_pages=[
            make_response(1, '[{"id":"a","v":2}]', date=2),
            make_response(2, "<html>", date=2),
        ],
    )
    bronze_df = write_inputs_and_run(
        job,
        api_pages=[
            make_response(1, '[{"id":"a","v":1}]'),
            make_response(2, '[{"id":"b"}]', status=500),
        ],
    )
    assert rows(bronze_df, "load_date", "payload") == [(day(2), '{"id":"a","v":2}')]
    assert rows(job.quarantine(), "error", "body") == [
        ("http_status", '[{"id":"b"}]'),
        ("not_array", "<html>"),
    ]


def test_replayed_batch_is_not_appended_twice(spark, tmp_path):
    # The truncated document is synthetic test data.
    objects = [
        {"object_key": "good", "payload": '{"city": " 007"}'},
        {"object_key": "bad", "payload": '{"ci'},
    ]
    job = SilverStream(spark, str(tmp_path))
    write_inputs_and_run(job, bronze_objects=objects)
    commit_files = list(tmp_path.glob("progress/*/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    assert rows(write_inputs_and_run(job), "object_key", "city") == [("good", "007")]
    assert rows(job.quarantine(), "object_key", "payload") == [("bad", '{"ci')]


def test_skewed_city_is_appended_by_multiple_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    payload_expr = "to_json(named_struct('id', uuid(), 'city', 'Hot')) AS payload"
    spark.range(0, 40_000, 1, 8).selectExpr(
        "string(id) AS object_key", payload_expr
    ).write.parquet(f"{tmp_path}/landing")
    job = SilverStream(spark, str(tmp_path))
    job.catch_up(*job.open(f"{tmp_path}/landing"))
    assert len(list_data_files(tmp_path / "silver")) > 1


def test_completeness_monitor_handles_late_totals_and_deduplicates_pages(
    spark, tmp_path
):
    job = CompletenessMonitor(spark, str(tmp_path))
    columns = ("pages_good", "first_missing", "complete")
    total = {
        "feed_id": 1,
        "load_date": day(1),
        "status": 200,
        "body": '{"total": 3000}',
    }
    assert rows(
        write_inputs_and_run(
            job, api_pages=[make_response(page) for page in range(1, 61)]
        ),
        *columns,
    ) == [(60, None, False)]
    assert rows(
        write_inputs_and_run(job, api_totals=[total], api_pages=[make_response(1)]),
        *columns,
    ) == [(60, 61, False)]
    assert rows(write_inputs_and_run(job, api_pages=[make_response(61)]), *columns) == [
        (61, None, True)
    ]


@pytest.mark.parametrize("max_delay, windows", [(None, 8), ("1 day", 4)])
def test_late_response_is_counted_unless_max_delay_is_set(
    spark, tmp_path, max_delay, windows
):
    job = FailureRateMonitor(spark, str(tmp_path), max_delay)
    write_inputs_and_run(job, api_pages=[make_response(1, date=9)])
    window_starts = rows(
        write_inputs_and_run(job, api_pages=[make_response(1, date=1)]), "window_start"
    )
    assert (len(window_starts), window_starts[-1]) == (windows, (make_timestamp(9),))


def test_cli_deduplicates_responses_across_batches(spark, configure, tmp_path):
    configure(STREAM_SETTINGS)
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    for responses in (
        [make_response(1, status=429)],
        [make_response(1, status=429), make_response(2)],
    ):
        make_input_df(spark, "api_pages", responses).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
    assert (
        main(
            [
                "stream",
                "failure-rate",
                output_dir,
                landing_dir,
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert (
        rows(
            FailureRateMonitor(spark, output_dir).read(),
            "responses",
            "failures",
            "alert",
        )
        == [(2, 1, True)] * 4
    )


@pytest.mark.parametrize(
    "job, complaint",
    [("completeness", "api_totals, api_pages"), ("coordinates", "--bounds")],
)
def test_cli_reports_missing_job_arguments(tmp_path, capsys, job, complaint):
    with pytest.raises(SystemExit):
        main(["stream", job, str(tmp_path), str(tmp_path)])
    assert complaint in capsys.readouterr().err


def test_single_row_batch_updates_one_state_bucket(spark, tmp_path):
    job = KpiStream(spark, str(tmp_path), 49 * IDS_PER_BUCKET)
    landing_dir = f"{tmp_path}/landing/brewery_loads"
    write_inputs_and_run(
        job, brewery_loads=[make_delivery(n, 1) | {"id": f"b{n}"} for n in range(2_000)]
    )
    make_input_df(
        spark, "brewery_loads", [make_delivery(2_000, 2, "B") | {"id": "b7"}]
    ).write.mode("append").parquet(landing_dir)
    restarted_job = KpiStream(spark, str(tmp_path))
    (query,) = restarted_job.start(*restarted_job.open(landing_dir), availableNow=True)
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (1, 50)
    assert rows(job.read().where("grouping_id = 7"), "country", COUNT_COL) == [
        ("A", 1_999),
        ("B", 1),
    ]


def test_child_session_inherits_config_without_modifying_parent(spark, configure):
    configure({"spark.sql.caseSensitive": "true"})
    original_conf = spark.conf.getAll
    child = create_child_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert (
        child.conf.get("spark.sql.caseSensitive"),
        child.conf.get("spark.sql.shuffle.partitions"),
    ) == ("true", "3")
    assert spark.conf.getAll == original_conf
