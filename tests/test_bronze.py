"""Tests for the bronze layer: requests and retries, restart recovery, quality gates, and store maintenance."""

import json

import pytest

from lauter.operators.gates import QualityGateError
from lauter.plans import feed_store
from lauter.plans.bronze import Bronze
from lauter.plans.control_totals import count_by_raw_country
from lauter.plans.fetch import PageFetcher, RetryPolicy
from lauter.sources.feeds import RecordedSource
from tests.feeds import Recording, make_brewery
from tests.helpers import (
    list_data_files,
    day,
    get_executed_plan,
    make_df,
    rows,
    measure_scanned_rows,
)

THREE_PAGE_RECORDS = [make_brewery(f"b{n}") for n in range(120)]


def test_retries_only_failed_pages_with_backoff(spark, tmp_path):
    source = (
        Recording().load(1, 1, THREE_PAGE_RECORDS, failures={2: 1, 3: 2}).source(spark)
    )
    Bronze(spark, source, str(tmp_path), RetryPolicy(attempts=5)).fetch()
    assert [request[1:] for request in source.requested] == [
        (1, 1),
        (2, 1),
        (3, 1),
        (2, 2),
        (3, 2),
        (3, 3),
    ]
    assert source.pauses == [10, 30]


def test_rerun_is_noop_until_retry_limit_is_raised(spark, tmp_path):
    recording = Recording().load(1, 1, THREE_PAGE_RECORDS, failures={2: 2})

    def ingest(max_attempts):
        bronze = Bronze(
            spark, recording.source(spark), str(tmp_path), RetryPolicy(max_attempts)
        )
        bronze.ingest()
        return bronze

    assert rows(ingest(2).store.failed_pages(), "page", "error") == [(2, "http_status")]
    files_before = list_data_files(tmp_path / "store")
    rerun = ingest(2)
    assert (rerun.source.requested, rerun.source.pauses) == ([], [])
    assert list_data_files(tmp_path / "store") == files_before

    recovery_run = ingest(3)
    assert recovery_run.source.requested == [(1, 2, 3)]
    assert rows(recovery_run.store.failed_pages()) == []
    assert rows(
        recovery_run.store.ledger(), "pages_failed", "inserted", "replaced", "stored"
    ) == [(0, 120, 0, 120)]


def test_interrupted_merge_resumes_without_data_loss_or_refetching(
    spark, tmp_path, monkeypatch
):
    updated_record = make_brewery(
        "a", name=" New ", phone=None, extra={"taps": [1, 2.5]}
    )
    recording = (
        Recording()
        .load(1, 1, [make_brewery("a"), make_brewery("b")])
        .load(1, 2, [updated_record, make_brewery("c")])
    )
    interrupted_run = Bronze(spark, recording.source(spark), str(tmp_path))
    interrupted_run.ingest(until=day(1))

    def simulate_interruption(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feed_store, "_ledger_entries", simulate_interruption)
        interrupted_run.ingest()
    assert rows(interrupted_run.store.records(), "id", "load_date") == [
        ("a", day(1)),
        ("b", day(1)),
    ]

    resumed_run = Bronze(spark, recording.source(spark), str(tmp_path))
    resumed_run.ingest()
    assert resumed_run.source.requested == []
    payloads = [
        json.loads(payload)
        for _, payload in rows(resumed_run.store.records(), "id", "payload")
    ]
    assert payloads == [updated_record, make_brewery("b"), make_brewery("c")]
    assert rows(resumed_run.store.ledger(), "stored", "inserted", "replaced") == [
        (2, 2, 0),
        (3, 1, 1),
    ]


def test_resumed_ingest_scans_only_pending_loads(spark, configure, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    input_dir = (
        Recording()
        .load(1, 1, THREE_PAGE_RECORDS)
        .load(1, 2, THREE_PAGE_RECORDS, failures={2: 2})
        .write(tmp_path / "in")
    )
    source = RecordedSource.at(spark, input_dir)
    output_dir = str(tmp_path / "out")
    table_paths = f"{input_dir}/api_pages", f"{output_dir}/responses"
    interrupted_run = Bronze(spark, source, output_dir)
    resumed_run = Bronze(spark, source, output_dir)
    interrupted_run.ingest(until=day(1))
    _, fetch_log_scans = measure_scanned_rows(
        spark, interrupted_run.fetch, *table_paths
    )
    api_page_scans, resume_log_scans = measure_scanned_rows(
        spark, resumed_run.ingest, *table_paths
    )
    assert rows(resumed_run.store.ledger(), "pages_failed", "inserted", "replaced") == [
        (0, 120, 0),
        (1, 0, 70),
    ]
    assert rows(resumed_run.store.failed_pages()) == [(1, day(2), 2, "http_status")]
    assert api_page_scans == []
    # Only day 2's responses are scanned: three for the retry, then four when listing failed pages.
    assert (fetch_log_scans, resume_log_scans[-1]) == ([3, 3], 4)


def test_new_pages_precede_retries_and_null_or_duplicate_keys_are_requested_as_is(
    spark, tmp_path
):
    def fetch(max_attempts, pages):
        source = (
            Recording().load(1, 1, THREE_PAGE_RECORDS, failures={1: 1}).source(spark)
        )
        fetcher = PageFetcher(
            spark, source, str(tmp_path / "log"), RetryPolicy(max_attempts)
        )
        fetcher.fetch(make_df(spark, "feed_id bigint, load_date date, page int", pages))
        return source.requested, source.pauses

    assert fetch(2, []) == ([], [])
    assert fetch(0, [(1, day(1), 1)]) == ([(1, 1, 1)], [])
    requests, retry_delays = fetch(
        2,
        [
            (1, day(1), 1),
            (1, day(1), 2),
            (1, day(1), 2),
            (None, day(1), 1),
            (1, None, 3),
        ],
    )
    assert requests[:4] == [(None, 1, 1), (1, 2, 1), (1, 2, 1), (1, 3, 1)]
    assert (retry_delays, requests[4:]) == ([10], [(None, 1, 1), (1, 3, 1), (1, 1, 2)])


def test_quality_gates_raise_after_writing_report_without_failing_other_feeds(
    spark, tmp_path
):
    recording = (
        Recording()
        .load(1, 1, [make_brewery("a")])
        .load(2, 1, THREE_PAGE_RECORDS, failures={3: 2})
    )
    bronze = Bronze(spark, recording.source(spark), str(tmp_path))
    bronze.ingest()
    with pytest.raises(
        QualityGateError,
        match=r"(?s)feed 2 on 2025-03-01: page 3.*Aland.*short \(100 against 120\)",
    ):
        bronze.verify(strict=True)
    assert set(rows(bronze.report(), "feed_id", "feed_passed")) == {
        (1, True),
        (2, False),
    }
    assert rows(bronze.passed_records(), "feed_id", "id") == [(1, "a")]
    assert rows(
        spark.read.parquet(f"{tmp_path}/gate_errors").groupBy("gate").count()
    ) == [("count", 2), ("page", 1)]


def test_load_planning_failure_fails_verification_even_if_counts_match(spark, tmp_path):
    recording = (
        Recording().load(1, 1, [make_brewery("a")]).load(1, 2, [make_brewery("a")])
    )
    recovered_source = recording.source(spark)
    for response in recording.totals[2:]:
        response["status"] = None
    Bronze(spark, recording.source(spark), str(tmp_path)).ingest()
    report = Bronze(spark, recovered_source, str(tmp_path)).verify()
    assert rows(report, "country", "status", "feed_passed") == [
        (None, "unexpected", False),
        ("Aland", "ok", False),
    ]


def test_prune_uses_only_complete_loads_and_erase_applies_to_all_feeds(spark, tmp_path):
    a, b = make_brewery("a"), make_brewery("b")
    recording = (
        Recording()
        .load(1, 1, [a, b])
        .load(1, 2, [a])
        .load(2, 1, [a, b])
        .load(2, 2, [a], total=2)
    )
    bronze = Bronze(spark, recording.source(spark), str(tmp_path))
    bronze.ingest()
    store = bronze.store
    assert rows(store.freshness(), "feed_id", "days_behind", "stored", "vanished") == [
        (1, 0, 2, 1),
        (2, 1, 2, 0),
    ]
    store.prune()
    assert rows(store.records(), "feed_id", "id") == [(1, "a"), (2, "a"), (2, "b")]
    store.erase(make_df(spark, "id string", [("a",), ("B",), (None,)]))
    assert rows(store.records(), "feed_id", "id") == [(2, "b")]


def test_count_check_does_not_read_payload_column(spark, tmp_path):
    bronze = Bronze(
        spark, Recording().load(1, 1, [make_brewery("a")]).source(spark), str(tmp_path)
    )
    bronze.ingest()
    counts_df = count_by_raw_country(bronze.store.delivered(), ["feed_id"])
    assert "payload" not in get_executed_plan(counts_df)
    assert rows(counts_df) == [(1, "Aland", 1)]
