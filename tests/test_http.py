"""Tests for the HTTP client and the live source, using fake transports instead of the network."""

import io
import json
import time
import urllib.error
import urllib.request
from itertools import pairwise
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.errors import PythonException

from lauter.plans.bronze import Bronze
from lauter.plans.fetch import PageFetcher, RetryPolicy
from lauter.sources.feeds import RecordedSource
from lauter.sources.http import HttpPolicy, http_get, send_requests
from lauter.sources.live import FeedListError, LiveSource, open_source
from tests.feeds import make_brewery
from tests.helpers import day, make_df, rows

UNLIMITED_RATE = 1e6


def requests(spark, count):
    return make_df(
        spark,
        "feed_id bigint, page int, url string",
        [(1, page, f"page/{page}") for page in range(count)],
    )


def test_errors_are_returned_as_rows_and_timeout_is_forwarded(spark):
    def transport(request, timeout):
        if request["page"] == 0:
            raise TimeoutError
        return 500, str(timeout)

    responses_df = send_requests(requests(spark, 2), HttpPolicy(), transport)
    assert rows(responses_df, "page", "status", "body") == [
        (0, None, None),
        (1, 500, "5.0"),
    ]


def test_rate_limit_applies_across_all_tasks(spark):
    policy = HttpPolicy(requests_per_second=40, lanes_per_feed=4)
    responses_df = send_requests(
        requests(spark, 60), policy, lambda request, timeout: (200, str(time.time()))
    )
    timestamps = [float(body) for (body,) in rows(responses_df, "body")]
    assert (
        max(timestamps) - min(timestamps)
        >= (60 - 2 * policy.lanes_per_feed) / policy.requests_per_second
    )


def test_slow_requests_run_concurrently(spark):
    def transport(request, timeout):
        start = time.time()
        time.sleep(1)
        return 200, str(start)

    policy = HttpPolicy(
        requests_per_second=UNLIMITED_RATE, lanes_per_feed=1, threads_per_task=8
    )
    start_times = [
        float(body)
        for (body,) in rows(
            send_requests(requests(spark, 8), policy, transport), "body"
        )
    ]
    assert max(start_times) - min(start_times) < 3


def test_throttled_response_delays_next_request(spark):
    policy = HttpPolicy(
        requests_per_second=UNLIMITED_RATE,
        throttle_pause_seconds=0.3,
        lanes_per_feed=1,
        threads_per_task=1,
    )
    responses_df = send_requests(
        requests(spark, 3),
        policy,
        lambda request, timeout: (429, str(time.monotonic())),
    )
    timestamps = sorted(float(body) for (body,) in rows(responses_df, "body"))
    assert all(later - earlier >= 0.3 for earlier, later in pairwise(timestamps))


def test_sending_stops_after_max_pauses_and_omits_unsent_requests(spark):
    policy = HttpPolicy(
        throttle_pause_seconds=0.01, max_pauses=2, lanes_per_feed=1, threads_per_task=1
    )
    responses_df = send_requests(
        requests(spark, 50), policy, lambda request, timeout: (403, "")
    )
    assert rows(responses_df.groupBy("status").count()) == [(403, 3)]


def test_default_transport_returns_error_status_and_body(monkeypatch):
    def raise_http_429(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_429)
    assert http_get({"url": "https://feed.example/breweries?page=1"}, 5) == (
        429,
        "slow down",
    )


def test_live_feed_is_ingested_and_verified(spark, tmp_path):
    records = [
        make_brewery(f"b{n}", country="Tirsk & Ombra" if n < 7 else "Aland")
        for n in range(120)
    ]
    failure_marker = tmp_path / "failed-once"

    def transport(request, timeout):
        url = urlsplit(request["url"])
        query = {name: values[0] for name, values in parse_qs(url.query).items()}
        if url.path == "/v1/breweries/meta":
            matching_records = [
                record
                for record in records
                if query.get("by_country") in (None, record["country"])
            ]
            return 200, json.dumps({"total": len(matching_records)})
        page = int(query["page"])
        if page == 2 and not failure_marker.exists():
            failure_marker.touch()
            raise ConnectionResetError
        return 200, json.dumps(records[(page - 1) * 50 : page * 50])

    feeds_df = make_df(
        spark, "feed_id bigint, base_url string", [(1, "https://feed.example/v1/")]
    )
    source = LiveSource(feeds_df, day(1), HttpPolicy(), transport)
    bronze = Bronze(
        spark, source, str(tmp_path / "bronze"), RetryPolicy(first_pause_seconds=0)
    )
    bronze.ingest()
    report_df = bronze.verify(strict=True)
    assert rows(report_df, "country", "actual") == [
        (None, 120),
        ("Aland", 113),
        ("Tirsk & Ombra", 7),
    ]
    assert rows(bronze.fetcher.responses(), "page", "error") == [
        (1, None),
        (2, None),
        (2, "no_answer"),
        (3, None),
    ]


def test_failed_fetch_preserves_completed_batches(spark, tmp_path):
    def failing_transport(request, timeout):
        if request["page"] == 4:
            raise RuntimeError("stopped partway")
        return 200, '[{"id": "before"}]'

    def fetch_with(transport):
        feeds_df = make_df(
            spark, "feed_id bigint, base_url string", [(1, "https://feed.example")]
        )
        source = LiveSource(feeds_df, day(1), transport=transport, pages_per_portion=2)
        fetcher = PageFetcher(spark, source, str(tmp_path / "log"))
        fetcher.fetch(
            make_df(
                spark,
                "feed_id bigint, load_date date, page int",
                [(1, day(1), n) for n in range(1, 6)],
            )
        )
        return [
            json.loads(body)[0]["id"]
            for _, body in rows(fetcher.responses(), "page", "body")
        ]

    with pytest.raises(PythonException, match="stopped partway"):
        fetch_with(failing_transport)
    assert (
        fetch_with(lambda request, timeout: (200, '[{"id": "after"}]'))
        == ["before"] * 2 + ["after"] * 3
    )


def test_feed_list_requires_unique_ids(spark, tmp_path):
    feeds_csv = tmp_path / "feeds.csv"
    feeds_csv.write_text("feed_id,base_url\n1,https://a.example\n2,https://b.example\n")
    assert rows(open_source(spark, str(feeds_csv)).loads(), "feed_id") == [(1,), (2,)]
    feeds_csv.write_text("feed_id,base_url\n1,https://a.example\n1,https://b.example\n")
    with pytest.raises(ValueError, match="id of its own"):
        open_source(spark, str(feeds_csv))


def test_open_source_selects_live_or_recorded_source(spark, empty_dir):
    assert rows(open_source(spark, "https://feed.example/v1").feeds) == [
        (1, "https://feed.example/v1")
    ]
    assert isinstance(open_source(spark, empty_dir), RecordedSource)


@pytest.mark.parametrize(
    "address",
    ["a.example/v1", "file:///etc", "https://", "https://a b", "http://a.example?x=1"],
)
def test_invalid_base_url_is_rejected_before_any_request(spark, tmp_path, address):
    feeds_csv = tmp_path / "feeds.csv"
    feeds_csv.write_text(
        f"feed_id,base_url\n1,https://a.example:8443/v1\n2,{address}\n"
    )
    with pytest.raises(FeedListError, match="Feed 2 needs a base URL"):
        open_source(spark, str(feeds_csv))


def test_total_request_is_retried_after_timeout(spark, tmp_path):
    def transport(request, timeout):
        attempts_path = tmp_path / str(request["by_country"])
        with attempts_path.open("a") as attempts_file:
            attempts_file.write("x")
        if request["by_country"] is None and attempts_path.read_text() == "x":
            raise TimeoutError
        return 200, '{"total": 3}'

    feeds_df = make_df(
        spark, "feed_id bigint, base_url string", [(1, "https://feed.example")]
    )
    source = LiveSource(
        feeds_df, day(1), transport=transport, total_retry_pauses=(0, 0)
    )
    requests_df = make_df(
        spark,
        "feed_id bigint, load_date date, by_country string",
        [(1, day(1), None), (1, day(1), "A")],
    )
    assert rows(source.totals(requests_df), "by_country", "status") == [
        (None, 200),
        ("A", 200),
    ]
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "None": "xx",
        "A": "x",
    }


def test_pages_skipped_after_ban_do_not_consume_attempts(spark, tmp_path):
    def ingest(page_status):
        def transport(request, timeout):
            return (page_status, "[]") if "page" in request else (200, '{"total": 499}')

        feeds_df = make_df(
            spark, "feed_id bigint, base_url string", [(1, "https://feed.example")]
        )
        policy = HttpPolicy(
            throttle_pause_seconds=0, max_pauses=1, lanes_per_feed=1, threads_per_task=1
        )
        bronze = Bronze(
            spark,
            LiveSource(feeds_df, day(1), policy, transport),
            str(tmp_path),
            RetryPolicy(attempts=1),
        )
        bronze.ingest()
        return rows(bronze.store.failed_pages().groupBy("error").count())

    assert ingest(403) == [("http_status", 2), ("not_sent", 8)]
    assert ingest(200) == [("http_status", 2)]
