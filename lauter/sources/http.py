"""Rate-limited, concurrent HTTP requests from Spark tasks."""

import http.client
import threading
import time
import urllib.error
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lauter.functions.responses import THROTTLING_STATUSES

HttpResponse = tuple[int | None, str | None]
NO_RESPONSE = (None, None)

# Takes a request row with a ``url``, and a timeout in seconds. Raises OSError if there is no response.
Transport = Callable[[dict, float], HttpResponse]

# Tasks emit responses in batches of this size to limit the number of bodies held in memory.
_RESPONSES_PER_BATCH = 256


@dataclass(frozen=True)
class HttpPolicy:
    """Timeout, rate limit and concurrency settings for a single feed.

    Attributes:
        timeout_seconds: How long to wait for a response.
        requests_per_second: The rate limit across all executors.
        throttle_pause_seconds: How long a lane backs off after being throttled.
        max_pauses: Consecutive backoffs allowed before a lane assumes it is banned. Its remaining requests
            are not sent and stay pending. None means no limit.
        lanes_per_feed: The number of independent request shards (lanes), and thus the maximum tasks per feed.
        threads_per_task: The maximum number of in-flight requests per task.
    """

    timeout_seconds: float = 5.0
    requests_per_second: float = 20.0
    throttle_pause_seconds: float = 30.0
    max_pauses: int | None = 5
    lanes_per_feed: int = 4
    threads_per_task: int = 8


def http_get(request: dict, timeout: float) -> HttpResponse:
    """GET the request's ``url``. This is the default transport."""
    http_request = urllib.request.Request(
        request["url"], headers={"Accept": "application/json", "User-Agent": "lauter"}
    )
    try:
        response = urllib.request.urlopen(http_request, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


class RateLimiter:
    """Limits the request rate across threads, and makes all of them back off after a throttling response."""

    def __init__(self, policy: HttpPolicy, transport: Transport):
        self._policy = policy
        self._transport = transport
        self._lock = threading.Lock()
        self._next_start = self._paused_until = 0.0
        self._pauses_in_a_row = 0

    def send(self, request: dict) -> HttpResponse | None:
        """Send a request once the rate limit allows. Return None if ``max_pauses`` is exceeded first."""
        if not self._await_turn():
            return None
        try:
            status, body = self._transport(request, self._policy.timeout_seconds)
        except (
            OSError,
            ValueError,
            http.client.HTTPException,
        ):  # A redirect to an invalid URL raises ValueError.
            return NO_RESPONSE
        self._react_to(status)
        return status, body

    def _await_turn(self) -> bool:
        """Block until the next request may start. Return False if ``max_pauses`` is exceeded."""
        while True:
            with self._lock:
                if (
                    self._policy.max_pauses is not None
                    and self._pauses_in_a_row > self._policy.max_pauses
                ):
                    return False
                now = time.monotonic()
                delay = max(self._next_start, self._paused_until) - now
                if delay <= 0:
                    self._next_start = (
                        now
                        + self._policy.lanes_per_feed / self._policy.requests_per_second
                    )
                    return True
            time.sleep(delay)

    def _react_to(self, status: int) -> None:
        with self._lock:
            now = time.monotonic()
            if status not in THROTTLING_STATUSES:
                self._pauses_in_a_row = 0
            elif now >= self._paused_until:
                # Throttled requests that were already in flight count as part of the same backoff.
                self._pauses_in_a_row += 1
                self._paused_until = now + self._policy.throttle_pause_seconds


def send_requests(
    requests: DataFrame, policy: HttpPolicy, transport: Transport = http_get
) -> DataFrame:
    """Request each row's ``url`` and return the rows with ``status`` and ``body``, both null if there is no response.

    Requests that were not sent because their lane is banned are omitted.

    Each feed's requests are hash-partitioned into ``lanes_per_feed`` lanes that split the rate limit evenly,
    so tasks need no coordination and parallelism scales with the number of feeds. Every action on the
    result resends the requests, so materialize it before reusing it.
    """
    passthrough_fields = [
        field
        for field in requests.schema
        if field.name not in ("url", "status", "body")
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    schema = (
        StructType(passthrough_fields).add("status", "integer").add("body", "string")
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limiters = defaultdict(lambda: RateLimiter(policy, transport))
        with ThreadPoolExecutor(policy.threads_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                    rows = chunk.to_pylist()
                    responses = list(
                        pool.map(
                            RateLimiter.send,
                            [limiters[row["feed_id"], row["lane"]] for row in rows],
                            rows,
                        )
                    )
                    statuses, bodies = zip(
                        *(response or NO_RESPONSE for response in responses)
                    )
                    output_batch = chunk.select(passthrough_cols).append_column(
                        "status", pa.array(statuses, pa.int32())
                    )
                    output_batch = output_batch.append_column(
                        "body", pa.array(bodies, pa.string())
                    )
                    yield output_batch.filter(
                        [response is not None for response in responses]
                    )

    # Requests are small but slow, so base the partition count on cores rather than data size.
    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    sharded = requests.withColumn(
        "lane", pmod(xxhash64("url"), lit(policy.lanes_per_feed))
    )
    interleaved = sharded.repartition(
        num_partitions, "feed_id", "lane"
    ).sortWithinPartitions(F.hash("url"))
    return interleaved.mapInArrow(fetch_partition, schema)
