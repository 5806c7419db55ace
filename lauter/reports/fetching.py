"""API fetch reports: coverage, retries, overlaps, completeness, latency and throttling."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lit,
    transform,
    trim,
    when,
)

from lauter.functions.responses import (
    THROTTLING_STATUSES,
    parse_page_items,
    page_request,
    parse_total,
)
from lauter.functions.text import trim_to_null
from lauter.model import LOAD_KEYS, PAGE_KEYS, RESPONSE_KEYS
from lauter.operators.gates import reconcile_counts
from lauter.operators.keyed import latest_by_key
from lauter.operators.pages import (
    first_valid_response_records,
    load_sizes,
    response_outcomes,
    plan_pages,
)
from lauter.operators.ranking import exact_percentiles
from lauter.operators.rollup import count_by


def compute_plan_coverage(totals: DataFrame, responses: DataFrame) -> DataFrame:
    """Return every planned or attempted page with its ``request`` and number of recorded ``attempts``."""
    planned = plan_pages(load_sizes(totals)).withColumn("planned", lit(True))
    attempt_counts = responses.groupBy(PAGE_KEYS).agg(
        count_distinct("attempt").alias("attempts")
    )
    pages = planned.join(attempt_counts, PAGE_KEYS, "full").fillna(
        {"planned": False, "attempts": 0}
    )
    return pages.select(
        *PAGE_KEYS, page_request("page").alias("request"), "planned", "attempts"
    )


def get_retry_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Return the retry outcome of each page that initially failed, given a fetch log of two attempts."""

    def get_attempt_value(attempt: int, name: str) -> Column:
        return F.max(when(col("attempt") == attempt, col(name)))

    failed_or_retried = fetch_log.where(
        col("error").isNotNull() | (col("attempt") == 2)
    )
    return failed_or_retried.groupBy(PAGE_KEYS).agg(
        get_attempt_value(1, "error").alias("first_error"),
        get_attempt_value(2, "error").alias("retry_error"),
        get_attempt_value(2, "error").isNull().alias("recovered"),
        get_attempt_value(2, "records").alias("records"),
    )


def extract_delivered_countries(responses: DataFrame) -> DataFrame:
    """Return one (feed_id, load_date, by_country) row per distinct trimmed country in each valid response."""
    countries = array_distinct(
        transform(
            parse_page_items(["country"]), lambda item: trim_to_null(item["country"])
        )
    )
    return responses.select(*LOAD_KEYS, explode(countries).alias("by_country")).dropna()


def reconcile_loads(
    responses: DataFrame, totals: DataFrame, max_attempts: int = 2
) -> DataFrame:
    """Reconcile the records each load fetched within ``max_attempts`` against the source's totals per country."""
    fetched = first_valid_response_records(
        responses.where(col("attempt").between(1, max_attempts)), ["country"]
    )
    records = latest_by_key(fetched, ["id", *LOAD_KEYS], ["page", "pos"]).withColumn(
        "country", trim("country")
    )
    keys = [*LOAD_KEYS, "country"]
    expected = totals.withColumnRenamed("by_country", "country").where(
        col("country").isNotNull()
    )
    expected = (
        expected.groupBy(keys).agg(F.max(parse_total()).alias("expected")).dropna()
    )
    return reconcile_counts(count_by(records, keys, name="actual"), expected, keys)


def find_page_overlaps(responses: DataFrame) -> DataFrame:
    """Find ids duplicated within a load, with their first and last pages and whether their types differ."""
    brewery_type = col("brewery_type")
    is_partly_null = count(brewery_type).between(1, count("*") - 1)
    grouped = first_valid_response_records(responses, ["brewery_type"]).groupBy(
        "id", *LOAD_KEYS
    )
    id_stats = grouped.agg(
        count("*").alias("deliveries"),
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
        (is_partly_null | ~F.min(brewery_type).eqNullSafe(F.max(brewery_type))).alias(
            "type_differs"
        ),
    )
    return id_stats.where("deliveries > 1").select(
        *LOAD_KEYS, "id", "deliveries", "first_page", "last_page", "type_differs"
    )


def summarize_fetch_health(responses: DataFrame) -> DataFrame:
    """Report response counts by outcome, records fetched and exact p50/p95 latency per load date and attempt."""
    keys = ["load_date", "attempt"]
    error = col("error")
    is_throttled = col("status").isin(THROTTLING_STATUSES)
    counts = (
        response_outcomes(responses, "status")
        .groupBy(keys)
        .agg(
            count("*").alias("responses"),
            count_if(error.isNull()).alias("good"),
            count_if(error == "no_answer").alias("timeouts"),
            count_if(is_throttled).alias("throttled"),
            count_if((error == "http_status") & ~is_throttled).alias("http_errors"),
            count_if(error.isin("not_array", "bad_record")).alias("bad_bodies"),
            coalesce(F.sum("records"), lit(0)).alias("records"),
        )
    )
    latencies = responses.select(*RESPONSE_KEYS, "elapsed_ms").distinct()
    percentiles = exact_percentiles(
        latencies, keys, "elapsed_ms", {"p50_ms": 50, "p95_ms": 95}, band_widths=[2**16]
    )
    return counts.join(percentiles.drop("n"), keys, "left")


def throttle_episodes(responses: DataFrame, gap_seconds: int = 120) -> DataFrame:
    """Sessionize each feed's throttled responses into episodes with gaps of at most ``gap_seconds``.

    Responses are first aggregated into time slots of ``gap_seconds``. A slot cannot span two episodes, so the
    window that merges slots processes one row per slot, regardless of how many requests were throttled.
    """
    fetched_at = col("fetched_at")
    slot = floor(
        (fetched_at - expr("TIMESTAMP_NTZ '0001-01-01'")).cast("bigint") / gap_seconds
    )
    throttled = responses.where(col("status").isin(THROTTLING_STATUSES))
    throttle_events = throttled.select(
        *RESPONSE_KEYS, fetched_at, "status", slot.alias("slot")
    ).distinct()

    slots = throttle_events.groupBy("feed_id", "slot").agg(
        F.min(fetched_at).alias("first"), F.max(fetched_at).alias("last")
    )
    feed_window = Window.partitionBy("feed_id").orderBy("slot")
    is_new_episode = col("first") - lag("last").over(feed_window) > lit(
        datetime.timedelta(seconds=gap_seconds)
    )
    slots = slots.withColumn("starts_anew", is_new_episode).withColumn(
        "episode", count_if("starts_anew").over(feed_window)
    )

    episodes = throttle_events.join(slots, ["feed_id", "slot"]).groupBy(
        "feed_id", "episode"
    )
    return episodes.agg(
        F.min(fetched_at).alias("started_at"),
        F.max(fetched_at).alias("ended_at"),
        count("*").alias("responses"),
        count_distinct("load_date", "page").alias("pages"),
        bool_or(col("status") == 403).alias("banned"),
    ).drop("episode")
