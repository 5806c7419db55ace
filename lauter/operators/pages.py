"""Pagination: plan page requests from record totals and extract records from page responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    least,
    lit,
    posexplode,
    sequence,
    zip_with,
)

from lauter.functions.columns import let
from lauter.functions.json import quote_floats, unquote_fields
from lauter.functions.responses import (
    PAGE_SIZE,
    parse_items_if_valid,
    page_error,
    parse_page_items,
    required_page_count,
    record_count,
    parse_total,
)
from lauter.model import LOAD_KEYS, PAGE_KEYS, RESPONSE_KEYS
from lauter.operators.keyed import earliest_by_key, latest_by_key

_PAGES_PER_RANGE = 1_000


def load_sizes(totals: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return ``total`` and ``pages_planned`` for each load with a valid feed-wide total in ``totals``."""
    feed_totals = (
        totals.where(col("by_country").isNull())
        .groupBy(LOAD_KEYS)
        .agg(F.max(parse_total()).alias("total"))
    )
    return feed_totals.dropna().withColumn(
        "pages_planned", required_page_count(col("total"), page_size)
    )


def plan_pages(sizes: DataFrame) -> DataFrame:
    """Return one row per page to request. Large loads are split into page ranges and expanded in parallel."""
    last_page = col("pages_planned").cast("int")
    range_starts = explode(sequence(lit(1), last_page, lit(_PAGES_PER_RANGE)))
    ranges = sizes.select(
        *LOAD_KEYS, "pages_planned", range_starts.alias("start")
    ).repartition(*LOAD_KEYS, "start")
    pages = sequence("start", least(col("start") + (_PAGES_PER_RANGE - 1), last_page))
    return ranges.select(*LOAD_KEYS, explode(pages).alias("page"))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``records``, the record count of a valid response, and ``error``, the failure reason of an invalid one."""
    return responses.withColumn("records", record_count()).withColumn(
        "error", page_error(col("records"))
    )


def response_outcomes(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the outcome of each distinct response. Bodies are validated map-side and never shuffled."""
    return (
        with_outcome(responses)
        .select(*RESPONSE_KEYS, "records", "error", *extra_cols)
        .distinct()
    )


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each page's latest ``attempt`` with its ``records`` or ``error``, given ``with_outcome`` output."""
    return latest_by_key(
        outcomes.select(*RESPONSE_KEYS, "records", "error"), PAGE_KEYS, ["attempt"]
    )


def find_unfetched_pages(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the ``pages`` with no valid latest response, with their ``attempt`` and ``error`` (or 0 and 'not_sent')."""
    missing = pages.join(latest_outcomes(outcomes), PAGE_KEYS, "left").where(
        col("records").isNull()
    )
    return missing.select(*RESPONSE_KEYS, "error").fillna(
        {"attempt": 0, "error": "not_sent"}
    )


def first_valid_response_records(
    responses: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return ``pos``, ``id`` and ``fields`` for the records in each page's first valid response."""
    valid_items = explode(
        F.filter(array(parse_page_items(fields)), lambda items: items.isNotNull())
    )
    first_valid = earliest_by_key(
        responses.select(*RESPONSE_KEYS, valid_items.alias("items")),
        PAGE_KEYS,
        ["attempt"],
    )
    return first_valid.select(
        *PAGE_KEYS, posexplode("items").alias("pos", "item")
    ).select(*PAGE_KEYS, "pos", "item.*")


def explode_records(responses: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Explode valid responses to one row per record: response keys, ``pos``, ``id``, ``fields`` and JSON ``payload``."""

    def build_record(item: Column, payload: Column) -> Column:
        return unquote_fields(
            item.withField("payload", payload), ["id", *fields, "payload"]
        )

    def parse_records(body: Column) -> Column:
        return zip_with(
            parse_items_if_valid(body, ["id", *fields]),
            from_json(body, "array<string>"),
            build_record,
        )

    records = let(quote_floats("body"), parse_records)
    return responses.select(
        *RESPONSE_KEYS, posexplode(records).alias("pos", "item")
    ).select(*RESPONSE_KEYS, "pos", "item.*")
