"""Feed API protocol: request paths and response validation.

Response expressions read the ``status`` (null if no response was received) and ``body`` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    floor,
    forall,
    format_string,
    lit,
    regexp_extract,
    transform,
    url_encode,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from lauter.functions.columns import ColumnOrName, let
from lauter.functions.json import (
    extract_fields,
    parse_strict,
    quote_floats,
    string_schema,
    unquote_fields,
)

# Feed page size and request paths, relative to the base URL.
PAGE_SIZE = 50
PAGE_PATH = "breweries?page="
TOTAL_PATH = "breweries/meta"
COUNTRY_FILTER = "?by_country="

THROTTLING_STATUSES = [403, 429]


def page_request(page: ColumnOrName) -> Column:
    """Build the request path for a 1-based page number."""
    return format_string(PAGE_PATH + "%d", page)


def total_request(country: ColumnOrName) -> Column:
    """Build the request path for a country's record count, or for the feed total if ``country`` is null."""
    return concat_ws(COUNTRY_FILTER, lit(TOTAL_PATH), url_encode(country))


def required_page_count(total: Column, page_size: int = PAGE_SIZE) -> Column:
    """Return the page count for ``total`` records, including a final partial or empty page that ends pagination."""
    return floor(total / page_size) + 1


def is_success_status() -> Column:
    """Check whether the status is 2xx; null if there was no response."""
    return col("status").between(200, 299)


def parse_total() -> Column:
    """Parse the record count from a 2xx response. The ``total`` field must be 1 to 9 digits, optionally quoted."""
    digits = regexp_extract(
        extract_fields("body", ["total"])["total"], r"\A([0-9]{1,9})\z", 1
    )
    return when(is_success_status(), digits.try_cast("bigint"))


def parse_page_items(fields: Sequence[str] = ()) -> Column:
    """Parse ``id`` and ``fields`` from each record in a response; null if the response is invalid.

    A valid response has a 2xx status and a JSON array body in which every element is an object with a non-null id.
    """
    names = ["id", *fields]
    return transform(
        parse_items_if_valid(quote_floats("body"), names),
        lambda item: unquote_fields(item, names),
    )


def parse_items_if_valid(body: ColumnOrName, names: Sequence[str]) -> Column:
    """Parse the named fields, which must include ``id``, from each record; null if the response is invalid."""
    items = parse_strict(body, ArrayType(string_schema(names)))
    valid_items = let(
        items,
        lambda parsed: when(
            forall(parsed, lambda item: item["id"].isNotNull()), parsed
        ),
    )
    return when(is_success_status(), valid_items)


def record_count() -> Column:
    """Count the records in a response; null if the response is invalid."""
    return array_size(parse_items_if_valid("body", ["id"]))


def page_error(num_records: Column) -> Column:
    """Return the error code for a response, given its ``record_count``; null if the response is valid."""
    return (
        when(num_records.isNotNull(), None)
        .when(col("status").isNull(), "no_answer")
        .when(~is_success_status(), "http_status")
        .when(parse_strict("body", ArrayType(StringType())).isNull(), "not_array")
        .otherwise("bad_record")
    )
