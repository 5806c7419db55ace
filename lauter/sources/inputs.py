"""Input tables and their declared schemas. Each is stored as ``NAME.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from lauter.model import RECORD_FIELDS

_PAGE_RESPONSE_SCHEMA = (
    "feed_id bigint, load_date date, page int, attempt int, fetched_at timestamp_ntz, "
    "elapsed_ms int, status int, body string"
)

SCHEMAS = {
    "api_pages": _PAGE_RESPONSE_SCHEMA,
    "api_refetches": _PAGE_RESPONSE_SCHEMA,
    "api_totals": (
        "feed_id bigint, load_date date, by_country string, fetched_at timestamp_ntz, status int, body string"
    ),
    "bronze_objects": "object_key string, written_at timestamp_ntz, payload string",
    "brewery_records": "record_no bigint, "
    + ", ".join(f"{name} string" for name in RECORD_FIELDS),
    "brewery_loads": (
        "delivery_no bigint, load_date date, received_at timestamp_ntz, id string, name string, "
        "brewery_type string, city string, state string, country string, latitude string, longitude string"
    ),
    "removal_requests": "removal_id bigint, requested_at timestamp_ntz, id string, reason string",
    "dashboard_requests": (
        "request_id bigint, requested_at timestamp_ntz, as_of date, country string, state string, "
        "city string, brewery_type string"
    ),
    "country_bounds": "box_id bigint, country string, min_lat double, max_lat double, min_lon double, max_lon double",
    "state_outlines": "outline_id bigint, country string, state string, ring array<struct<lon: double, lat: double>>",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
