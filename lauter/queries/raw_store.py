"""Queries that modify the raw JSON document store or inspect its schema."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    json_object_keys,
    lit,
    size,
    to_date,
    to_json,
    when,
)

from lauter.functions.columns import quoted_col
from lauter.functions.json import extract_fields, string_schema, to_json_document
from lauter.functions.responses import total_request
from lauter.functions.text import object_key, trim_to_null
from lauter.model import COORDINATES, RECORD_FIELDS
from lauter.operators.clean import clean_columns
from lauter.operators.json_schema import field_census, infer_schema, parse_documents
from lauter.plans.object_store import ObjectStore, to_documents
from lauter.reports.schemas import compare_schemas, detect_schema_drift
from lauter.sources.files import new_work_folder
from lauter.sources.inputs import read_input
from lauter.sources.json_folder import JsonFolder
from lauter.sources.tables import PathTable

SCHEMA_CHANGE_DAY = datetime.date(2025, 2, 15)


def _create_object_store(spark: SparkSession, data_dir: str) -> ObjectStore:
    return ObjectStore(
        spark,
        new_work_folder(spark, "objects"),
        initial=read_input(spark, data_dir, "bronze_objects"),
    )


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads into the raw store, and report whether each object was inserted, replaced or kept.

    The latest record for each id replaces the entire document. Objects absent from all loads keep their payload.
    """
    store = _create_object_store(spark, data_dir)
    existing_keys = store.read().select("object_key", lit(True).alias("existed"))
    store.merge(read_input(spark, data_dir, "brewery_loads"))
    record = extract_fields("payload", ["name", "brewery_type", "city"])
    merged = (
        store.read()
        .select("object_key", "load_date", record.alias("record"))
        .join(existing_keys, "object_key", "left")
    )
    action = (
        when(col("load_date").isNull(), "kept")
        .when(col("existed"), "replaced")
        .otherwise("inserted")
    )
    return merged.select("object_key", action.alias("action"), "load_date", "record.*")


def bronze_delete_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested ids from the raw store, and return the remaining objects.

    Ids must match exactly, including case and whitespace. Remaining payloads are unchanged, even if malformed.
    """
    store = _create_object_store(spark, data_dir)
    store.delete(read_input(spark, data_dir, "removal_requests"))
    return store.read().select("object_key", "payload")


def bronze_prune_vanished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return stale objects missing from the latest load, which would otherwise inflate counts.

    Each row includes the last load that contained the object, if any, and its last write date. If there are no
    loads, nothing is deleted.
    """
    return _create_object_store(spark, data_dir).prune(
        read_input(spark, data_dir, "brewery_loads")
    )


def raw_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an export as a folder of JSON documents, one per id, and read them back.

    Records are deduplicated by id, keeping the latest. All twelve fields are written, including nulls, and strings
    round-trip unchanged.
    """
    folder = JsonFolder(spark, new_work_folder(spark, "documents"))
    folder.replace(to_documents(read_input(spark, data_dir, "brewery_records")))
    record = extract_fields(
        "payload", ["id", "name", "brewery_type", "city", "latitude"]
    )
    parsed = folder.read().withColumn("record", record)
    field_count = size(json_object_keys("payload")).alias("field_count")
    return parsed.select(
        object_key("record.id").alias("object_key"), "payload", field_count, "record.*"
    ).drop("id")


def records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each export record to JSON, preserving null fields."""
    records = read_input(spark, data_dir, "brewery_records")
    return records.select("record_no", to_json_document(RECORD_FIELDS).alias("payload"))


def format_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each record's raw store object key and the API request for its control total."""
    request = total_request(trim_to_null("country"))
    records = read_input(spark, data_dir, "brewery_records")
    return records.select(
        "record_no", object_key("id").alias("object_key"), request.alias("request")
    )


def json_extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the record fields from each stored document, casting coordinates to double.

    All fields are null if the payload is not a JSON object.
    """
    objects = read_input(spark, data_dir, "bronze_objects")
    return clean_columns(
        parse_documents(objects, string_schema(RECORD_FIELDS), keep=["object_key"]),
        numbers=COORDINATES,
    )


def json_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored document with the inferred schema, serializing nested columns as JSON."""
    objects = read_input(spark, data_dir, "bronze_objects")
    parsed = parse_documents(objects, infer_schema(objects), keep=["object_key"])
    nested_cols = [
        name
        for name, dtype in parsed.dtypes
        if dtype.startswith(("array", "struct", "map"))
    ]
    return parsed.withColumns({name: to_json(quoted_col(name)) for name in nested_cols})


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the raw store's schema, reporting each field's type and how often it is populated.

    Mixed-type and all-null fields are inferred as 'string'. A mix of integers and floating-point numbers widens to
    'double'.
    """
    return field_census(read_input(spark, data_dir, "bronze_objects")).drop("shape")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drift between the stored documents and the declared schema.

    An issue is an 'unknown', 'missing' or 'wrong_type' field, or an 'unparsed' document. Each includes an example
    object.
    """
    return detect_schema_drift(read_input(spark, data_dir, "bronze_objects"))


def table_schema_overwrite(
    spark: SparkSession, data_dir: str, day: datetime.date = SCHEMA_CHANGE_DAY
) -> DataFrame:
    """Overwrite a table of documents written before ``day`` with the later documents, and compare the schemas.

    Shows how a refresh with an inferred schema would affect downstream readers: each column is 'added', 'dropped',
    'retyped' or 'kept'.
    """
    table = PathTable(spark, new_work_folder(spark, "table"))

    def overwrite_and_read(documents: DataFrame) -> DataFrame:
        table.replace(
            parse_documents(
                documents,
                infer_schema(documents),
                keep=["object_key"],
                objects_only=True,
            )
        )
        return table.read()

    objects = read_input(spark, data_dir, "bronze_objects")
    is_before_cutoff = to_date("written_at") < day
    old_schema = overwrite_and_read(objects.where(is_before_cutoff)).schema
    return compare_schemas(
        old_schema, overwrite_and_read(objects.where(~is_before_cutoff))
    )
