"""Record cleaning and schema conformance. Each operator is a single projection or filter."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lauter.functions.geo import is_valid_coordinate
from lauter.functions.text import to_number, trim_to_null
from lauter.model import COORDINATES, PLACE_FIELDS
from lauter.operators.keyed import latest_by_key


def clean_columns(
    df: DataFrame, trim: Sequence[str] = (), numbers: Sequence[str] = ()
) -> DataFrame:
    """Trim the ``trim`` columns and parse the ``numbers`` columns as doubles, keeping all rows and other columns."""
    return df.withColumns(
        {name: trim_to_null(name) for name in trim}
        | {name: to_number(name) for name in numbers}
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Apply silver-layer cleaning to the place and coordinate columns present in ``records``."""
    existing_cols = set(records.columns)
    return clean_columns(
        records,
        trim=[name for name in PLACE_FIELDS if name in existing_cols],
        numbers=[name for name in COORDINATES if name in existing_cols],
    )


def clean_geolocated_records(records: DataFrame) -> DataFrame:
    """Clean raw records and keep those with valid coordinates."""
    return clean_records(records).where(is_valid_coordinate())


def drop_missing_ids(records: DataFrame) -> DataFrame:
    """Drop records with a null id."""
    return records.where(col("id").isNotNull())


def current_listings(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate an export by id, keeping the raw ``fields`` of the latest record."""
    valid_records = drop_missing_ids(records).select("id", "record_no", *fields)
    return latest_by_key(valid_records, ["id"], ["record_no"]).drop("record_no")


def conform_to_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns, then reorder and cast them to match ``schema``. Missing columns become typed nulls."""
    renamed = df.withColumnsRenamed(dict(renames or {}))
    existing_cols = set(renamed.columns)
    return renamed.select(
        [
            (col(f.name) if f.name in existing_cols else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )
