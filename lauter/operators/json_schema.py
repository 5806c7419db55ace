"""Schema inference, parsing and type validation for raw JSON documents.

All operators take a DataFrame with the JSON text in ``payload``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    every,
    explode_outer,
    from_json,
    lit,
    map_filter,
    map_keys,
    schema_of_variant_agg,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lauter.functions.json import (
    SENTINEL,
    parse_object,
    parse_strict,
    quote_floats,
    string_schema,
    unquote_floats,
    variant_type,
)
from lauter.model import COORDINATES, RECORD_FIELDS
from lauter.operators.joins import join_null_safe
from lauter.sources.files import materialize

# Default column limit for schema inference. Documents that use data as field names have no sensible tabular schema.
MAX_COLUMNS = 10_000

# Column metadata keys for the original JSON field name and inferred type, which the column cannot always preserve.
JSON_NAME = "json_name"
JSON_KIND = "json_kind"

# The value types that each field type accepts, narrowest first. A string field accepts any type.
_KINDS_HELD = {
    "long": ["long"],
    "double": ["long", "double"],
    "boolean": ["boolean"],
    "array": ["array"],
    "struct": ["struct"],
}

_SCALAR_TYPES = {
    "string": StringType(),
    "long": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}

# Mapping from variant schema types to table column types.
_STORED_AS = {
    "OBJECT<>": "MAP<STRING, STRING>",
    "OBJECT": "STRUCT",
    "VOID": "STRING",
    "VARIANT": "STRING",
}
_TYPE_OR_NAME = re.compile(r"`(?:[^`]|``)*`|\w+:|OBJECT<>|DECIMAL\(\d+,\d+\)|\w+")


class TooManyFieldsError(ValueError):
    """Raised when the number of distinct fields in the documents exceeds the column limit."""


def field_census(documents: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Profile the documents that are JSON objects, returning one row per top-level field.

    ``kind`` is the narrowest type that fits all values, ``present`` counts the objects containing the field,
    ``filled`` counts its non-null values, and ``shape`` is the merged schema of its nested values.
    """
    kind, value = col("kind"), col("value")
    entries = documents.select(
        F.explode(parse_object("payload")).alias("field", "value")
    )
    typed_entries = entries.where(~col("field").isin(*ignore)).withColumn(
        "kind", variant_type(value)
    )
    compatible_kinds = [
        when(every(kind.isin(accepted)), name) for name, accepted in _KINDS_HELD.items()
    ]
    return typed_entries.groupBy("field").agg(
        coalesce(*compatible_kinds, lit("string")).alias("kind"),
        count("*").alias("present"),
        count(kind).alias("filled"),
        schema_of_variant_agg(when(kind.isin("array", "struct"), value)).alias("shape"),
    )


def infer_schema(
    documents: DataFrame,
    string_fields: Sequence[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> StructType:
    """Infer the merged schema of all documents. ``string_fields`` are always included first, as strings.

    Raises ``TooManyFieldsError`` if there are more than ``max_columns`` other fields; no field is ever dropped.
    """
    fields = (
        field_census(documents, ignore=string_fields)
        .select("field", "kind", "shape")
        .orderBy("field")
    )
    field_rows = fields.take(max_columns + 1)
    if len(field_rows) > max_columns:
        raise TooManyFieldsError(
            f"The documents have over {max_columns} different fields; declare a schema instead"
        )
    schema = string_schema(string_fields)
    for name, kind, variant_schema in field_rows:
        schema.add(
            name,
            _SCALAR_TYPES.get(kind) or _nested_type(variant_schema),
            metadata={JSON_KIND: kind},
        )
    return schema


def too_wide(
    documents: DataFrame,
    key: str,
    string_fields: Sequence[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Return the ``key`` groups to exclude for ``infer_schema`` to succeed, with their field count in ``fields``.

    Groups are accepted in ascending order of field count while the union of their fields fits in ``max_columns``.
    """
    field_names = documents.select(
        key, F.explode(map_keys(parse_object("payload"))).alias("field")
    )
    group_fields = materialize(
        field_names.where(~col("field").isin(*string_fields)).distinct()
    )
    field_counts = group_fields.groupBy(key).agg(count("*").alias("fields"))
    sort_key = struct("fields", key)
    first_seen = (
        join_null_safe(group_fields, field_counts, [key])
        .groupBy("field")
        .agg(F.min(sort_key).alias("turn"))
    )
    cutoff = (
        first_seen.orderBy("turn")
        .limit(max_columns + 1)
        .offset(max_columns)
        .select("turn")
    )
    return field_counts.where(sort_key >= cutoff.scalar())


def _nested_type(variant_schema: str) -> DataType:
    """Convert a merged variant schema to a Spark type. If any value has duplicate keys, all stay JSON strings."""

    def to_storage_type(token: re.Match) -> str:
        return (
            "DOUBLE"
            if token[0].startswith("DECIMAL(")
            else _STORED_AS.get(token[0], token[0])
        )

    return (
        StringType()
        if SENTINEL in variant_schema
        else DataType.fromDDL(_TYPE_OR_NAME.sub(to_storage_type, variant_schema))
    )


def parse_documents(
    documents: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    objects_only: bool = False,
) -> DataFrame:
    """Parse batch or streaming documents into one column per ``schema`` field, passing through the ``keep`` columns.

    A payload that is not a JSON object yields null fields, or is dropped if ``objects_only`` is set. Fields are
    read as strings and cast individually, so a type mismatch nulls only that value. Column names are
    case-insensitive and JSON keys are not, so name collisions are resolved by appending underscores.
    """
    output_schema = _disambiguate_field_names(schema, keep)
    raw_record = parse_strict(
        quote_floats("payload"), string_schema(schema.names)
    ).cast(string_schema(output_schema.names))
    # Use explode to keep the rows that parse, because a filter would make Spark parse them twice.
    explode = F.explode if objects_only else explode_outer
    parsed = documents.select(
        *keep, explode(array_compact(array(raw_record))).alias("_record")
    )
    return parsed.select(
        *keep,
        *[_cast_field(col("_record"), *pair) for pair in zip(schema, output_schema)],
    )


def _cast_field(
    record: Column, source_field: StructField, target_field: StructField
) -> Column:
    value = unquote_floats(record[target_field.name])
    if not isinstance(source_field.dataType, AtomicType):
        value = from_json(
            value, source_field.dataType, {"columnNameOfCorruptRecord": SENTINEL}
        )
    return value.try_cast(target_field.dataType).alias(
        target_field.name, metadata=target_field.metadata
    )


def _disambiguate_field_names(
    data_type: DataType, reserved_names: Sequence[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {"", *(name.lower() for name in reserved_names)}
    renamed = StructType()
    for field in data_type:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        renamed.add(
            name,
            _disambiguate_field_names(field.dataType),
            metadata=field.metadata | {JSON_NAME: field.name},
        )
    return renamed


def find_type_mismatches(fields: Column) -> Column:
    """Return the sorted names of the fields in a ``parse_object`` map that do not match their declared type.

    Record fields are declared as strings; coordinates may also be numeric. Null matches any type.
    """

    def is_mismatch(name: Column, value: Column) -> Column:
        kind = variant_type(value)
        is_numeric_coordinate = name.isin(COORDINATES) & kind.isin(
            _KINDS_HELD["double"]
        )
        return (kind != "string") & name.isin(RECORD_FIELDS) & ~is_numeric_coordinate

    return sort_array(map_keys(map_filter(fields, is_mismatch)))
