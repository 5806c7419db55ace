"""Schema drift and schema evolution reports for raw documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    map_keys,
    struct,
    to_date,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from lauter.functions.columns import let, quoted_col
from lauter.functions.json import parse_object
from lauter.model import RECORD_FIELDS
from lauter.operators.json_schema import JSON_KIND, JSON_NAME, find_type_mismatches


def detect_schema_drift(objects: DataFrame) -> DataFrame:
    """Count objects that deviate from the declared schema per write date, issue and field, with an example key."""

    def find_issues(fields: Column) -> Column:
        def tag_fields(issue: str, names: Column) -> Column:
            return transform(
                names,
                lambda name: struct(lit(issue).alias("issue"), name.alias("field")),
            )

        expected_fields = lit(RECORD_FIELDS)
        actual_fields = map_keys(fields)
        field_issues = concat(
            tag_fields("unknown", array_except(actual_fields, expected_fields)),
            tag_fields("missing", array_except(expected_fields, actual_fields)),
            tag_fields("wrong_type", find_type_mismatches(fields)),
        )
        return coalesce(
            field_issues, tag_fields("unparsed", array(lit(None).cast("string")))
        )

    written_on = to_date("written_at").alias("written_on")
    issues = objects.select(
        "object_key", written_on, inline(let(parse_object("payload"), find_issues))
    )
    grouped = issues.groupBy("written_on", "issue", "field")
    return grouped.agg(
        count("*").alias("objects"), F.min("object_key").alias("example_key")
    )


def compare_schemas(old_schema: StructType, df: DataFrame) -> DataFrame:
    """Compare a table of parsed documents with its previous schema, and count each column's non-null values."""

    def index_by_json_name(schema: StructType) -> dict[str, StructField]:
        return {
            field.metadata[JSON_NAME]: field
            for field in schema
            if JSON_NAME in field.metadata
        }

    old_fields = index_by_json_name(old_schema)
    new_fields = index_by_json_name(df.schema)
    field_stats = [
        struct(
            lit(name),
            lit(
                old_fields[name].metadata.get(JSON_KIND, "string")
                if name in old_fields
                else None
            ).cast("string"),
            lit(
                new_fields[name].metadata.get(JSON_KIND, "string")
                if name in new_fields
                else None
            ).cast("string"),
            (
                count(quoted_col(new_fields[name].name))
                if name in new_fields
                else lit(None).cast("bigint")
            ),
        )
        for name in old_fields | new_fields
    ]
    stats_array = array(*field_stats).cast(
        "array<struct<field: string, old_kind: string, new_kind: string, filled: bigint>>"
    )
    change = (
        when(col("old_kind").isNull(), "added")
        .when(col("new_kind").isNull(), "dropped")
        .when(col("old_kind") != col("new_kind"), "retyped")
        .otherwise("kept")
    )
    stats_df = df.agg(stats_array.alias("columns")).select(inline("columns"))
    return stats_df.select(
        "field", "old_kind", "new_kind", change.alias("change"), "filled"
    )
