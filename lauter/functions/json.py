"""Strict JSON parsing and lossless JSON serialisation.

Spark's JSON functions are too permissive for a raw layer: they ignore text after the first value, accept
an object where an array is expected, return partial results for malformed documents, and round numbers.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    map_from_entries,
    parse_json,
    regexp_replace,
    replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    translate,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lauter.functions.columns import ColumnOrName, to_column, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Generated randomly so that it does not collide with document content. It never appears in final output.
SENTINEL = f"m{secrets.token_hex(8)}"

# Match a number with a fraction or exponent, along with all the text since the previous match.
_FLOAT_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
)
_NEXT_FLOAT_PATTERN = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_FLOAT_PATTERN})[\d-][\d.eE+-]*+)*+)({_FLOAT_PATTERN})'

# The precheck does not skip string literals, which makes it ten times faster at ruling out text without floats.
_FLOAT_PRECHECK_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"


def string_schema(names: Sequence[str]) -> StructType:
    """Build a schema that reads the named fields as strings. Non-string values are read as their JSON text."""
    return StructType([StructField(name, StringType()) for name in names])


def parse_strict(text: ColumnOrName, value_type: DataType) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON value of ``value_type``.

    The text is wrapped in an envelope that fails to parse if the input is truncated or has trailing content. The
    envelope is keyed by the random ``SENTINEL``, so the input cannot close it early or inject another.
    """
    envelope_schema = (
        StructType()
        .add(SENTINEL, MapType(StringType(), ArrayType(value_type)))
        .add("corrupt", "string")
    )
    envelope = concat(
        lit(f'{{"{SENTINEL}":{{"value":['), text, lit(f'],"{SENTINEL}":[]}}}}')
    )

    def extract_single_value(parsed: Column) -> Column:
        is_valid = (
            (size(parsed[SENTINEL]) == 2)
            & parsed[SENTINEL][SENTINEL].isNotNull()
            & parsed["corrupt"].isNull()
        )
        return when(
            is_valid & (size(parsed[SENTINEL]["value"]) == 1),
            parsed[SENTINEL]["value"][0],
        )

    return let(
        from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS), extract_single_value
    )


def quote_floats(text: ColumnOrName) -> Column:
    """Wrap floats in sentinel-delimited strings so parsing cannot round them. Malformed JSON stays malformed."""
    quoted = regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{SENTINEL}$2{SENTINEL}"')
    return when(to_column(text).rlike(_FLOAT_PRECHECK_PATTERN), quoted).otherwise(
        to_column(text)
    )


def unquote_floats(text: Column) -> Column:
    """Undo ``quote_floats`` for a value that was parsed from its output as a string."""
    return when(
        text.contains(SENTINEL),
        regexp_replace(text, f'"?{SENTINEL}(.*?){SENTINEL}"?', "$1"),
    ).otherwise(text)


def unquote_fields(record: Column, names: Sequence[str]) -> Column:
    """Apply ``unquote_floats`` to each field of a struct parsed with ``string_schema``."""
    return when(
        record.isNotNull(),
        struct(*[unquote_floats(record[name]).alias(name) for name in names]),
    )


def extract_fields(text: ColumnOrName, names: Sequence[str]) -> Column:
    """Extract the named top-level fields as a struct of strings; null if ``text`` is not a JSON object."""
    return let(
        parse_strict(quote_floats(text), string_schema(names)),
        lambda record: unquote_fields(record, names),
    )


def is_object(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one JSON object. All object parsers are consistent with this check."""
    return parse_strict(text, string_schema(["id"])).isNotNull()


def parse_object(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of variants; null if ``text`` is not a JSON object.

    Duplicate keys keep their last value, as when parsing with a schema. Variants cannot represent a nested value
    with duplicate keys, so it is replaced by a placeholder of the same JSON type containing the field ``SENTINEL``.
    """

    def deduplicate_keys(entries: Column) -> Column:
        keys = reverse(entries["key"])
        deduplicated = F.filter(
            reverse(entries),
            lambda entry, i: array_position(keys, entry["key"]) == i + 1,
        )
        return map_from_entries(
            when(size(array_distinct(keys)) < size(entries), deduplicated).otherwise(
                entries
            )
        )

    entries = map_entries(parse_strict(text, MapType(StringType(), VariantType())))
    return let(
        coalesce(entries, _parse_entries_individually(to_column(text))),
        deduplicate_keys,
    )


def _parse_entries_individually(text: Column) -> Column:
    """Return a JSON object's entries, parsing each value separately."""

    def parse_entry(entry: Column, is_string: Column) -> Column:
        placeholder = when(
            entry["value"].startswith("["), f'[{{"{SENTINEL}":0}}]'
        ).otherwise(f'{{"{SENTINEL}":0}}')
        parsed = coalesce(
            try_parse_json(coalesce(entry["value"], lit("null"))),
            parse_json(placeholder),
        )
        return entry.withField(
            "value", when(is_string, entry["value"].cast("variant")).otherwise(parsed)
        )

    def parse_entries(flattened: Column) -> Column:
        entries = map_entries(parse_strict(text, MapType(StringType(), StringType())))
        return transform(
            entries,
            lambda entry, i: parse_entry(
                entry, variant_type(get(flattened, 2 * i + 1)) == "string"
            ),
        )

    # Strings and nested JSON look alike as text. Rewrite objects as key/value arrays so a variant can distinguish them.
    return let(
        try_parse_json(translate(text, "{:}", "[,]")).try_cast("array<variant>"),
        parse_entries,
    )


def variant_type(value: Column) -> Column:
    """Return a variant's type: 'string', 'long', 'double', 'boolean', 'array' or 'struct'; null for JSON null."""
    type_name = schema_of_variant(value)
    return (
        when(is_variant_null(value), None)
        .when(type_name == "STRING", "string")
        .when(type_name.startswith("OBJECT"), "struct")
        .when(type_name.startswith("ARRAY"), "array")
        .when(type_name == "BIGINT", "long")
        .when(type_name == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "double")
    )


def to_json_document(names: Sequence[str]) -> Column:
    """Serialise the named columns as a single-line JSON object, including null fields."""
    return to_json(struct(*names), {"ignoreNullFields": "false"})


def to_single_line(text: ColumnOrName) -> Column:
    """Replace line breaks with tabs. Both are whitespace between JSON tokens and illegal inside them."""
    return replace(replace(text, lit("\n"), lit("\t")), lit("\r"), lit("\t"))
