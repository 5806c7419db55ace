"""Silver layer: parse raw JSON documents into a cleaned table partitioned by location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    is_variant_null,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lauter.functions.columns import let
from lauter.functions.json import parse_object, string_schema
from lauter.model import RECORD_FIELDS
from lauter.operators.clean import clean_records
from lauter.operators.joins import broadcast_if_small, join_null_safe
from lauter.operators.json_schema import (
    MAX_COLUMNS,
    infer_schema,
    parse_documents,
    find_type_mismatches,
)
from lauter.sources.files import materialize
from lauter.sources.tables import CatalogTable, PathTable
from lauter.sources.versions import PublishedTable

Table = PublishedTable | PathTable | CatalogTable


def refresh_silver(
    documents: DataFrame,
    silver: Table,
    keep: Sequence[str] = (),
    schema: StructType | None = None,
    max_columns: int = MAX_COLUMNS,
) -> None:
    """Overwrite ``silver`` with one cleaned row per ``payload``, passing through the columns in ``keep``.

    Providing ``schema`` skips the inference pass. Otherwise, every field found in any document becomes a column,
    provided there are at most ``max_columns`` undeclared fields. The declared record fields are always included
    and read as strings, so an unexpected numeric value cannot change their type.
    """
    if schema is None:
        schema = infer_schema(documents, RECORD_FIELDS, max_columns)
    fields = [
        *string_schema(RECORD_FIELDS),
        *(field for field in schema if field.name not in RECORD_FIELDS),
    ]
    silver.replace(clean_records(parse_documents(documents, StructType(fields), keep)))


def refresh_silver_validated(
    objects: DataFrame,
    silver: Table,
    quarantine: Table,
    keep: Sequence[str] = ("object_key",),
) -> None:
    """Overwrite ``silver`` with the ``objects`` that pass schema validation, and ``quarantine`` with the rest.

    Objects are identified by ``object_key``. Silver contains only the declared columns and those in ``keep``.
    Rejected payloads are quarantined unchanged, along with the rejection reason.
    """
    quarantine.replace(validate(objects).where(col("outcome") != "accepted"))
    accepted = objects.join(quarantine.read(), "object_key", "left_anti")
    refresh_silver(accepted, silver, keep, schema=string_schema(RECORD_FIELDS))


def validate(objects: DataFrame) -> DataFrame:
    """Add each payload's schema validation ``outcome`` and, for 'wrong_type', the first ``bad_field``."""

    def build_result(outcome: str, bad_field: Column | None = None) -> Column:
        return struct(
            lit(outcome).alias("outcome"),
            lit(bad_field).cast("string").alias("bad_field"),
        )

    def validate_fields(fields: Column) -> Column:
        bad_field = get(find_type_mismatches(fields), 0)
        return (
            when(fields.isNull(), build_result("unparsed"))
            .when(
                fields["id"].isNull() | is_variant_null(fields["id"]),
                build_result("no_id"),
            )
            .when(bad_field.isNotNull(), build_result("wrong_type", bad_field))
            .otherwise(build_result("accepted"))
        )

    # Emit the result through a generator so that downstream filters do not re-evaluate it.
    return objects.select(
        "*", inline(array(let(parse_object("payload"), validate_fields)))
    )


def merge_into_silver(snapshot: DataFrame, silver: CatalogTable) -> DataFrame:
    """Sync ``silver`` to a cleaned ``snapshot`` with unique ids, rewriting only the changed partitions.

    Returns ``inserted``, ``updated`` and ``deleted`` counts per partition. The diff is computed against the
    table's current state, so rerunning an interrupted merge completes it.
    """
    partition_cols = list(silver.partition_by)
    row_struct = struct(
        [name for name in snapshot.columns if name not in partition_cols]
    )
    old, new = col("old"), col("new")
    joined = join_null_safe(
        silver.read().select("id", *partition_cols, row_struct.alias("old")),
        snapshot.select("id", *partition_cols, row_struct.alias("new")),
        ["id", *partition_cols],
        "full",
    )
    change_counts = materialize(
        joined.groupBy(partition_cols).agg(
            count_if(old.isNull()).alias("inserted"),
            count_if(old != new).alias("updated"),
            count_if(new.isNull()).alias("deleted"),
            count(new).alias("remaining"),
        )
    )
    changed_partitions = change_counts.where("inserted + updated + deleted > 0")
    silver.replace_partitions(
        join_null_safe(
            snapshot,
            broadcast_if_small(changed_partitions),
            partition_cols,
            "left_semi",
        )
    )
    silver.drop_partitions(changed_partitions.where("remaining = 0"))
    return change_counts.drop("remaining")
