"""Data quality reports for raw records: cleaning outcomes, completeness and duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    least,
    lit,
    trim,
    when,
    xxhash64,
)

from lauter.functions.columns import weighted_mode, concat_matching_names
from lauter.functions.text import normalise_unicode, to_number
from lauter.model import COORDINATES, PLACE_FIELDS, RECORD_FIELDS
from lauter.operators.clean import clean_columns, clean_records, drop_missing_ids
from lauter.operators.joins import join_null_safe
from lauter.operators.keyed import top_per_group
from lauter.operators.ranking import exact_percentiles
from lauter.sources.files import materialize


def _count_field_values(
    records: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Count ``rows`` per ``field`` and ``value``. Pre-aggregating keeps hot values from skewing later steps."""
    unpivoted = records.unpivot(list(keys), list(fields), "field", "value")
    return unpivoted.groupBy(*keys, "field", "value").agg(count("*").alias("rows"))


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))


def summarize_cleaning_outcomes(records: DataFrame) -> DataFrame:
    """Count raw values per field and cleaning outcome, with the most frequent value as an example."""
    value = col("value")
    outcome = (
        when(value.isNull(), "null")
        .when(
            col("field").isin(COORDINATES),
            when(to_number(value).isNull(), "lost").otherwise("parsed"),
        )
        .when(trim(value) == "", "emptied")
        .when(trim(value) != value, "trimmed")
        .otherwise("unchanged")
    )
    grouped = _count_field_values(records, [], PLACE_FIELDS + COORDINATES).groupBy(
        "field", outcome.alias("outcome")
    )
    return grouped.agg(
        F.sum("rows").alias("records"),
        count(value).alias("distinct_values"),
        weighted_mode(value, "rows").alias("example"),
    )


def profile_by_country(records: DataFrame) -> DataFrame:
    """Profile the other raw fields per cleaned country: null, blank and distinct counts, and maximum length."""
    fields = [name for name in RECORD_FIELDS if name != "country"]
    value_counts = _count_field_values(
        clean_columns(records, trim=["country"]), ["country"], fields
    )
    return value_counts.groupBy("country", "field").agg(
        F.sum("rows").alias("records"),
        _count_rows_where(col("value").isNull()).alias("nulls"),
        _count_rows_where(trim("value") == "").alias("blanks"),
        count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return duplicate ids with their number of distinct versions and the fields that differ between versions."""
    fields = [name for name in RECORD_FIELDS if name != "id"]
    duplicate_ids = (
        drop_missing_ids(records).groupBy("id").count().where(col("count") > 1)
    )
    duplicates = join_null_safe(
        drop_missing_ids(records), duplicate_ids, ["id"], "left_semi"
    )
    versions = duplicates.groupBy(RECORD_FIELDS).agg(
        count("*").alias("rows"), F.max("record_no").alias("last")
    )

    def has_conflicting_values(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return (F.min(name) != F.max(name)) | partly_null

    return versions.groupBy("id").agg(
        F.sum("rows").alias("copies"),
        count("*").alias("versions"),
        concat_matching_names(
            {name: has_conflicting_values(name) for name in fields}
        ).alias("differing_fields"),
        F.max("last").alias("latest_record_no"),
    )


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Map city names in a state that differ only in case, accents or punctuation to their most frequent spelling."""
    place_counts = (
        clean_records(records).groupBy(PLACE_FIELDS).agg(count("*").alias("records"))
    )
    spellings = materialize(
        place_counts.withColumn("folded", normalise_unicode("city"))
    ).where(col("folded").isNotNull())
    group_keys = ["country", "state", "folded"]
    canonical_city = weighted_mode("city", "records").alias("canonical_city")
    groups = spellings.groupBy(group_keys).agg(canonical_city, count("*").alias("n"))
    return join_null_safe(spellings, groups.where(col("n") > 1), group_keys).select(
        *PLACE_FIELDS, "records", "canonical_city"
    )


def profile_partition_layouts(
    records: DataFrame, small_partition_rows: int = 100
) -> DataFrame:
    """Report the partition count and skew that each depth of the place hierarchy would produce."""
    city_counts = (
        clean_records(records).groupBy(PLACE_FIELDS).agg(count("*").alias("rows"))
    )
    depth = len(PLACE_FIELDS) - bit_count(grouping_id())
    prefixes = [PLACE_FIELDS[:length] for length in range(1, len(PLACE_FIELDS) + 1)]
    partitions = city_counts.groupingSets(prefixes, *PLACE_FIELDS).agg(
        depth.alias("depth"), F.sum("rows").alias("rows")
    )
    summary = partitions.groupBy("depth").agg(
        count_if(col("rows") < small_partition_rows).alias("small_partitions"),
        F.max("rows").alias("max_rows"),
        (F.max("rows") / F.sum("rows")).alias("max_share"),
    )
    medians = exact_percentiles(
        partitions, ["depth"], "rows", {"median_rows": 50}, band_widths=[2**16]
    )
    return summary.join(medians, "depth").select(
        "depth",
        col("n").alias("partitions"),
        "small_partitions",
        "median_rows",
        "max_rows",
        "max_share",
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per stratum (all rows if it has fewer), adding ``stratum_rows`` and a sampling ``weight``.

    Rows are selected by a hash of the seed and the unique ``key``, so the sample is deterministic
    regardless of row order, partitioning or task retries.
    """
    sampled = top_per_group(
        df, strata, [xxhash64(lit(seed), key), key], size, "_draw"
    ).drop("_draw")
    stratum_sizes = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return join_null_safe(sampled, stratum_sizes, strata).withColumn("weight", weight)
