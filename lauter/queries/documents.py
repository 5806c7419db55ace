"""Queries that build silver and gold from stored documents, and erase records from all layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lauter.functions.json import string_schema
from lauter.model import COUNT_COL, PLACE_FIELDS
from lauter.operators.clean import clean_records
from lauter.operators.joins import union_all
from lauter.operators.json_schema import parse_documents
from lauter.operators.rollup import CITY, LEVEL_COLUMN
from lauter.plans.documents import DocumentRun
from lauter.plans.object_store import ObjectStore
from lauter.sources.files import materialize, new_work_folder
from lauter.sources.inputs import read_input
from lauter.sources.json_folder import JsonFolder, read_documents


def raw_folder_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from a directory of raw documents, like the 'build' command, and return the KPI table."""
    work_dir = new_work_folder(spark, "documents")
    JsonFolder(spark, f"{work_dir}/raw").replace(
        read_input(spark, data_dir, "bronze_objects")
    )
    run = DocumentRun(spark, work_dir)
    run.publish(read_documents(spark, f"{work_dir}/raw"))
    return run.gold.kpi.read()


def erasure_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requested ids from the raw store, silver and gold, and reconcile the layers' counts by location.

    Returns one row per location originally in silver, with the number of erased objects and the remaining count in
    each layer. Previous versions of all layers are purged.
    """
    work_dir = new_work_folder(spark, "erasure")
    objects = read_input(spark, data_dir, "bronze_objects")
    store = ObjectStore(spark, f"{work_dir}/raw", objects)
    run = DocumentRun(spark, work_dir)
    store.replace(objects)
    run.publish(store.read())

    def count_by_place(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(PLACE_FIELDS).agg(count("*").alias(count_col))

    def count_bronze(count_col: str) -> DataFrame:
        return count_by_place(
            clean_records(parse_documents(store.read(), string_schema(PLACE_FIELDS))),
            count_col,
        )

    counts_before = materialize(count_bronze("before"))
    run.erase(store, read_input(spark, data_dir, "removal_requests"))
    city_counts = (
        run.gold.kpi.read()
        .where(col(LEVEL_COLUMN) == CITY)
        .select(*PLACE_FIELDS, COUNT_COL)
    )
    layer_counts = union_all(
        counts_before,
        count_bronze("bronze_rows"),
        count_by_place(run.silver.read(), "silver_rows"),
        city_counts,
    ).fillna(0)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("bronze_rows", "silver_rows", COUNT_COL)
    ]
    summary = layer_counts.groupBy(PLACE_FIELDS).agg(
        (F.sum("before") - F.sum("bronze_rows")).alias("erased"), *sum_exprs
    )
    return summary.withColumn("gold_total", run.gold.total())
