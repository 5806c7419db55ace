"""Queries that ingest feeds into the bronze layer or run the pipeline end to end."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lauter.functions.json import extract_fields
from lauter.model import LOAD_KEYS, TRACKED_FIELDS
from lauter.operators.gates import filter_mismatches
from lauter.operators.joins import join_null_safe
from lauter.plans.bronze import Bronze
from lauter.plans.daily import run_daily
from lauter.plans.drills import simulate_silver_failure
from lauter.plans.fetch import RetryPolicy
from lauter.sources.feeds import RecordedSource
from lauter.sources.files import new_work_folder
from lauter.sources.live import DryRunSource


def _run_bronze_ingest(spark: SparkSession, data_dir: str) -> Bronze:
    bronze = Bronze(
        spark, RecordedSource.at(spark, data_dir), new_work_folder(spark, "bronze")
    )
    bronze.ingest()
    return bronze


def _parse_record_fields(records: DataFrame) -> DataFrame:
    parsed = records.withColumn("record", extract_fields("payload", TRACKED_FIELDS))
    return parsed.select("feed_id", "id", "load_date", "record.*")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all loads of every feed into the raw store, retrying failed pages once, and read the records back.

    Returns the latest uncleaned record for each feed and id. Ids missing from later loads remain in the store.
    """
    return _parse_record_fields(_run_bronze_ingest(spark, data_dir).store.records())


def bronze_verified_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every feed and return a validation report comparing stored counts with its latest control totals.

    Each feed has one overall row and one per country. The status is 'ok', 'short', 'excess', 'missing' (no records)
    or 'unexpected' (no total). A feed passes only if all its rows are 'ok' and its latest load has no failed pages.
    """
    return _run_bronze_ingest(spark, data_dir).verify()


def bronze_pruned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, prune stale records missing from the last complete load, and return the validation report.

    Without pruning, a feed permanently fails count validation once a brewery is removed from the source.
    """
    bronze = _run_bronze_ingest(spark, data_dir)
    bronze.store.prune()
    return bronze.verify()


def feed_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days since each feed's last complete load and the number of stored records it no longer lists."""
    return _run_bronze_ingest(spark, data_dir).store.freshness()


def count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counts that fail validation against the control totals."""
    return filter_mismatches(bronze_verified_load(spark, data_dir)).drop("feed_passed")


def page_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned pages that still fail after the retry, across all loads.

    Page validation checks only each feed's latest load; ``fires_gate`` flags the pages from that load.
    """
    bronze = _run_bronze_ingest(spark, data_dir)
    latest_loads = bronze.latest_loads().withColumn("fires_gate", lit(True))
    return join_null_safe(
        bronze.store.failed_pages(), latest_loads, LOAD_KEYS, "left"
    ).fillna(False)


def bronze_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt ingestion after fetching the last day's pages, resume it, and return the load ledger.

    For each load, the ledger counts planned and failed pages, inserted and replaced ids, and the feed's stored
    records after the load. The result matches an uninterrupted run.
    """
    source = RecordedSource.at(spark, data_dir)
    path = new_work_folder(spark, "bronze")
    latest_date = source.loads().agg(F.max("load_date")).first()[0]
    if latest_date:
        interrupted_bronze = Bronze(spark, source, path)
        loads = interrupted_bronze.list_loads()
        interrupted_bronze.ingest(
            until=latest_date - datetime.timedelta(days=1), loads=loads
        )
        interrupted_bronze.fetch(loads=loads)
    resumed_bronze = Bronze(spark, source, path)
    resumed_bronze.ingest()
    return resumed_bronze.store.ledger().drop("total")


def live_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest through the concurrent, rate-limited HTTP client, with up to five attempts per page.

    Recorded responses replace network calls. Returns the records in the raw store.
    """
    bronze = Bronze(
        spark,
        DryRunSource.at(spark, data_dir),
        new_work_folder(spark, "bronze"),
        RetryPolicy(attempts=5),
    )
    bronze.ingest()
    return _parse_record_fields(bronze.store.records())


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold, excluding feeds that fail validation, and return the KPI table.

    Passing feeds are aggregated without cross-feed deduplication, so an id in two feeds counts twice. If no feed
    passes, the result is a single grand total row with a count of 0.
    """
    return run_daily(spark, data_dir, new_work_folder(spark, "daily")).gold.kpi.read()


def daily_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a daily run after a partial silver write, and count each feed's rows in every layer.

    This exercises failure recovery: each passing feed must have matching bronze and silver row counts, and the gold
    total must equal the sum across those feeds.
    """
    output_dir = new_work_folder(spark, "daily")
    simulate_silver_failure(spark, RecordedSource.at(spark, data_dir), output_dir)
    run = run_daily(spark, data_dir, output_dir)

    feeds = (
        run.bronze.report()
        .where("scope = 'overall'")
        .select("feed_id", col("feed_passed").alias("passed"))
    )
    for count_col, layer_df in (
        ("bronze_rows", run.bronze.store.records()),
        ("silver_rows", run.silver.read()),
    ):
        feeds = feeds.join(
            layer_df.groupBy("feed_id").agg(count("*").alias(count_col)),
            "feed_id",
            "left",
        )
    feed_counts = feeds.fillna(0).select(
        "feed_id", "bronze_rows", "passed", "silver_rows"
    )
    return feed_counts.withColumn("gold_total", run.gold.total())
