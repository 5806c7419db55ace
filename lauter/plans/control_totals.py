"""Reconcile stored record counts with the control totals reported by the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trim

from lauter.functions.json import string_schema
from lauter.functions.responses import parse_total
from lauter.model import LOAD_KEYS
from lauter.operators.gates import reconcile_counts
from lauter.operators.joins import union_all
from lauter.operators.json_schema import parse_documents
from lauter.operators.rollup import count_by
from lauter.sources.feeds import FeedSource
from lauter.sources.files import materialize


def fetch_control_totals(source: FeedSource, requests: DataFrame) -> DataFrame:
    """Fetch a total per distinct request (feed_id, load_date, by_country); ``expected`` holds it if valid."""
    responses = source.totals(requests.select(*LOAD_KEYS, "by_country").distinct())
    return responses.select(
        *LOAD_KEYS, col("by_country").alias("country"), parse_total().alias("expected")
    )


def count_documents_by_country(documents: DataFrame) -> DataFrame:
    """Parse each document's ``payload`` and apply ``count_by_raw_country``."""
    return count_by_raw_country(
        parse_documents(documents, string_schema(["id", "country"]))
    )


def count_by_raw_country(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count records with an id per country as ``actual``. Countries are trimmed but not otherwise normalized."""
    return count_by(
        records.withColumn("country", trim("country")),
        [*within, "country"],
        name="actual",
    )


def reconcile_with_source(
    records: DataFrame, source: FeedSource, loads: DataFrame
) -> DataFrame:
    """Compare the counts of ``records`` (feed_id, id, country) with the totals of ``loads`` (one load per feed).

    Each feed gets a row with ``scope`` 'overall', checked against the ``total`` used to plan its load. That row
    also catches an entirely missing country or a load that could not be planned. For rows with scope
    'country', a total is requested for every country that is stored or that the source is known to count.
    """
    country_counts = materialize(count_by_raw_country(records, within=["feed_id"]))
    feed_counts = country_counts.groupBy("feed_id").agg(F.sum("actual").alias("actual"))
    feed_totals = loads.withColumnRenamed("total", "expected")

    stored_countries = (
        country_counts.select("feed_id", col("country").alias("by_country"))
        .dropna()
        .join(loads, "feed_id")
    )
    source_countries = source.counted_countries().join(loads, LOAD_KEYS, "left_semi")
    country_totals = fetch_control_totals(
        source, union_all(stored_countries, source_countries)
    ).dropna()
    checks = union_all(
        reconcile_counts(feed_counts, feed_totals, ["feed_id"]).withColumn(
            "scope", lit("overall")
        ),
        reconcile_counts(
            country_counts, country_totals, ["feed_id", "country"]
        ).withColumn("scope", lit("country")),
    )
    return checks.select("feed_id", "scope", "country", "actual", "expected", "status")
