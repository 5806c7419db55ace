"""Queries that aggregate brewery counts by location and type, publish the gold tables and serve dashboards."""

from pyspark.sql import DataFrame, SparkSession

from lauter.model import COUNT_COL, DIMENSIONS, PLACE_FIELDS
from lauter.operators.clean import conform_to_schema
from lauter.operators.rollup import count_by, build_kpi_table, roll_up_counts
from lauter.operators.snapshots import get_last_two_load_dates, get_snapshot
from lauter.plans.control_totals import count_documents_by_country
from lauter.plans.gold import Gold, IncrementalKpi
from lauter.queries.silver import clean_columns, partitioned_table_scan
from lauter.reports import dashboards
from lauter.sources.files import new_work_folder
from lauter.sources.inputs import read_input
from lauter.sources.tables import PathTable


def count_by_city_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by city and type."""
    return count_by(clean_columns(spark, data_dir), DIMENSIONS)


def count_by_state_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by state and type."""
    return count_by(
        clean_columns(spark, data_dir), ["country", "state", "brewery_type"]
    )


def count_by_country_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by country and type."""
    return count_by(clean_columns(spark, data_dir), ["country", "brewery_type"])


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by type."""
    return count_by(clean_columns(spark, data_dir), ["brewery_type"])


def count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by city."""
    return count_by(clean_columns(spark, data_dir), PLACE_FIELDS)


def count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by state."""
    return count_by(clean_columns(spark, data_dir), ["country", "state"])


def count_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by country."""
    return count_by(clean_columns(spark, data_dir), ["country"])


def count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all breweries, returning one row even for empty input."""
    return count_by(clean_columns(spark, data_dir), [])


def raw_count_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw documents with a non-null id by trimmed country, as the completeness check does."""
    return count_documents_by_country(read_input(spark, data_dir, "bronze_objects"))


def null_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the counts by country and type to the gold schema, with null state and city meaning 'all'."""
    return conform_to_schema(
        count_by_country_type(spark, data_dir),
        count_by_city_type(spark, data_dir).schema,
    )


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the raw store's counts by country to the gold column names and order for comparison."""
    return conform_to_schema(
        raw_count_by_country(spark, data_dir),
        count_by_city_type(spark, data_dir).schema,
        {"actual": COUNT_COL},
    )


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up brewery counts to all eight location and type levels in a single scan, without writing a table."""
    return build_kpi_table(count_by_city_type(spark, data_dir))


def gold_city_type_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the table of brewery counts by city and type, and read it back."""
    gold = Gold(spark, new_work_folder(spark, "gold"))
    gold.publish_city_type(clean_columns(spark, data_dir))
    return gold.city_type.read()


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both gold tables from the partitioned silver table, and read the KPI table back.

    The KPI table contains each of the eight aggregation levels once. Its grouping_id distinguishes rollup nulls
    ('all') from missing values ('unknown').
    """
    gold = Gold(spark, new_work_folder(spark, "gold"))
    gold.publish(partitioned_table_scan(spark, data_dir))
    return gold.kpi.read()


def gold_kpi_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI table in the legacy layout: duplicated state/type rows, no state level and no grouping_id."""
    return dashboards.to_legacy_layout(kpi_rollup(spark, data_dir))


def kpi_legacy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dashboard filters with missing, double-counted or ambiguous results in the legacy layout.

    Each row has the filter's true count, plus the number and sum of the matching legacy rows.
    """
    return dashboards.find_legacy_errors(kpi_rollup(spark, data_dir))


def kpi_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI table for every load, with each count's change from the previous load."""
    return dashboards.compute_kpi_trends(read_input(spark, data_dir, "brewery_loads"))


def kpi_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the KPI table for the previous load, then incrementally apply the latest load's changes.

    The result matches a full recompute and includes each group's previous count. Empty groups are dropped.
    """
    loads = read_input(spark, data_dir, "brewery_loads")
    previous_date, latest_date = get_last_two_load_dates(loads)
    previous_snapshot = get_snapshot(loads, previous_date, DIMENSIONS)
    kpi = IncrementalKpi(spark, new_work_folder(spark, "kpi"))
    kpi.recount(previous_snapshot, previous_date)
    if latest_date:
        kpi.advance(
            previous_snapshot, get_snapshot(loads, latest_date, DIMENSIONS), latest_date
        )
    return kpi.read()


def dashboard_kpi_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each dashboard request in a table of precomputed counts.

    A null in a request means 'all'. The outcome is 'hit', 'miss' or, if the request filters on a location without
    its parent, 'unsupported'.
    """
    kpi_table = PathTable(spark, new_work_folder(spark, "kpi"))
    kpi_table.replace(roll_up_counts(count_by_city_type(spark, data_dir)))
    return dashboards.look_up_kpi(
        read_input(spark, data_dir, "dashboard_requests"), kpi_table.read()
    )


def dashboard_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the count for each dashboard request as of its requested date.

    A request without a date uses the latest snapshot. The count is null for dates before the first load and for
    requests that filter on a location without its parent.
    """
    requests = read_input(spark, data_dir, "dashboard_requests")
    return dashboards.look_up_kpi_as_of(
        requests, read_input(spark, data_dir, "brewery_loads")
    )


def kpi_drilldown_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's share of its parent's count and its rank within that parent."""
    return dashboards.compute_drilldown_shares(count_by_city(spark, data_dir))


def top_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by brewery count for each country and type."""
    return dashboards.get_top_cities(count_by_city_type(spark, data_dir))


def type_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot counts by brewery type into one row per state."""
    return dashboards.pivot_type_counts(clean_columns(spark, data_dir))
