"""DuckDB reference SQL for the gold queries."""

from lauter.model import DIMENSIONS
from lauter.queries.common_sql import (
    PARSED_CTES,
    RECORDS_CTES,
    SNAPSHOTS_CTES,
    kpi,
    same,
)
from lauter.reports.dashboards import BREWERY_TYPES


def _count_by_sql(*keys: str) -> str:
    return f"WITH {RECORDS_CTES} SELECT {', '.join([*keys, 'count(id) AS NumBreweries'])} FROM records GROUP BY ALL"


_KPI_CTES = f"""{RECORDS_CTES}, kpi AS ({kpi("records")}),
legacy AS (SELECT * EXCLUDE (grouping_id)
    FROM (FROM kpi WHERE grouping_id <> 3 UNION ALL FROM kpi WHERE grouping_id = 2))"""

_UNSUPPORTED_FILTER = """(q.state IS NOT NULL AND q.country IS NULL
    OR q.city IS NOT NULL AND (q.country IS NULL OR q.state IS NULL))"""
_MATCHES_FILTER = " AND ".join(
    f"(q.{name} IS NULL OR q.{name} = r.{name})" for name in DIMENSIONS
)

COUNT_BY_CITY_TYPE = _count_by_sql(*DIMENSIONS)
COUNT_BY_STATE_TYPE = _count_by_sql("country", "state", "brewery_type")
COUNT_BY_COUNTRY_TYPE = _count_by_sql("country", "brewery_type")
COUNT_BY_TYPE = _count_by_sql("brewery_type")
COUNT_BY_CITY = _count_by_sql("country", "state", "city")
COUNT_BY_STATE = _count_by_sql("country", "state")
COUNT_BY_COUNTRY = _count_by_sql("country")
COUNT_TOTAL = _count_by_sql()

GOLD_CITY_TYPE_TABLE = COUNT_BY_CITY_TYPE

RAW_COUNT_BY_COUNTRY = f"WITH {PARSED_CTES} SELECT trim(country, ' ') AS country, count(id) AS actual FROM raw GROUP BY ALL"

NULL_PAD = f"""
SELECT country, NULL::VARCHAR AS state, NULL::VARCHAR AS city, brewery_type, NumBreweries
FROM ({COUNT_BY_COUNTRY_TYPE})"""

ALIGN_COLUMNS = f"""
SELECT country, NULL::VARCHAR AS state, NULL::VARCHAR AS city, NULL::VARCHAR AS brewery_type, actual AS NumBreweries
FROM ({RAW_COUNT_BY_COUNTRY})"""

KPI_ROLLUP = f"WITH {_KPI_CTES} SELECT * FROM kpi"

GOLD_PUBLISH = KPI_ROLLUP

GOLD_KPI_LEGACY = f"WITH {_KPI_CTES} SELECT * FROM legacy"

KPI_LEGACY_AUDIT = f"""
WITH {_KPI_CTES},
filters AS (FROM kpi WHERE list_count([country, state, city, brewery_type]) + bit_count(grouping_id) = 4)
SELECT f.country, f.state, f.city, f.brewery_type, f.NumBreweries AS true_count,
       count(l.NumBreweries) AS legacy_rows, coalesce(sum(l.NumBreweries), 0)::BIGINT AS legacy_sum
FROM filters f LEFT JOIN legacy l ON {same("f", "l", *DIMENSIONS)}
GROUP BY 1, 2, 3, 4, 5 HAVING legacy_rows <> 1 OR legacy_sum <> true_count"""

KPI_DAILY_HISTORY = f"""
WITH {SNAPSHOTS_CTES}, kpi AS ({kpi("snapshots", "load_date,")})
SELECT k.*, CASE WHEN earlier IS NOT NULL THEN k.NumBreweries - coalesce(p.NumBreweries, 0) END AS change
FROM kpi k JOIN calendar USING (load_date)
LEFT JOIN kpi p ON p.load_date = earlier AND {same("k", "p", *DIMENSIONS, "grouping_id")}"""

KPI_INCREMENTAL_UPDATE = f"""
WITH {SNAPSHOTS_CTES}
SELECT k.*, coalesce(p.NumBreweries, 0) AS previous
FROM ({kpi("today")}) k LEFT JOIN ({kpi("yesterday")}) p ON {same("k", "p", *DIMENSIONS, "grouping_id")}
WHERE k.NumBreweries > 0"""

DASHBOARD_KPI_LOOKUP = f"""
SELECT request_id,
       CASE WHEN bool_or({_UNSUPPORTED_FILTER}) THEN 'unsupported' WHEN count(r.NumBreweries) > 0 THEN 'hit' ELSE 'miss'
            END AS outcome,
       CASE WHEN outcome <> 'unsupported' THEN coalesce(sum(r.NumBreweries), 0)::BIGINT END AS NumBreweries
FROM dashboard_requests q LEFT JOIN ({COUNT_BY_CITY_TYPE}) r ON {_MATCHES_FILTER}
GROUP BY request_id"""

DASHBOARD_AS_OF_LOOKUP = f"""
WITH {SNAPSHOTS_CTES},
detail AS (SELECT load_date, country, state, city, brewery_type, count(*) AS n FROM snapshots GROUP BY ALL),
dated AS (
    SELECT *, (SELECT max(load_date) FROM calendar WHERE as_of IS NULL OR load_date <= as_of) AS snapshot_date
    FROM dashboard_requests)
SELECT request_id, snapshot_date,
       CASE WHEN snapshot_date IS NOT NULL AND NOT bool_or({_UNSUPPORTED_FILTER}) THEN coalesce(sum(n), 0)::BIGINT
            END AS NumBreweries
FROM dated q LEFT JOIN detail r ON r.load_date = q.snapshot_date AND {_MATCHES_FILTER}
GROUP BY request_id, snapshot_date"""

KPI_DRILLDOWN_SHARES = f"""
WITH {_KPI_CTES}
SELECT CASE grouping_id WHEN 7 THEN 'country' WHEN 3 THEN 'state' ELSE 'city' END AS level, country, state, city,
       NumBreweries,
       (sum(NumBreweries) OVER siblings)::BIGINT AS parent_count, NumBreweries / parent_count AS share,
       rank() OVER (siblings ORDER BY NumBreweries DESC) AS sibling_rank
FROM kpi WHERE grouping_id IN (1, 3, 7) AND NumBreweries > 0
WINDOW siblings AS (PARTITION BY grouping_id, if(grouping_id < 7, country, NULL), if(grouping_id < 3, state, NULL))"""

TOP_CITIES_PER_COUNTRY = f"""
WITH {RECORDS_CTES}
SELECT country, brewery_type,
       (row_number() OVER (PARTITION BY country, brewery_type
                           ORDER BY count(*) DESC, city, state NULLS FIRST))::INT AS position,
       state, city, count(*) AS NumBreweries
FROM records WHERE list_count([id, country, city, brewery_type]) = 4
GROUP BY country, brewery_type, state, city QUALIFY position <= 5"""

TYPE_MIX_BY_STATE = f"""
WITH {RECORDS_CTES}
SELECT country, state, {", ".join(f"count(id) FILTER (brewery_type = '{name}') AS {name}" for name in BREWERY_TYPES)},
       count(id) FILTER (coalesce(brewery_type, '') NOT IN {tuple(BREWERY_TYPES)}) AS other_types,
       count(id) AS NumBreweries
FROM records GROUP BY country, state"""
