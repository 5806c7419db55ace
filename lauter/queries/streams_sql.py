"""DuckDB reference SQL for the final results of the streaming queries, computed over the full tables."""

from lauter.queries.common_sql import (
    OUTSIDE_COUNTRY,
    PARSED_CTES,
    RESPONSES_CTES,
    SNAPSHOTS_CTES,
    TOTALS_CTES,
    fields,
    kpi,
)

_LATEST_DELIVERIES = "(FROM deliveries QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, delivery_no DESC) = 1)"

STREAM_BRONZE_INGEST = f"""
WITH {RESPONSES_CTES}
SELECT feed_id, id, load_date, page, {fields("doc", "name", "brewery_type", "country")} FROM items
QUALIFY row_number() OVER (PARTITION BY feed_id, id ORDER BY load_date DESC, page DESC, attempt DESC, pos DESC) = 1"""

STREAM_SILVER_APPEND = f"""
WITH {PARSED_CTES}
SELECT object_key, id, name, brewery_type, country, state, city, latitude, longitude FROM parsed
WHERE doc IS NOT NULL"""

STREAM_GOLD_KPI = f"WITH {SNAPSHOTS_CTES} {kpi(_LATEST_DELIVERIES)} HAVING count(*) > 0"

STREAM_NEW_ARRIVALS = f"""
WITH {SNAPSHOTS_CTES}
SELECT load_date AS first_seen, country, count(*) AS arrivals
FROM (FROM deliveries QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date, delivery_no) = 1) GROUP BY ALL"""

STREAM_LOAD_COMPLETENESS = f"""
WITH {TOTALS_CTES}, {RESPONSES_CTES},
good AS (SELECT DISTINCT feed_id, load_date, page FROM responses WHERE error IS NULL),
holes AS (
    SELECT feed_id, load_date, min(page) AS first_missing FROM planned ANTI JOIN good USING (feed_id, load_date, page)
    GROUP BY ALL)
SELECT feed_id, load_date, pages_planned AS pages_expected, count(page) AS pages_good, first_missing,
       pages_planned IS NOT NULL AND first_missing IS NULL AS complete
FROM (SELECT feed_id, load_date FROM api_totals UNION SELECT feed_id, load_date FROM api_pages)
LEFT JOIN sizes USING (feed_id, load_date) LEFT JOIN holes USING (feed_id, load_date)
LEFT JOIN good USING (feed_id, load_date)
GROUP BY ALL"""

STREAM_FETCH_FAILURE_ALERTS = f"""
WITH {RESPONSES_CTES}
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start, count(*) AS responses,
       count(error) AS failures, 10 * count(error) > count(*) AS alert
FROM responses, unnest([0, 15, 30, 45]) AS starts(back) GROUP BY ALL"""

STREAM_UPSERTS_AND_REMOVALS = f"""
WITH {SNAPSHOTS_CTES},
judged AS (
    SELECT id, CASE WHEN removed IS NULL THEN 'live' WHEN received > removed THEN 'restored' ELSE 'removed'
           END AS status
    FROM (SELECT id, max(received_at) AS received FROM deliveries GROUP BY id)
    LEFT JOIN (SELECT id, max(requested_at) AS removed FROM removal_requests GROUP BY id) USING (id))
SELECT j.id, status, load_date, name, brewery_type FROM judged j
LEFT JOIN {_LATEST_DELIVERIES} l ON l.id = j.id AND status <> 'removed'"""

STREAM_COORDINATE_ALERTS = f"""
WITH {SNAPSHOTS_CTES}
SELECT id, country, latitude, longitude, min(load_date) AS first_load, max(load_date) AS last_load
FROM deliveries r WHERE {OUTSIDE_COUNTRY} GROUP BY ALL"""
