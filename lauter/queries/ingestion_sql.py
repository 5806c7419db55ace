"""DuckDB reference SQL for the ingestion queries."""

from lauter.model import TRACKED_FIELDS
from lauter.queries.common_sql import (
    RECONCILIATION_STATUS,
    clean_records_sql,
    fields,
    build_ingest_ctes,
    kpi,
)


def _report(relation: str) -> str:
    """Build the validation report CTEs for a relation of stored records."""
    return f"""
latest AS (SELECT feed_id, max(load_date) AS load_date FROM api_totals GROUP BY feed_id),
announced AS (FROM totals SEMI JOIN latest USING (feed_id, load_date) WHERE total IS NOT NULL),
counted AS (
    SELECT feed_id, trim(json_extract_string(doc, '$.country'), ' ') AS country, count(*) AS actual
    FROM {relation} GROUP BY ALL),
compared AS (
    SELECT feed_id, 'overall' AS scope, NULL::VARCHAR AS country,
           (SELECT nullif(count(*), 0) FROM {relation} s WHERE s.feed_id = l.feed_id) AS actual,
           (SELECT total FROM announced a WHERE a.feed_id = l.feed_id AND by_country IS NULL) AS expected
    FROM latest l
    UNION ALL
    SELECT feed_id, 'country', country, actual, total
    FROM counted FULL JOIN (SELECT feed_id, by_country AS country, total FROM announced WHERE by_country IS NOT NULL)
    USING (feed_id, country)),
report AS (
    SELECT *, bool_and(status = 'ok') OVER (PARTITION BY feed_id)
              AND feed_id NOT IN (SELECT feed_id FROM lost SEMI JOIN latest USING (feed_id, load_date)) AS feed_passed
    FROM (SELECT *, {RECONCILIATION_STATUS} AS status FROM compared))"""


_GATE_CTES = f"""{build_ingest_ctes(2)}, {_report("store")},
passed AS (
    SELECT id, {fields("doc", *TRACKED_FIELDS)}
    FROM store WHERE feed_id IN (SELECT feed_id FROM report WHERE feed_passed))"""

_FEEDS_CTES = f"""{build_ingest_ctes(2)},
whole AS (
    FROM (SELECT feed_id, load_date, total FROM totals WHERE by_country IS NULL) t
    ANTI JOIN lost USING (feed_id, load_date)
    WHERE total = (SELECT count(DISTINCT id) FROM taken WHERE feed_id = t.feed_id AND load_date = t.load_date)),
feeds AS (
    SELECT feed_id, max(sizes.load_date) AS latest_load, max(whole.load_date) AS last_whole_load
    FROM sizes LEFT JOIN whole USING (feed_id) GROUP BY feed_id),
listed AS (FROM store JOIN feeds USING (feed_id) WHERE last_whole_load IS NULL OR load_date >= last_whole_load)"""

_STORED_RECORDS = (
    f"SELECT feed_id, id, load_date, {fields('doc', *TRACKED_FIELDS)} FROM store"
)

_MATCHES_LOAD = "feed_id = s.feed_id AND load_date = s.load_date"

BRONZE_INGEST = f"WITH {build_ingest_ctes(2)} {_STORED_RECORDS}"

LIVE_SOURCE_INGEST = f"WITH {build_ingest_ctes(5)} {_STORED_RECORDS}"

BRONZE_VERIFIED_LOAD = f"WITH {_GATE_CTES} SELECT * FROM report"

BRONZE_PRUNED_LOAD = f"WITH {_FEEDS_CTES}, {_report('listed')} SELECT * FROM report"

FEED_FRESHNESS_REPORT = f"""
WITH {_FEEDS_CTES}
SELECT feeds.*, (latest_load - last_whole_load)::INT AS days_behind, count(id) AS stored,
       count(id) FILTER (load_date < last_whole_load) AS vanished
FROM feeds LEFT JOIN store USING (feed_id) GROUP BY ALL"""

COUNT_GATE = (
    f"WITH {_GATE_CTES} SELECT * EXCLUDE (feed_passed) FROM report WHERE status <> 'ok'"
)

PAGE_GATE = f"""
WITH {build_ingest_ctes(2)}
SELECT feed_id, load_date, page, coalesce(error, 'no_answer') AS error,
       load_date = (SELECT max(t.load_date) FROM api_totals t WHERE t.feed_id = lost.feed_id) AS fires_gate
FROM lost LEFT JOIN (FROM responses WHERE attempt = 2) USING (feed_id, load_date, page)"""

BRONZE_INGEST_RESUME = f"""
WITH {build_ingest_ctes(2)},
seen AS (SELECT DISTINCT feed_id, load_date, id, min(load_date) OVER (PARTITION BY feed_id, id) AS since FROM taken)
SELECT *,
       (SELECT count(*) FROM lost WHERE {_MATCHES_LOAD}) AS pages_failed,
       (SELECT count(*) FROM seen WHERE {_MATCHES_LOAD} AND since = load_date) AS inserted,
       (SELECT count(*) FROM seen WHERE {_MATCHES_LOAD} AND since < load_date) AS replaced,
       (SELECT count(DISTINCT id) FROM seen WHERE feed_id = s.feed_id AND load_date <= s.load_date) AS stored
FROM sizes s"""

DAILY_RUN = (
    f"WITH {_GATE_CTES}, silver AS ({clean_records_sql('passed')}) {kpi('silver')}"
)

DAILY_RUN_RESUME = f"""
WITH {_GATE_CTES}
SELECT feed_id, coalesce(actual, 0) AS bronze_rows, feed_passed AS passed,
       CASE WHEN feed_passed THEN actual ELSE 0 END AS silver_rows, (SELECT count(*) FROM passed) AS gold_total
FROM report WHERE scope = 'overall'"""
