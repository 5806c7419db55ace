"""DuckDB reference SQL for the fetching queries."""

from lauter.queries.common_sql import (
    RESPONSES_CTES,
    RECONCILIATION_STATUS,
    TOTALS_CTES,
    fields,
    form_encoded,
    trimmed,
)

_PAGE_KEYS = "feed_id, load_date, page"
_RECORDED_PAGES = f"(SELECT DISTINCT {_PAGE_KEYS} FROM api_pages)"


def _attempt_outcomes_sql(pages: str, attempt: int) -> str:
    """Build a subquery for the outcome of each page in ``pages`` on the given attempt."""
    return f"""(
    SELECT {_PAGE_KEYS}, {attempt} AS attempt, CASE WHEN r.attempt IS NULL THEN 'no_answer' ELSE r.error END AS error,
           CASE WHEN r.error IS NULL THEN len(docs)::INT END AS records
    FROM {pages} LEFT JOIN (FROM responses WHERE attempt = {attempt}) r USING ({_PAGE_KEYS}))"""


REST_PAGE_SCAN = f"""
WITH {TOTALS_CTES}
SELECT DISTINCT {_PAGE_KEYS}, status, body FROM planned LEFT JOIN (FROM api_pages WHERE attempt = 1) USING ({_PAGE_KEYS})"""

FAILED_PAGES = f"WITH {TOTALS_CTES}, {RESPONSES_CTES} SELECT {_PAGE_KEYS}, error FROM {_attempt_outcomes_sql('planned', 1)} WHERE error IS NOT NULL"

RETRY_FAILED_PAGES = f"""
WITH {TOTALS_CTES}, {RESPONSES_CTES}, tried AS {_attempt_outcomes_sql("planned", 1)}
SELECT {_PAGE_KEYS}, attempt, records, error
FROM (FROM tried WHERE error IS NULL UNION ALL {_attempt_outcomes_sql(f"(SELECT {_PAGE_KEYS} FROM tried WHERE error IS NOT NULL)", 2)})"""

PAGE_FETCH_PLAN = f"""
WITH {TOTALS_CTES}
SELECT {_PAGE_KEYS}, 'breweries?page=' || page AS request, bool_or(attempt IS NULL) AS planned,
       count(DISTINCT attempt) AS attempts
FROM (FROM planned UNION ALL BY NAME SELECT {_PAGE_KEYS}, attempt FROM api_pages)
GROUP BY {_PAGE_KEYS}"""

PAGE_RECORDS = f"""
WITH {RESPONSES_CTES}
SELECT {_PAGE_KEYS}, attempt, pos, id, {fields("doc", "name", "country")}, doc::VARCHAR AS payload FROM items"""

PAGE_RETRY_OUTCOMES = f"""
WITH {RESPONSES_CTES}
SELECT {_PAGE_KEYS}, one.error AS first_error, two.error AS retry_error, two.error IS NULL AS recovered, two.records
FROM {_attempt_outcomes_sql(_RECORDED_PAGES, 1)} one JOIN {_attempt_outcomes_sql(_RECORDED_PAGES, 2)} two USING ({_PAGE_KEYS})
WHERE one.error IS NOT NULL"""

PAGE_RETRY_BACKOFF = f"""
WITH {RESPONSES_CTES},
good AS (
    SELECT {_PAGE_KEYS}, min(attempt) AS attempt, arg_min(len(docs), attempt)::INT AS records
    FROM responses WHERE error IS NULL AND attempt BETWEEN 1 AND 5 GROUP BY ALL)
SELECT {_PAGE_KEYS}, coalesce(attempt, 5) AS attempts_used, attempt IS NOT NULL AS fetched, records,
       5 * (pow(3, attempts_used - 1) - 1) AS wait_seconds
FROM {_RECORDED_PAGES} LEFT JOIN good USING ({_PAGE_KEYS})"""

CONTROL_TOTAL_LOOKUP = f"""
WITH {TOTALS_CTES}, {RESPONSES_CTES},
seen AS (SELECT DISTINCT feed_id, load_date, {trimmed("json_extract_string(doc, '$.country')")} AS by_country
    FROM items)
SELECT feed_id, load_date, by_country AS country,
       'breweries/meta?by_country=' || {form_encoded("by_country")} AS request, total AS expected
FROM seen LEFT JOIN totals USING (feed_id, load_date, by_country)
WHERE by_country IS NOT NULL"""

LOAD_COUNT_RECONCILIATION = f"""
WITH {TOTALS_CTES}, {RESPONSES_CTES},
kept AS (
    FROM items WHERE is_first AND attempt <= 2
    QUALIFY row_number() OVER (PARTITION BY feed_id, load_date, id ORDER BY page DESC, pos DESC) = 1),
counted AS (
    SELECT feed_id, load_date, trim(json_extract_string(doc, '$.country'), ' ') AS country, count(*) AS actual
    FROM kept GROUP BY ALL),
announced AS (
    SELECT feed_id, load_date, by_country AS country, total AS expected
    FROM totals WHERE by_country IS NOT NULL AND total IS NOT NULL)
SELECT *, {RECONCILIATION_STATUS} AS status FROM counted FULL JOIN announced USING (feed_id, load_date, country)"""

PAGE_OVERLAP_REPORT = f"""
WITH {RESPONSES_CTES}
SELECT feed_id, load_date, id, count(*) AS deliveries, min(page) AS first_page, max(page) AS last_page,
       count(DISTINCT [json_extract_string(doc, '$.brewery_type')]) > 1 AS type_differs
FROM items WHERE is_first GROUP BY ALL HAVING count(*) > 1"""

FETCH_HEALTH_REPORT = f"""
WITH {RESPONSES_CTES}
SELECT load_date, attempt, count(*) AS responses, count(*) FILTER (error IS NULL) AS good,
       count(*) FILTER (status IS NULL) AS timeouts, count(*) FILTER (status IN (403, 429)) AS throttled,
       count(*) FILTER (status NOT BETWEEN 200 AND 299 AND status NOT IN (403, 429)) AS http_errors,
       count(*) FILTER (status BETWEEN 200 AND 299 AND error IS NOT NULL) AS bad_bodies,
       coalesce(sum(len(docs)) FILTER (error IS NULL), 0)::BIGINT AS records,
       list_sort(list(elapsed_ms))[ceil(count(elapsed_ms) / 2)::BIGINT] AS p50_ms,
       list_sort(list(elapsed_ms))[ceil(count(elapsed_ms) * 95 / 100)::BIGINT] AS p95_ms
FROM responses GROUP BY load_date, attempt"""

THROTTLE_EPISODES = """
WITH refusals AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY feed_id ORDER BY fetched_at) AS gap
    FROM (SELECT DISTINCT * FROM api_pages WHERE status IN (403, 429))),
numbered AS (
    SELECT *, count(*) FILTER (gap > 120000000) OVER (PARTITION BY feed_id ORDER BY fetched_at) AS episode
    FROM refusals)
SELECT feed_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS responses,
       count(DISTINCT (load_date, page)) AS pages, bool_or(status = 403) AS banned
FROM numbered GROUP BY feed_id, episode"""

PAGE_REFETCH_PLAN = f"""
WITH held AS (WITH {RESPONSES_CTES} SELECT DISTINCT {_PAGE_KEYS}, id FROM items WHERE is_first),
answers AS (
    WITH {RESPONSES_CTES.replace("api_pages", "api_refetches")}
    SELECT {_PAGE_KEYS}, arg_min(docs, attempt) AS docs FROM responses WHERE error IS NULL AND attempt <= 2 GROUP BY ALL),
recovered AS (
    FROM (SELECT {_PAGE_KEYS}, json_extract_string(unnest(docs), '$.id') AS id FROM answers)
    ANTI JOIN held USING (feed_id, load_date, id)),
overlapping AS (
    SELECT {_PAGE_KEYS}, count(*) AS overlapping_ids
    FROM (FROM held QUALIFY count(*) OVER (PARTITION BY feed_id, load_date, id) > 1) GROUP BY ALL),
gains AS (
    SELECT {_PAGE_KEYS}, count(DISTINCT id) AS recovered_ids FROM answers LEFT JOIN recovered USING ({_PAGE_KEYS}) GROUP BY ALL)
SELECT {_PAGE_KEYS}, 'breweries?page=' || page AS request, overlapping_ids, recovered_ids IS NOT NULL AS refetched,
       recovered_ids
FROM overlapping LEFT JOIN gains USING ({_PAGE_KEYS})"""
