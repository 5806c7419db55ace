"""DuckDB reference SQL for the history queries."""

from lauter.model import TRACKED_FIELDS
from lauter.queries.common_sql import SNAPSHOTS_CTES

_FIELDS = ", ".join(TRACKED_FIELDS)
_CHANGED_FIELDS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in sorted(TRACKED_FIELDS)
)

# Shift each snapshot row to the next load date so it can be compared with that load's rows.
_PREVIOUS_SNAPSHOTS = """(SELECT s.* REPLACE (later AS load_date) FROM snapshots s JOIN calendar USING (load_date)
    WHERE later IS NOT NULL)"""

_SERIES_CTES = f"""{SNAPSHOTS_CTES},
series AS (
    SELECT c.load_date, s.country, count(*) FILTER (s.load_date = c.load_date) AS breweries
    FROM calendar c, snapshots s GROUP BY ALL)"""

SNAPSHOT_AS_OF = f"""
WITH {SNAPSHOTS_CTES}
SELECT id, load_date AS snapshot_date, {_FIELDS} FROM snapshots
WHERE load_date = (SELECT max(load_date) FROM calendar WHERE load_date <= '2025-03-09')"""

HISTORY_ERASURE = f"""
WITH {SNAPSHOTS_CTES}, held AS (SELECT id, count(*) AS n FROM snapshots GROUP BY id)
SELECT removal_id,
       CASE WHEN id IS NULL THEN 'no_id' WHEN n IS NULL THEN 'not_found'
            WHEN row_number() OVER (PARTITION BY id ORDER BY requested_at, removal_id) > 1 THEN 'repeat' ELSE 'erased'
            END AS outcome,
       CASE WHEN outcome = 'erased' THEN n ELSE 0 END AS rows_erased,
       (SELECT count(*) FROM snapshots ANTI JOIN removal_requests USING (id)) AS history_rows
FROM removal_requests LEFT JOIN held USING (id)"""

SNAPSHOT_EXPIRY = f"""
WITH {SNAPSHOTS_CTES}, marked AS (SELECT *, load_date = max(load_date) OVER (PARTITION BY id) AS is_last FROM snapshots)
SELECT load_date AS snapshot_date, load_date >= (SELECT max(load_date) - 6 FROM calendar) AS kept,
       count(id) AS rows_before,
       count(id) FILTER (load_date >= (SELECT max(load_date) - 6 FROM calendar)) AS rows_after,
       count(id) FILTER (is_last AND load_date < (SELECT max(load_date) - 6 FROM calendar)) AS ids_lost
FROM calendar LEFT JOIN marked USING (load_date) GROUP BY load_date"""

FIRST_SEEN_DATES = """
SELECT id, min(load_date) AS first_seen, max(load_date) AS last_seen, count(DISTINCT load_date) AS loads_seen,
       max(load_date) = (SELECT max(load_date) FROM brewery_loads) AS still_listed
FROM brewery_loads WHERE id IS NOT NULL GROUP BY id"""

SNAPSHOT_CHANGE_FEED = f"""
WITH {SNAPSHOTS_CTES}
SELECT load_date, id, CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN a.id = b.id THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_fields
FROM {_PREVIOUS_SNAPSHOTS} a FULL JOIN snapshots b USING (load_date, id)
WHERE changed_fields IS DISTINCT FROM '' AND load_date > (SELECT min(load_date) FROM calendar)"""

RECORD_VERSION_HISTORY = f"""
WITH {SNAPSHOTS_CTES},
runs AS (
    SELECT *, load_no - row_number() OVER (PARTITION BY id, {_FIELDS} ORDER BY load_no) AS run
    FROM snapshots JOIN calendar USING (load_date))
SELECT id, min(load_date) AS valid_from, arg_max_null(later, load_no) AS valid_to, {_FIELDS}
FROM runs GROUP BY id, run, {_FIELDS}"""

DAILY_CHURN_BY_COUNTRY = f"""
WITH {SNAPSHOTS_CTES},
aged AS (SELECT *, load_date > min(load_date) OVER (PARTITION BY id) AS known FROM snapshots),
paired AS (
    SELECT load_date, a.id IS NOT NULL AS was, b.id IS NOT NULL AS stays, a.country AS source, b.country AS target,
           known
    FROM {_PREVIOUS_SNAPSHOTS} a FULL JOIN aged b USING (load_date, id)),
sides AS (
    SELECT *, source AS country, true AS opens FROM paired WHERE was
    UNION ALL SELECT *, target, false FROM paired WHERE stays)
SELECT load_date, country, count(*) FILTER (opens) AS opening,
       count(*) FILTER (NOT was AND NOT known) AS arrived, count(*) FILTER (NOT was AND known) AS returned,
       count(*) FILTER (NOT opens AND was AND source IS DISTINCT FROM target) AS moved_in,
       count(*) FILTER (NOT stays) AS departed,
       count(*) FILTER (opens AND stays AND source IS DISTINCT FROM target) AS moved_out,
       count(*) FILTER (NOT opens) AS closing
FROM sides GROUP BY load_date, country"""

PRESENCE_GAPS = f"""
WITH {SNAPSHOTS_CTES},
steps AS (SELECT id, lag(load_date) OVER (PARTITION BY id ORDER BY load_date) AS last_seen, load_date AS seen_again
    FROM snapshots)
SELECT steps.*, count(*) AS missed_loads
FROM steps JOIN calendar ON load_date > last_seen AND load_date < seen_again GROUP BY ALL"""

TYPE_TRANSITIONS = f"""
WITH {SNAPSHOTS_CTES}
SELECT a.brewery_type AS from_type, b.brewery_type AS to_type, count(*) AS transitions,
       count(DISTINCT b.id) AS breweries,
       min(b.load_date) AS first_date, max(b.load_date) AS last_date
FROM snapshots b ASOF JOIN snapshots a ON a.id = b.id AND b.load_date > a.load_date
WHERE a.brewery_type IS DISTINCT FROM b.brewery_type GROUP BY ALL"""

LOAD_VOLUME_ALERTS = f"""
WITH {_SERIES_CTES}
SELECT *, coalesce(breweries < 0.75 * baseline, false) AS alert
FROM (SELECT *, median(breweries) OVER (
          PARTITION BY country ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
      FROM series)"""

COUNTRY_COUNT_FORECAST = f"""
WITH {_SERIES_CTES}, days AS (SELECT *, load_date - min(load_date) OVER () AS x FROM series)
SELECT country, if(count(*) > 1, regr_slope(breweries, x), 0) AS slope, max(load_date) + 1 AS forecast_date,
       avg(breweries) + slope * (max(x) + 1 - avg(x)) AS forecast
FROM days GROUP BY country"""
