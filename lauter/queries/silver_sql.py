"""DuckDB reference SQL for the silver queries."""

from lauter.model import PLACE_FIELDS
from lauter.queries.common_sql import (
    PARSED_CTES,
    RECORDS_CTES,
    SNAPSHOTS_CTES,
    TYPE_MISMATCH,
    same,
)

CLEAN_COLUMNS = f"WITH {RECORDS_CTES} SELECT * FROM records"

PARTITIONED_TABLE_SCAN = CLEAN_COLUMNS

TRIM_STRINGS = (
    f"WITH {RECORDS_CTES} SELECT record_no, country, state, city FROM records"
)

CAST_COORDINATES = (
    f"WITH {RECORDS_CTES} SELECT record_no, latitude, longitude FROM records"
)

SILVER_COUNTRY_SCAN = f"""
WITH {RECORDS_CTES}
SELECT record_no, id, brewery_type, country, state, city, latitude, longitude FROM records
WHERE country = 'Tirsk & Ombra'"""

SILVER_REFRESH = f"""
WITH {PARSED_CTES} SELECT id, name, brewery_type, postal_code, country, state, city, latitude, longitude FROM parsed"""

SILVER_VALIDATED_REFRESH = f"""
WITH {PARSED_CTES},
judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'unparsed' WHEN id IS NULL THEN 'no_id'
                   WHEN wrong IS NOT NULL THEN 'wrong_type' ELSE 'accepted' END AS outcome
    FROM parsed LEFT JOIN (SELECT object_key, min(field) AS wrong FROM entries WHERE {TYPE_MISMATCH} GROUP BY ALL)
    USING (object_key))
SELECT object_key, outcome, CASE WHEN outcome = 'wrong_type' THEN wrong END AS bad_field FROM judged
WHERE outcome <> 'accepted'
UNION ALL BY NAME
SELECT object_key, outcome, id, country, state, city, latitude, longitude FROM judged WHERE outcome = 'accepted'"""

SILVER_INCREMENTAL_MERGE = f"""
WITH {SNAPSHOTS_CTES}
SELECT {", ".join(f"coalesce(a.{name}, b.{name}) AS {name}" for name in PLACE_FIELDS)},
       count(*) FILTER (a.id IS NULL) AS inserted,
       count(*) FILTER (a.id = b.id
                        AND NOT ({same("a", "b", "name", "brewery_type", "latitude", "longitude")})) AS updated,
       count(*) FILTER (b.id IS NULL) AS deleted, count(b.id) AS rows_after
FROM yesterday a FULL JOIN today b ON {same("a", "b", "id", *PLACE_FIELDS)}
GROUP BY ALL"""

SILVER_LAYOUT_REPORT = f"""
WITH {RECORDS_CTES},
sizes AS (
    SELECT 1 AS depth, count(*) AS size FROM records GROUP BY country
    UNION ALL SELECT 2, count(*) FROM records GROUP BY country, state
    UNION ALL SELECT 3, count(*) FROM records GROUP BY country, state, city)
SELECT depth, count(*) AS partitions, count(*) FILTER (size < 100) AS small_partitions,
       list_sort(list(size))[(count(*) + 1) // 2] AS median_rows, max(size) AS max_rows,
       max(size) / sum(size) AS max_share
FROM sizes GROUP BY depth"""
