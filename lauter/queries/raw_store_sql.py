"""DuckDB reference SQL for the raw store queries."""

from lauter.model import RECORD_FIELDS
from lauter.queries.common_sql import (
    DOCUMENTS_CTES,
    PARSED_CTES,
    TYPE_MISMATCH,
    form_encoded,
    number,
    trimmed,
)

_DOCUMENT_JSON = (
    "json_object("
    + ", ".join(f"'{name}', {name}" for name in RECORD_FIELDS)
    + ")::VARCHAR"
)

_SCHEMA_INFERENCE_TEMPLATE = """
    SELECT field,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN list_sort(list_distinct(list(kind))) = ['double', 'long'] THEN 'double'
                ELSE 'string' END AS kind,
           count(*) AS present, count(kind) AS filled
    FROM entries WHERE {condition} GROUP BY field"""

BRONZE_UPSERT = f"""
WITH {PARSED_CTES},
winners AS (
    SELECT 'Bronze/' || id AS object_key, * FROM brewery_loads WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, delivery_no DESC) = 1)
SELECT object_key, CASE WHEN object_key IN (SELECT object_key FROM raw) THEN 'replaced' ELSE 'inserted' END AS action,
       load_date, name, brewery_type, city
FROM winners
UNION ALL
SELECT object_key, 'kept', NULL, name, brewery_type, city FROM raw ANTI JOIN winners USING (object_key)"""

BRONZE_DELETE_BY_ID = """
SELECT object_key, payload FROM bronze_objects ANTI JOIN removal_requests ON object_key = 'Bronze/' || id"""

BRONZE_PRUNE_VANISHED = """
SELECT object_key, max(load_date) AS last_listed, written_at::DATE AS last_written
FROM bronze_objects LEFT JOIN brewery_loads ON object_key = 'Bronze/' || id
GROUP BY object_key, written_at
HAVING last_listed IS DISTINCT FROM (SELECT max(load_date) FROM brewery_loads)"""

RAW_JSON_EXPORT = f"""
SELECT 'Bronze/' || coalesce(id, 'None') AS object_key, {_DOCUMENT_JSON} AS payload, 12 AS field_count,
       name, brewery_type, city, latitude
FROM brewery_records QUALIFY record_no = max(record_no) OVER (PARTITION BY coalesce(id, 'None'))"""

RECORDS_TO_JSON = f"SELECT record_no, {_DOCUMENT_JSON} AS payload FROM brewery_records"

FORMAT_KEYS = f"""
SELECT record_no, 'Bronze/' || coalesce(id, 'None') AS object_key,
       'breweries/meta' || coalesce('?by_country=' || {form_encoded(trimmed("country"))}, '') AS request
FROM brewery_records"""

JSON_EXTRACT_FIELDS = f"""
WITH {PARSED_CTES}
SELECT * EXCLUDE (doc) REPLACE ({number("latitude")} AS latitude, {number("longitude")} AS longitude) FROM raw"""

JSON_SCHEMA_INFERENCE = (
    f"WITH {DOCUMENTS_CTES} {_SCHEMA_INFERENCE_TEMPLATE.format(condition='true')}"
)

SCHEMA_DRIFT_REPORT = f"""
WITH {DOCUMENTS_CTES},
declared AS (SELECT object_key, written_at, unnest({RECORD_FIELDS}) AS field FROM documents WHERE doc IS NOT NULL),
issues AS (
    SELECT object_key, written_at, 'unparsed' AS issue, NULL::VARCHAR AS field FROM documents WHERE doc IS NULL
    UNION ALL SELECT object_key, written_at, 'unknown', field FROM entries ANTI JOIN declared USING (object_key, field)
    UNION ALL SELECT object_key, written_at, 'missing', field FROM declared ANTI JOIN entries USING (object_key, field)
    UNION ALL SELECT object_key, written_at, 'wrong_type', field FROM entries WHERE {TYPE_MISMATCH})
SELECT written_at::DATE AS written_on, issue, field, count(*) AS objects, min(object_key) AS example_key
FROM issues GROUP BY ALL"""

TABLE_SCHEMA_OVERWRITE = f"""
WITH {DOCUMENTS_CTES},
earlier AS ({_SCHEMA_INFERENCE_TEMPLATE.format(condition="written_at < '2025-02-15'")}),
later AS ({_SCHEMA_INFERENCE_TEMPLATE.format(condition="written_at >= '2025-02-15'")})
SELECT field, earlier.kind AS old_kind, later.kind AS new_kind,
       CASE WHEN old_kind IS NULL THEN 'added' WHEN new_kind IS NULL THEN 'dropped'
            WHEN old_kind <> new_kind THEN 'retyped' ELSE 'kept' END AS change,
       later.filled
FROM earlier FULL JOIN later USING (field)"""
