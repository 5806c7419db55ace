"""DuckDB reference SQL for the document queries."""

from lauter.queries.common_sql import PARSED_CTES, kpi

RAW_FOLDER_RUN = f"WITH {PARSED_CTES} {kpi('parsed')}"

ERASURE_RUN = f"""
WITH {PARSED_CTES},
marked AS (
    SELECT *, object_key IN (SELECT 'Bronze/' || id FROM removal_requests WHERE id IS NOT NULL) AS gone FROM parsed)
SELECT country, state, city, count(*) FILTER (gone) AS erased, count(*) FILTER (NOT gone) AS bronze_rows,
       bronze_rows AS silver_rows, count(id) FILTER (NOT gone) AS NumBreweries,
       (SELECT count(id) FROM marked WHERE NOT gone) AS gold_total
FROM marked GROUP BY country, state, city"""
