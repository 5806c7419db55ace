"""DuckDB reference SQL for the quality queries. Duplicate pairs and clusters are found by brute force."""

from lauter.model import RECORD_FIELDS
from lauter.queries.common_sql import (
    RECORDS_CTES,
    VALID_POINT,
    haversine_km_sql,
    number,
    trimmed,
)

_PROFILED_FIELDS = ", ".join(name for name in RECORD_FIELDS if name != "country")
_COMPARED_FIELDS = sorted(name for name in RECORD_FIELDS if name != "id")
_CONFLICTING_FIELDS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _COMPARED_FIELDS
)
_SINGLE_BYTE_TEMPLATE = "array_to_string(list_transform({}, lambda letter: chr(list_position(used, letter))), '')"
_NORMALIZED_URL = r"regexp_replace(regexp_replace(lower(website_url), '^https?://', ''), '^www\.', '')"

CLEANING_AUDIT = f"""
WITH counted AS (
    SELECT field, value, count(*) AS n,
           CASE WHEN value IS NULL THEN 'null'
                WHEN field IN ('latitude', 'longitude') THEN if({number("value")} IS NULL, 'lost', 'parsed')
                WHEN regexp_full_match(value, ' *') THEN 'emptied'
                WHEN value LIKE ' %' OR value LIKE '% ' THEN 'trimmed' ELSE 'unchanged' END AS outcome
    FROM brewery_records UNPIVOT INCLUDE NULLS (value FOR field IN (country, state, city, latitude, longitude))
    GROUP BY field, value)
SELECT field, outcome, sum(n)::BIGINT AS records, count(value) AS distinct_values,
       first(value ORDER BY n DESC, value) AS example
FROM counted GROUP BY field, outcome"""

FIELD_PROFILE = f"""
SELECT {trimmed("country")} AS country, field, count(*) AS records, count(*) - count(value) AS nulls,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blanks, count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS max_length
FROM brewery_records UNPIVOT INCLUDE NULLS (value FOR field IN ({_PROFILED_FIELDS}))
GROUP BY ALL"""

REPEATED_ID_REPORT = f"""
SELECT id, count(*) AS copies, count(DISTINCT [{", ".join(_COMPARED_FIELDS)}]) AS versions,
       concat_ws(',', {_CONFLICTING_FIELDS}) AS differing_fields, max(record_no) AS latest_record_no
FROM brewery_records WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

# DuckDB computes edit distance on bytes, so each pair's code points are first mapped to single bytes.
DUPLICATE_LISTING_PAIRS = f"""
WITH {RECORDS_CTES},
named AS (
    SELECT id, latitude, longitude, string_split(lower({trimmed("name")}), '') AS letters
    FROM listings WHERE {VALID_POINT} AND letters IS NOT NULL),
near AS MATERIALIZED (
    SELECT a.id AS id_a, b.id AS id_b, a.letters AS first, b.letters AS second,
           list_distinct(a.letters || b.letters) AS used,
           1000 * {haversine_km_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS distance_m
    FROM named a JOIN named b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
    WHERE least(a.id, b.id) <> b.id AND distance_m <= 150)
SELECT id_a, id_b, levenshtein({_SINGLE_BYTE_TEMPLATE.format("first")}, {_SINGLE_BYTE_TEMPLATE.format("second")})::INT AS name_edits,
       distance_m
FROM near WHERE name_edits <= 2"""

DUPLICATE_LISTING_CLUSTERS = rf"""
WITH RECURSIVE {RECORDS_CTES},
contacts AS (
    SELECT id, country, state, city, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM listings WHERE regexp_matches(phone, '[1-9]')
    UNION ALL
    SELECT id, country, state, city, 'site ' || nullif(rtrim({_NORMALIZED_URL}, '/'), '') FROM listings),
links AS (SELECT a.id AS source, b.id AS target FROM contacts a JOIN contacts b USING (country, state, city, contact)),
reached(id, other) AS (SELECT id, id FROM listings UNION SELECT id, target FROM reached JOIN links ON source = other)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id"""
