"""DuckDB SQL fragments shared by the reference queries. ``*_CTES`` constants are comma-separated CTE definitions."""

from lauter.model import RECORD_FIELDS


def trimmed(expr: str) -> str:
    """Build SQL that trims leading and trailing spaces and converts empty strings to null."""
    return f"nullif(trim({expr}, ' '), '')"


def number(expr: str) -> str:
    """Build SQL that parses a string in decimal or scientific notation as a double."""
    return rf"try_cast(regexp_extract({expr}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)"


def form_encoded(expr: str) -> str:
    """Build SQL that form-encodes a string for use as a URL query parameter value."""
    return f"replace(replace(replace(url_encode({expr}), '%20', '+'), '%2A', '*'), '~', '%7E')"


def clean_records_sql(relation: str) -> str:
    """Build a query that cleans the location and coordinate columns of ``relation``."""
    place_exprs = [
        f"{trimmed(name)} AS {name}" for name in ("country", "state", "city")
    ]
    coordinate_exprs = [
        f"{number(name)} AS {name}" for name in ("latitude", "longitude")
    ]
    return f"SELECT * REPLACE ({', '.join(place_exprs + coordinate_exprs)}) FROM {relation}"


def fields(json_expr: str, *field_names: str) -> str:
    """Build a select list that extracts the given JSON fields as strings."""
    return ", ".join(
        f"json_extract_string({json_expr}, '$.{name}') AS {name}"
        for name in field_names
    )


def same(left: str, right: str, *join_keys: str) -> str:
    """Build a null-safe join condition on ``join_keys``."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in join_keys
    )


def haversine_km_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Build SQL for the haversine distance between two points, in km."""
    return f"""2 * 6371 * asin(least(1, sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"""


def kpi(relation: str, group_by_prefix: str = "") -> str:
    """Build a query that counts breweries at all eight grouping levels.

    ``group_by_prefix`` lists additional grouping columns and, if given, must end with a comma.
    """
    return f"""
    SELECT {group_by_prefix} country, state, city, brewery_type, count(id) AS NumBreweries,
           grouping(country, state, city, brewery_type)::BIGINT AS grouping_id
    FROM {relation}
    GROUP BY {group_by_prefix} ROLLUP (country, state, city), CUBE (brewery_type)"""


VALID_POINT = "abs(latitude) <= 90 AND abs(longitude) <= 180"

RECORDS_CTES = f"""
records AS ({clean_records_sql("brewery_records")}),
points AS (FROM records WHERE {VALID_POINT}),
listings AS (FROM records WHERE id IS NOT NULL QUALIFY record_no = max(record_no) OVER (PARTITION BY id))"""

SNAPSHOTS_CTES = f"""
deliveries AS ({clean_records_sql("(SELECT DISTINCT * FROM brewery_loads WHERE id IS NOT NULL)")}),
snapshots AS (FROM deliveries QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY load_date, id)),
calendar AS (
    SELECT load_date, row_number() OVER w AS load_no, lag(load_date) OVER w AS earlier, lead(load_date) OVER w AS later
    FROM (SELECT DISTINCT load_date FROM brewery_loads)
    WINDOW w AS (ORDER BY load_date)),
today AS (FROM snapshots WHERE load_date = (SELECT max(load_date) FROM calendar)),
yesterday AS (FROM snapshots WHERE load_date = (SELECT max(earlier) FROM calendar))"""

DOCUMENTS_CTES = """
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM bronze_objects),
entries AS (
    SELECT object_key, written_at, entry.key AS field,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT') AND try_cast(entry.value AS BIGINT) IS NOT NULL THEN 'long'
                WHEN entry.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
                WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type = 'OBJECT' THEN 'struct'
                WHEN entry.type <> 'NULL' THEN lower(entry.type) END AS kind
    FROM documents, json_each(doc) AS entry)"""

TYPE_MISMATCH = f"""field IN {tuple(RECORD_FIELDS)} AND kind <> 'string'
    AND NOT (field IN ('latitude', 'longitude') AND kind IN ('long', 'double'))"""

PARSED_CTES = f"""{DOCUMENTS_CTES},
raw AS (SELECT object_key, doc, {fields("doc", *RECORD_FIELDS)} FROM documents),
parsed AS ({clean_records_sql("raw")})"""

TOTALS_CTES = """
totals AS (
    SELECT DISTINCT feed_id, load_date, by_country,
           CASE WHEN status BETWEEN 200 AND 299 AND json_valid(body)
                THEN try_cast(regexp_extract(json_extract_string(body, '$.total'), '^[0-9]{1,9}$') AS BIGINT)
                END AS total
    FROM api_totals),
sizes AS (
    SELECT feed_id, load_date, total // 50 + 1 AS pages_planned FROM totals
    WHERE by_country IS NULL AND total IS NOT NULL),
planned AS (SELECT feed_id, load_date, unnest(range(1, pages_planned + 1))::INT AS page FROM sizes)"""

RESPONSES_CTES = """
arrays AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
           END AS docs
    FROM (SELECT DISTINCT * FROM api_pages)),
responses AS MATERIALIZED (
    SELECT *,
           CASE WHEN status IS NULL THEN 'no_answer'
                WHEN status NOT BETWEEN 200 AND 299 THEN 'http_status'
                WHEN docs IS NULL THEN 'not_array'
                WHEN len(list_filter(docs, lambda doc: json_extract_string(doc, '$.id') IS NULL)) > 0 THEN 'bad_record'
           END AS error
    FROM arrays),
items AS (
    SELECT *, json_extract_string(doc, '$.id') AS id
    FROM (SELECT feed_id, load_date, page, attempt, is_first, unnest(docs) AS doc, unnest(range(len(docs)))::INT AS pos
          FROM (SELECT *, attempt = min(attempt) OVER (PARTITION BY feed_id, load_date, page) AS is_first
                FROM responses WHERE error IS NULL)))"""


def build_ingest_ctes(max_attempts: int) -> str:
    """Build CTEs for a bronze ingest with ``max_attempts``: ingested records, failed pages and the resulting store."""
    return f"""{TOTALS_CTES}, {RESPONSES_CTES},
taken AS (FROM items SEMI JOIN planned USING (feed_id, load_date, page) WHERE is_first AND attempt <= {max_attempts}),
lost AS (
    FROM planned ANTI JOIN (FROM responses WHERE error IS NULL AND attempt <= {max_attempts})
    USING (feed_id, load_date, page)),
store AS (FROM taken
    QUALIFY row_number() OVER (PARTITION BY feed_id, id ORDER BY load_date DESC, page DESC, pos DESC) = 1)"""


RECONCILIATION_STATUS = """CASE WHEN expected IS NULL THEN 'unexpected' WHEN actual IS NULL THEN 'missing'
    WHEN actual < expected THEN 'short' WHEN actual > expected THEN 'excess' ELSE 'ok' END"""

BOX_CONTAINS_POINT = """{lat} BETWEEN b.min_lat AND b.max_lat AND abs({lon}) <= 180
    AND CASE WHEN b.min_lon > b.max_lon THEN {lon} >= b.min_lon OR {lon} <= b.max_lon
             ELSE {lon} BETWEEN b.min_lon AND b.max_lon END"""


def country_contains_point_sql(
    lat: str = "r.latitude", lon: str = "r.longitude"
) -> str:
    """Build a predicate that checks whether a point is inside any bounding box of row ``r``'s country."""
    return f"EXISTS (FROM country_bounds b WHERE b.country = r.country AND {BOX_CONTAINS_POINT.format(lat=lat, lon=lon)})"


OUTSIDE_COUNTRY = f"""r.latitude IS NOT NULL AND r.longitude IS NOT NULL
    AND r.country IN (SELECT country FROM country_bounds) AND NOT {country_contains_point_sql()}"""
