"""Brute-force DuckDB reference SQL for the geography queries."""

from lauter.queries.common_sql import (
    BOX_CONTAINS_POINT,
    OUTSIDE_COUNTRY,
    RECORDS_CTES,
    VALID_POINT,
    country_contains_point_sql,
    haversine_km_sql,
)

COORDINATE_COUNTRY_CHECK = f"""
WITH {RECORDS_CTES},
judged AS (
    SELECT *, CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_point'
           WHEN NOT ({VALID_POINT}) THEN 'out_of_range'
                   WHEN NOT EXISTS (FROM country_bounds b WHERE b.country = r.country) THEN 'no_bounds'
                   WHEN {country_contains_point_sql()} THEN 'inside' ELSE 'outside' END AS verdict
    FROM records r)
SELECT record_no, r.country, verdict, arg_min(b.country, box_id) AS found_in
FROM judged r LEFT JOIN country_bounds b
ON verdict IN ('outside', 'no_bounds') AND {BOX_CONTAINS_POINT.format(lat="latitude", lon="longitude")}
GROUP BY ALL"""

COORDINATE_STATE_CHECK = f"""
WITH {RECORDS_CTES},
rings AS (
    FROM state_outlines WHERE len(ring) >= 3 AND len(list_filter(ring, lambda c: c.lon IS NULL OR c.lat IS NULL)) = 0),
edges AS (SELECT outline_id, country, state, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings),
holding AS (
    SELECT record_no, outline_id, bool_or(p.country = e.country AND p.state = e.state) AS own
    FROM points p JOIN edges e ON latitude BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    GROUP BY record_no, outline_id
    HAVING count(*) FILTER ((a.lat > latitude) <> (b.lat > latitude)
                            AND longitude < a.lon + (b.lon - a.lon) * (latitude - a.lat) / (b.lat - a.lat)) % 2 = 1
        OR bool_or(longitude BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)
                   AND (b.lon - a.lon) * (latitude - a.lat) = (b.lat - a.lat) * (longitude - a.lon))),
found AS (
    SELECT record_no, min(outline_id) FILTER (own) AS own_id, min(outline_id) AS any_id FROM holding GROUP BY record_no)
SELECT record_no,
       CASE WHEN NOT EXISTS (FROM rings r WHERE r.country = p.country AND r.state = p.state) THEN 'no_outline'
            WHEN own_id IS NULL THEN 'outside' ELSE 'inside' END AS verdict,
       coalesce(own_id, any_id) AS outline_id
FROM points p LEFT JOIN found USING (record_no)"""

COORDINATE_REPAIR = f"""
WITH {RECORDS_CTES},
tried AS (
    SELECT record_no, latitude AS north, longitude AS east,
           CASE WHEN {country_contains_point_sql("r.longitude", "r.latitude")} THEN 'swap'
                WHEN {country_contains_point_sql("r.latitude", "-r.longitude")} THEN 'negate_longitude'
                WHEN {country_contains_point_sql("-r.latitude", "r.longitude")} THEN 'negate_latitude' ELSE 'none' END AS repair
    FROM records r WHERE {OUTSIDE_COUNTRY})
SELECT record_no, repair,
       CASE repair WHEN 'swap' THEN east WHEN 'negate_longitude' THEN north WHEN 'negate_latitude' THEN -north
            END AS latitude,
       CASE repair WHEN 'swap' THEN north WHEN 'negate_longitude' THEN -east WHEN 'negate_latitude' THEN east
            END AS longitude
FROM tried"""

COORDINATE_CITY_OUTLIERS = f"""
WITH {RECORDS_CTES}
SELECT record_no, city_latitude, city_longitude,
       {haversine_km_sql("latitude", "longitude", "city_latitude", "city_longitude")} AS distance_km
FROM (SELECT *, count(*) OVER w AS n, quantile_disc(latitude, 0.5) OVER w AS city_latitude,
             quantile_disc(longitude, 0.5) OVER w AS city_longitude
      FROM points WHERE city IS NOT NULL WINDOW w AS (PARTITION BY country, state, city))
WHERE n >= 5 AND distance_km > 100"""

MAP_GRID_COUNTS = f"""
WITH {RECORDS_CTES},
typed AS (
    SELECT cells_per_degree, floor(longitude * cells_per_degree)::INT AS cell_x,
           floor(latitude * cells_per_degree)::INT AS cell_y, brewery_type, count(*) AS n
    FROM points, unnest([1, 4, 16, 64]) AS zooms(cells_per_degree) WHERE id IS NOT NULL GROUP BY ALL)
SELECT cells_per_degree, cell_x, cell_y, sum(n)::BIGINT AS NumBreweries,
       first(brewery_type ORDER BY n DESC, brewery_type) FILTER (brewery_type IS NOT NULL) AS top_type
FROM typed GROUP BY ALL"""

BREWERY_DISTRICTS = f"""
WITH RECURSIVE {RECORDS_CTES},
cells AS (
    SELECT floor(16 * if(longitude = 180, -180, longitude))::INT AS x, floor(16 * latitude)::INT AS y, count(*) AS n
    FROM points WHERE id IS NOT NULL GROUP BY ALL),
around AS (
    SELECT x, y, (x + dx + 8640) % 5760 - 2880 AS to_x, y + dy AS to_y
    FROM cells, unnest([-1, 0, 1]) AS east(dx), unnest([-1, 0, 1]) AS north(dy)),
touching AS MATERIALIZED (FROM around a SEMI JOIN cells c ON c.x = a.to_x AND c.y = a.to_y),
reached(origin, x, y) AS (
    SELECT [x, y], x, y FROM touching GROUP BY x, y HAVING [x, y] = min([to_x, to_y])
    UNION SELECT origin, to_x, to_y FROM reached JOIN touching USING (x, y))
SELECT origin[1] AS cell_x, origin[2] AS cell_y, count(*) AS cells, sum(n)::BIGINT AS NumBreweries
FROM (SELECT x, y, min(origin) AS origin FROM reached GROUP BY x, y) JOIN cells USING (x, y) GROUP BY origin"""

NEAREST_BREWERY = f"""
WITH {RECORDS_CTES},
sites AS (FROM listings WHERE {VALID_POINT}),
tied AS (
    SELECT a.id, b.id AS other, {haversine_km_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS km
    FROM sites a JOIN sites b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
    WHERE a.id <> b.id AND km <= 10
    QUALIFY km <= min(km) OVER (PARTITION BY a.id) + 0.000001)
SELECT id, min(other) AS nearest_id, arg_min(km, other) AS distance_km FROM sites LEFT JOIN tied USING (id)
GROUP BY id"""
