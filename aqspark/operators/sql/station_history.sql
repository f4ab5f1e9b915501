, cycles AS (
    SELECT location_id, ingested_at, min(location_name) AS name,
        min(latitude) FILTER (NOT isnan(latitude)) AS lat, min(longitude) FILTER (NOT isnan(longitude)) AS lon
    FROM air_readings WHERE location_id IS NOT NULL GROUP BY ALL
), held AS (
    SELECT location_id, ingested_at, last_value(name IGNORE NULLS) OVER w AS name,
        last_value(lat IGNORE NULLS) OVER w AS lat, last_value(lon IGNORE NULLS) OVER w AS lon
    FROM cycles WINDOW w AS (PARTITION BY location_id ORDER BY ingested_at ROWS UNBOUNDED PRECEDING)
), numbered AS (
    SELECT *, sum(changed) OVER (PARTITION BY location_id ORDER BY ingested_at) AS version FROM (
        SELECT *, CASE WHEN row_number() OVER w > 1 AND name IS NOT DISTINCT FROM lag(name) OVER w
                       AND lat IS NOT DISTINCT FROM lag(lat) OVER w AND lon IS NOT DISTINCT FROM lag(lon) OVER w
                       THEN 0 ELSE 1 END AS changed
        FROM held WINDOW w AS (PARTITION BY location_id ORDER BY ingested_at))
), versions AS (
    SELECT location_id, version, min(ingested_at) AS valid_from, any_value(name) AS location_name,
        any_value(lat) AS latitude, any_value(lon) AS longitude FROM numbered GROUP BY ALL
)
SELECT v.location_id, v.valid_from, n.valid_from AS valid_to, n.valid_from IS NULL AS is_current,
    v.location_name, v.latitude, v.longitude
FROM versions v LEFT JOIN versions n ON n.location_id = v.location_id AND n.version = v.version + 1
