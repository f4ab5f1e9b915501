, listed AS (
    SELECT cycle_at, r.id AS location_id,
        arg_min((r.coordinates.latitude, r.coordinates.longitude),
                (fetch_id, r.name IS NULL, r.name, r.coordinates.latitude, r.coordinates.longitude)) AS s
    FROM location_pages, unnest(results) AS t(r) WHERE r IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT l.cycle_at, l.location_id, c.city, (2 * 6371008.8 * asin(sqrt(least(1.0,
        pow(sin(radians(c.lat) / 2 - radians(l.s[1]) / 2), 2)
        + cos(radians(l.s[1])) * cos(radians(c.lat)) * pow(sin(radians(c.lon) / 2 - radians(l.s[2]) / 2), 2))))) AS distance_m
    FROM listed l, city_centres c WHERE l.s[1] IS NOT NULL AND l.s[2] IS NOT NULL
), nearest AS (
    SELECT * FROM pairs WHERE distance_m <= 25000
    QUALIFY row_number() OVER (PARTITION BY cycle_at, city ORDER BY distance_m, location_id) <= 10
), wanted AS (
    SELECT DISTINCT p.cycle_at, r.id AS sensor_id
    FROM (SELECT cycle_at, location_id, unnest(results) AS r FROM sensor_pages) p
    JOIN nearest n ON n.cycle_at = p.cycle_at AND n.location_id = p.location_id
    WHERE r.id IS NOT NULL AND r.parameter.name IN ('pm25', 'pm10', 'pm1', 'pm4', 'no2', 'no', 'nox', 'o3', 'so2',
                                                    'co', 'co2', 'bc', 'temperature', 'humidity')
), hours AS (
    SELECT cycle_at, sensor_id, date_trunc('hour', cycle_at) - to_hours(CAST(back AS BIGINT)) AS hour
    FROM wanted, range(0, 21) AS t(back)
    WHERE date_trunc('hour', cycle_at) - to_hours(CAST(back AS BIGINT)) >= cycle_at - INTERVAL 20 HOUR
)
SELECT cycle_at, sensor_id, min(hour) AS fetch_from, max(hour) AS fetch_to, count(*) AS missing_hours
FROM hours h WHERE NOT EXISTS (
    SELECT 1 FROM air_readings a WHERE a.sensor_id = h.sensor_id AND a.measured_at = h.hour
    AND a.value IS NOT NULL AND NOT isnan(a.value) AND a.ingested_at < h.cycle_at)
GROUP BY ALL
