, loc_rows AS (
    SELECT fetch_id, cycle_at, page, r.id AS location_id, r.name AS name,
           r.coordinates.latitude AS latitude, r.coordinates.longitude AS longitude
    FROM location_pages, unnest(results) AS t(r) WHERE r IS NOT NULL
), sensor_rows AS (
    SELECT fetch_id, cycle_at, location_id, r.id AS sensor_id, r.parameter.name AS parameter_name,
           r.parameter.units AS units
    FROM sensor_pages, unnest(results) AS t(r) WHERE r IS NOT NULL
), meas_rows AS (
    SELECT fetch_id, cycle_at, sensor_id, page, CAST(meta.found AS VARCHAR) AS found, r.value AS value,
           r.period.datetimeTo.utc AS measured_utc, try_cast(r.period.datetimeTo.utc AS TIMESTAMPTZ) AS measured_at
    FROM measurement_pages, unnest(results) AS t(r) WHERE r IS NOT NULL
)
, cyc AS (
    SELECT cycle_at, location_id, arg_min((name, latitude, longitude), (fetch_id, name IS NULL, name, latitude, longitude)) AS s
    FROM loc_rows GROUP BY cycle_at, location_id
), pairs AS (
    SELECT l.cycle_at, l.location_id, l.s[1] AS name, l.s[2] AS latitude, l.s[3] AS longitude, c.city, c.country,
           (2 * 6371008.8 * asin(sqrt(least(1.0,
        pow(sin(radians(c.lat) / 2 - radians(l.s[2]) / 2), 2)
        + cos(radians(l.s[2])) * cos(radians(c.lat)) * pow(sin(radians(c.lon) / 2 - radians(l.s[3]) / 2), 2))))) AS distance_m
    FROM cyc l, city_centres c WHERE l.s[2] IS NOT NULL AND l.s[3] IS NOT NULL
), nearest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cycle_at, city ORDER BY distance_m, location_id) AS rk
                   FROM pairs WHERE distance_m <= 25000) WHERE rk <= 10
)
SELECT n.cycle_at AS ingested_at, n.city, n.country AS country_code, n.location_id, n.name AS location_name,
       n.latitude, n.longitude, s.sensor_id, s.parameter_name AS parameter, m.value, s.units AS unit, m.measured_at
FROM nearest n
JOIN sensor_rows s ON n.cycle_at = s.cycle_at AND n.location_id = s.location_id
JOIN meas_rows m ON s.cycle_at = m.cycle_at AND s.sensor_id = m.sensor_id
WHERE s.parameter_name IN ('pm25', 'pm10', 'pm1', 'pm4', 'no2', 'no', 'nox', 'o3', 'so2', 'co', 'co2', 'bc', 'temperature', 'humidity')
  AND m.value IS NOT NULL AND m.measured_at BETWEEN n.cycle_at - INTERVAL 20 HOUR AND n.cycle_at
