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
, latest AS (
    SELECT location_id, arg_min((name, latitude, longitude), (-epoch_us(cycle_at), fetch_id, name IS NULL, name, latitude, longitude)) AS s
    FROM loc_rows GROUP BY location_id
), pairs AS (
    SELECT l.location_id, c.city, c.country, (2 * 6371008.8 * asin(sqrt(least(1.0,
        pow(sin(radians(c.lat) / 2 - radians(l.s[2]) / 2), 2)
        + cos(radians(l.s[2])) * cos(radians(c.lat)) * pow(sin(radians(c.lon) / 2 - radians(l.s[3]) / 2), 2))))) AS distance_m
    FROM latest l, city_centres c WHERE l.s[2] IS NOT NULL AND l.s[3] IS NOT NULL
)
SELECT city, station_rank, location_id, distance_m FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY distance_m, location_id) AS BIGINT) AS station_rank
    FROM pairs WHERE distance_m <= 25000) WHERE station_rank <= 10
