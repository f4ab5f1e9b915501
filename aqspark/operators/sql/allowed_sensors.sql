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
SELECT * FROM sensor_rows WHERE parameter_name IN ('pm25', 'pm10', 'pm1', 'pm4', 'no2', 'no', 'nox', 'o3', 'so2', 'co', 'co2', 'bc', 'temperature', 'humidity')
