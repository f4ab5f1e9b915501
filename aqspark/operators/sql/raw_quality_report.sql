SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, city,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count_if(value IS NULL) AS BIGINT) AS null_value,
    CAST(count_if(coalesce(isnan(value), false)) AS BIGINT) AS nan_value,
    CAST(count_if(coalesce(value < 0 AND NOT isnan(value), false)) AS BIGINT) AS negative_value,
    CAST(count_if(measured_at IS NULL) AS BIGINT) AS null_measured_at,
    CAST(count_if(sensor_id IS NULL) AS BIGINT) AS null_sensor_id,
    CAST(count_if(location_id IS NULL) AS BIGINT) AS null_location_id,
    CAST(count_if(parameter IS NULL) AS BIGINT) AS null_parameter,
    CAST(count_if(coalesce(value IS NOT NULL AND NOT isnan(value) AND value >= 0 AND measured_at IS NOT NULL AND sensor_id IS NOT NULL, false)) AS BIGINT) AS valid_rows,
    CAST(count(*) - count(DISTINCT (ingested_at, city, country_code, location_id, location_name, latitude, longitude, sensor_id, parameter, value, unit, measured_at)) AS BIGINT) AS repeated_rows
FROM air_readings GROUP BY 1, 2
