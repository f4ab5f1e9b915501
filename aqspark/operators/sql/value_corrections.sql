SELECT v.measurement_id, any_value(v.sensor_id) AS sensor_id, any_value(v.measured_at) AS measured_at,
    arg_min(v.value, (v.ingested_at, v.value)) AS first_value, any_value(s.value) AS final_value,
    CAST(count(DISTINCT v.value) AS BIGINT) AS versions
FROM valid_raw v JOIN stg s ON v.measurement_id = s.measurement_id
GROUP BY v.measurement_id HAVING count(DISTINCT v.value) > 1
