SELECT sensor_id, measured_date, parameter, CAST(count(*) AS BIGINT) AS readings,
    CAST(count(DISTINCT measured_hour) AS BIGINT) AS hours_reported, count(DISTINCT measured_hour) / 24.0 AS coverage
FROM stg GROUP BY 1, 2, 3
