SELECT parameter, CAST(count(*) AS BIGINT) AS readings, min(measured_at) AS first_measured_at,
    max(measured_at) AS last_measured_at
FROM stg WHERE parameter IS NULL OR parameter NOT IN ('pm25', 'pm10', 'pm1', 'pm4', 'no2', 'no', 'nox', 'o3', 'so2', 'co', 'co2', 'bc', 'temperature', 'humidity')
GROUP BY parameter
