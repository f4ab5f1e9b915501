SELECT location_id, parameter, measured_date,
    CAST(count(DISTINCT measured_hour) AS BIGINT) AS hours_reported,
    CAST(count(DISTINCT CASE WHEN value > CASE parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45
        WHEN 'no2' THEN 25 WHEN 'o3' THEN 60 WHEN 'so2' THEN 40 END THEN measured_hour END) AS BIGINT) AS hours_exceeding,
    max(value) AS peak_value
FROM stg WHERE location_id IS NOT NULL AND parameter IN ('pm25', 'pm10', 'no2', 'o3', 'so2')
GROUP BY location_id, parameter, measured_date
