, limited AS (
    SELECT *, CASE parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25
                             WHEN 'o3' THEN 60 WHEN 'so2' THEN 40 END AS threshold FROM valid_raw
), firsts AS (
    SELECT measurement_id, any_value(threshold) AS threshold, min(ingested_at) AS alerted_at
    FROM limited WHERE value > threshold GROUP BY measurement_id
)
SELECT s.measurement_id, s.sensor_id, s.parameter, s.measured_at, f.alerted_at,
    (SELECT max(value) FROM limited l WHERE l.measurement_id = f.measurement_id AND l.ingested_at = f.alerted_at) AS alert_value,
    s.value <= f.threshold AS withdrawn
FROM firsts f JOIN stg s USING (measurement_id)
