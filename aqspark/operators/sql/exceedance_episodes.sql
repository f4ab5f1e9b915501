, hourly AS (
    SELECT location_id, parameter, measured_at, avg(value) AS level
    FROM stg WHERE location_id IS NOT NULL AND parameter IN ('pm25', 'pm10', 'no2', 'o3', 'so2')
    GROUP BY 1, 2, 3),
flagged AS (
    SELECT *, level > CASE parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25
                                     WHEN 'o3' THEN 60 WHEN 'so2' THEN 40 END AS exceeds,
        lag(measured_at) OVER w AS prev_at, lag(level > CASE parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25
                                     WHEN 'o3' THEN 60 WHEN 'so2' THEN 40 END) OVER w AS prev_exceeds
    FROM hourly WINDOW w AS (PARTITION BY location_id, parameter ORDER BY measured_at)),
numbered AS (
    SELECT *, sum(CASE WHEN exceeds AND NOT coalesce(prev_exceeds AND prev_at = measured_at - INTERVAL 1 HOUR, false) THEN 1 ELSE 0 END)
        OVER (PARTITION BY location_id, parameter ORDER BY measured_at ROWS UNBOUNDED PRECEDING) AS episode
    FROM flagged)
SELECT location_id, parameter, min(measured_at) AS episode_start, max(measured_at) AS episode_end,
    CAST(count(*) AS BIGINT) AS hours, max(level) AS peak_level
FROM numbered WHERE exceeds GROUP BY location_id, parameter, episode
