, levels AS (
    SELECT location_id, measured_at, avg(value) AS level FROM stg
    WHERE parameter = 'pm25' AND location_id IS NOT NULL GROUP BY ALL
), instants AS (
    SELECT DISTINCT location_id, measured_at + to_hours(CAST(h AS BIGINT)) AS nowcast_at FROM levels, range(0, 3) AS t(h)
), past AS (
    SELECT i.location_id, i.nowcast_at, h AS age, l.level FROM instants i, range(0, 12) AS t(h)
    JOIN levels l ON l.location_id = i.location_id AND l.measured_at = i.nowcast_at - to_hours(CAST(h AS BIGINT))
), weights AS (
    SELECT location_id, nowcast_at, CASE WHEN max(level) = 0 THEN 1 ELSE greatest(min(level) / max(level), 0.5) END AS w,
        count(*) AS hours
    FROM past GROUP BY ALL HAVING count_if(age < 3) >= 2
), casts AS (
    SELECT location_id, nowcast_at, sum(level * pow(w, age)) / sum(pow(w, age)) AS nowcast, any_value(hours) AS hours
    FROM past JOIN weights USING (location_id, nowcast_at) GROUP BY ALL
)
SELECT location_id, nowcast_at, nowcast, hours,
    CAST(CASE WHEN m <= 15 THEN 1 WHEN m <= 35 THEN 2 WHEN m <= 55 THEN 3 WHEN m <= 150 THEN 4 WHEN m <= 250 THEN 5
              ELSE 6 END AS BIGINT) AS risk_score,
    CASE WHEN m <= 15 THEN 'Good' WHEN m <= 35 THEN 'Moderate' WHEN m <= 55 THEN 'Unhealthy for Sensitive Groups'
         WHEN m <= 150 THEN 'Unhealthy' WHEN m <= 250 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS risk_label
FROM (SELECT *, round(CAST(nowcast AS DECIMAL(38, 8)), 8) AS m FROM casts)
