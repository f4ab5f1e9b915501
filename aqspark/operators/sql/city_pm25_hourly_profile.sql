SELECT city, measured_hour, avg(value) AS mean_pm25, CAST(count(*) AS BIGINT) AS readings,
    CAST(count(DISTINCT measured_date) AS BIGINT) AS days
FROM fct WHERE parameter = 'pm25' AND city IS NOT NULL AND measured_hour IS NOT NULL
GROUP BY city, measured_hour
