SELECT city, measured_date, measured_hour, parameter, avg(value) AS mean_value, CAST(count(*) AS BIGINT) AS readings
FROM fct GROUP BY ALL
