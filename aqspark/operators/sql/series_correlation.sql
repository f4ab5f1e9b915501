SELECT city, CAST(count(*) AS BIGINT) AS pair_count,
    CASE WHEN stddev_samp(temperature) * stddev_samp(pm25_value) <> 0
         THEN covar_samp(temperature, pm25_value) / (stddev_samp(temperature) * stddev_samp(pm25_value)) END AS correlation
FROM (SELECT t.city, t.temperature, p.pm25_value
      FROM (SELECT city, measured_date, measured_hour, avg(value) AS temperature FROM fct WHERE parameter = 'temperature' GROUP BY ALL) t
      JOIN (SELECT city, measured_date, measured_hour, avg(value) AS pm25_value FROM fct WHERE parameter = 'pm25' GROUP BY ALL) p
        ON t.city = p.city AND t.measured_date = p.measured_date AND t.measured_hour = p.measured_hour)
GROUP BY city
