SELECT measured_date, city, country_code, parameter,
    quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.95) AS p95_value
FROM fct WHERE is_pollutant AND measured_date IS NOT NULL GROUP BY ALL
