SELECT measured_date, city, country_code, parameter, avg_value, risk_score, risk_label,
    CAST(round(CAST(avg(avg_value) OVER (PARTITION BY city, parameter ORDER BY measured_date
        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS moving_avg_7d,
    CAST(round(CAST(avg(avg_value) OVER (PARTITION BY city, parameter ORDER BY measured_date
        RANGE BETWEEN INTERVAL 2 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS moving_avg_3d,
    day_over_day_change, trend
FROM moving
