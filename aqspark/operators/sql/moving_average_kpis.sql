SELECT city, country_code, measured_date, avg_value, moving_avg_7d, day_over_day_change, trend, risk_label
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY measured_date DESC) AS rn FROM moving) WHERE rn = 1
