SELECT city, country_code, risk_score, max(risk_label) AS risk_label, CAST(count(*) AS BIGINT) AS days
FROM daily WHERE parameter = 'pm25' GROUP BY city, country_code, risk_score
