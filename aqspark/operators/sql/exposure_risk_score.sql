SELECT measured_date, city, country_code, avg_value, risk_score, risk_label FROM daily WHERE parameter = 'pm25'
