SELECT city, country_code, avg_pm25_30d, max_pm25_30d, min_pm25_30d, avg_risk_score, max_risk_score,
    CASE max_risk_score WHEN 1 THEN 'Good' WHEN 2 THEN 'Moderate' WHEN 3 THEN 'Unhealthy for Sensitive Groups'
        WHEN 4 THEN 'Unhealthy' WHEN 5 THEN 'Very Unhealthy' WHEN 6 THEN 'Hazardous' END AS current_risk_label,
    total_hours_exceeding_who, days_with_data, pollution_rank
FROM ranking
