SELECT CAST(row_number() OVER (ORDER BY avg_pm25_30d DESC, city ASC NULLS LAST, country_code ASC) AS BIGINT) AS position,
    city, country_code, avg_pm25_30d, pollution_rank, current_risk_label, days_with_data
FROM ranking ORDER BY position LIMIT 10
