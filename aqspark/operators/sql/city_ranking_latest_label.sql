SELECT r.city, r.country_code, r.avg_pm25_30d, r.max_pm25_30d, r.min_pm25_30d, r.avg_risk_score,
    r.max_risk_score, l.risk_label AS current_risk_label, r.total_hours_exceeding_who, r.days_with_data, r.pollution_rank
FROM ranking r
JOIN (SELECT city, country_code, arg_max(risk_label, measured_date) AS risk_label FROM daily
      WHERE parameter = 'pm25' AND measured_date >= DATE '2025-04-10' - 30 GROUP BY ALL) l
  ON r.city IS NOT DISTINCT FROM l.city AND r.country_code IS NOT DISTINCT FROM l.country_code
