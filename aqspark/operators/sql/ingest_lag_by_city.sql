SELECT s.city, s.measured_date, CAST(count(*) AS BIGINT) AS readings,
    avg((epoch_us(f.first_ingested_at) - epoch_us(s.measured_at)) / 3600000000.0) AS mean_lag_hours,
    max((epoch_us(f.first_ingested_at) - epoch_us(s.measured_at)) / 3600000000.0) AS max_lag_hours
FROM stg s JOIN (SELECT measurement_id, min(ingested_at) AS first_ingested_at FROM valid_raw GROUP BY 1) f
  ON s.measurement_id = f.measurement_id
GROUP BY 1, 2
