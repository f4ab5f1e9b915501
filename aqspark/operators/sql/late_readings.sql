SELECT s.measurement_id, s.city, s.parameter, s.measured_at, f.first_ingested_at,
    (epoch_us(f.first_ingested_at) - epoch_us(s.measured_at)) / 3600000000.0 AS delay_hours
FROM stg s JOIN (SELECT measurement_id, min(ingested_at) AS first_ingested_at FROM valid_raw GROUP BY 1) f
  ON s.measurement_id = f.measurement_id
WHERE epoch_us(f.first_ingested_at) - epoch_us(s.measured_at) > 20 * 3600000000
