SELECT location_id, parameter,
    make_timestamptz(epoch_us(measured_at) - step + 3600000000) AS gap_start,
    make_timestamptz(epoch_us(measured_at) - 3600000000) AS gap_end,
    CAST(floor((step - 1) / 3600000000) AS BIGINT) AS missing_hours
FROM (
    SELECT location_id, parameter, measured_at,
        epoch_us(measured_at) - epoch_us(lag(measured_at) OVER (PARTITION BY location_id, parameter ORDER BY measured_at)) AS step
    FROM (SELECT DISTINCT location_id, parameter, measured_at FROM stg
          WHERE location_id IS NOT NULL AND parameter IS NOT NULL)
) WHERE step > 3600000000
