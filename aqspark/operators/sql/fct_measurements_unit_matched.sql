, fct_um AS (
    SELECT m.measurement_id, m.sensor_id, m.location_id, m.parameter, m.measured_at,
           m.measured_date, m.measured_hour, m.ingested_at,
           l.city, l.country_code, l.location_name, l.latitude, l.longitude,
           p.display_name AS parameter_display_name, p.category AS parameter_category,
           p.who_threshold, p.is_pollutant, m.value, m.unit,
           coalesce(m.value > p.who_threshold, false) AS exceeds_who_threshold,
           CASE WHEN p.who_threshold > 0
                THEN CAST(round(CAST(m.value / p.who_threshold AS DECIMAL(38, 8)), 2) AS DOUBLE) END
               AS who_exceedance_ratio
    FROM stg m
    LEFT JOIN dim_location l ON m.location_id = l.location_id
    LEFT JOIN dim_pollutant p ON m.parameter IS NOT DISTINCT FROM p.parameter AND m.unit IS NOT DISTINCT FROM p.unit
)
SELECT * FROM fct_um
