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
),
daily_um AS (
    SELECT measured_date, city, country_code, parameter, parameter_display_name,
           parameter_category, who_threshold,
           CAST(round(CAST(avg(value) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS avg_value,
           CAST(round(CAST(min(value) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS min_value,
           CAST(round(CAST(max(value) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS max_value,
           CAST(round(CAST(stddev_samp(value) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS stddev_value,
           CAST(round(CAST(avg(who_exceedance_ratio) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS avg_who_ratio,
           CAST(count_if(exceeds_who_threshold) AS BIGINT) AS hours_exceeding_who,
           CAST(count(*) AS BIGINT) AS measurement_count,
           CAST(CASE WHEN parameter = 'pm25' THEN
                CASE WHEN avg(value) <= 15 THEN 1 WHEN avg(value) <= 35 THEN 2
                     WHEN avg(value) <= 55 THEN 3 WHEN avg(value) <= 150 THEN 4
                     WHEN avg(value) <= 250 THEN 5 ELSE 6 END END AS BIGINT) AS risk_score,
           CASE WHEN parameter = 'pm25' THEN
                CASE WHEN avg(value) <= 15 THEN 'Good' WHEN avg(value) <= 35 THEN 'Moderate'
                     WHEN avg(value) <= 55 THEN 'Unhealthy for Sensitive Groups'
                     WHEN avg(value) <= 150 THEN 'Unhealthy'
                     WHEN avg(value) <= 250 THEN 'Very Unhealthy' ELSE 'Hazardous' END END
               AS risk_label
    FROM fct_um
    WHERE is_pollutant AND measured_date IS NOT NULL
    GROUP BY measured_date, city, country_code, parameter, parameter_display_name,
             parameter_category, who_threshold
)
SELECT * FROM daily_um
