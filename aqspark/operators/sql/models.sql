-- Shared definitions of the staged readings, both dimensions, the fact and
-- the daily mart, written for DuckDB over the landed tables (session time
-- zone UTC).  Each reference query below appends its own final SELECT.
norm_raw AS (
    SELECT
        ingested_at, city, country_code, location_id, location_name,
        latitude, longitude, sensor_id,
        lower(regexp_replace(parameter, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')) AS parameter,
        value,
        lower(regexp_replace(unit, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')) AS unit,
        measured_at
    FROM air_readings
),
valid_raw AS (
    SELECT *,
        md5(CAST(sensor_id AS VARCHAR) || '|'
            || strftime(timezone('UTC', measured_at), '%Y-%m-%d %H:%M:%S')
            || CASE WHEN epoch_us(measured_at) % 1000000 <> 0
                    THEN '.' || lpad(CAST(epoch_us(measured_at) % 1000000 AS VARCHAR), 6, '0')
                    ELSE '' END
            || '+00|' || parameter) AS measurement_id
    FROM norm_raw
    WHERE value IS NOT NULL AND NOT isnan(value) AND value >= 0
      AND measured_at IS NOT NULL AND sensor_id IS NOT NULL
),
stg AS (
    SELECT ingested_at, measured_at,
           CAST(timezone('UTC', measured_at) AS DATE) AS measured_date,
           CAST(hour(timezone('UTC', measured_at)) AS BIGINT) AS measured_hour,
           city, country_code, location_id, location_name, latitude, longitude,
           sensor_id, parameter, value, unit, measurement_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY measurement_id
            ORDER BY ingested_at DESC, value DESC, city ASC NULLS LAST, (location_id IS NULL) ASC,
                     ingested_at, city, country_code, location_id, location_name, latitude,
                     longitude, sensor_id, parameter, value, unit, measured_at) AS rn
        FROM valid_raw
    ) WHERE rn = 1
),
dim_location AS (
    SELECT location_id, location_name, city, country_code, latitude, longitude,
           CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL
                ELSE regexp_replace(CAST(latitude AS VARCHAR), '\.0$', '') || ', '
                     || regexp_replace(CAST(longitude AS VARCHAR), '\.0$', '') END AS coordinates
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY location_id
            ORDER BY location_name ASC NULLS LAST, city ASC NULLS LAST,
                     country_code ASC NULLS LAST, latitude ASC NULLS LAST,
                     longitude ASC NULLS LAST) AS rn
        FROM (SELECT DISTINCT location_id, location_name, city, country_code, latitude, longitude
              FROM stg WHERE location_id IS NOT NULL)
    ) WHERE rn = 1
),
dim_pollutant AS (
    SELECT parameter, unit,
        CASE parameter
            WHEN 'pm25' THEN 'PM2.5' WHEN 'pm10' THEN 'PM10' WHEN 'pm1' THEN 'PM1'
            WHEN 'pm4' THEN 'PM4' WHEN 'no2' THEN 'Nitrogen Dioxide'
            WHEN 'no' THEN 'Nitric Oxide' WHEN 'nox' THEN 'Nitrogen Oxides'
            WHEN 'o3' THEN 'Ozone' WHEN 'so2' THEN 'Sulfur Dioxide'
            WHEN 'co' THEN 'Carbon Monoxide' WHEN 'co2' THEN 'Carbon Dioxide'
            WHEN 'bc' THEN 'Black Carbon' WHEN 'temperature' THEN 'Temperature'
            WHEN 'humidity' THEN 'Humidity' ELSE parameter END AS display_name,
        CASE
            WHEN parameter IN ('pm25', 'pm10', 'pm1', 'pm4') THEN 'Particulate Matter'
            WHEN parameter IN ('no2', 'no', 'nox') THEN 'Nitrogen Compounds'
            WHEN parameter = 'o3' THEN 'Ozone'
            WHEN parameter = 'so2' THEN 'Sulfur Compounds'
            WHEN parameter IN ('co', 'co2') THEN 'Carbon Compounds'
            WHEN parameter = 'bc' THEN 'Black Carbon'
            WHEN parameter IN ('temperature', 'humidity') THEN 'Meteorological'
            ELSE 'Other' END AS category,
        CAST(CASE parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25
             WHEN 'o3' THEN 60 WHEN 'so2' THEN 40 END AS DOUBLE) AS who_threshold,
        coalesce(parameter NOT IN ('temperature', 'humidity'), true) AS is_pollutant
    FROM (SELECT DISTINCT parameter, unit FROM stg)
),
fct AS (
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
    LEFT JOIN dim_pollutant p ON m.parameter = p.parameter
),
daily AS (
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
    FROM fct
    WHERE is_pollutant AND measured_date IS NOT NULL
    GROUP BY measured_date, city, country_code, parameter, parameter_display_name,
             parameter_category, who_threshold
),
moving AS (
    SELECT measured_date, city, country_code, parameter, avg_value, risk_score, risk_label,
        CAST(round(CAST(avg(avg_value) OVER (PARTITION BY city, parameter ORDER BY measured_date
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS moving_avg_7d,
        CAST(round(CAST(avg(avg_value) OVER (PARTITION BY city, parameter ORDER BY measured_date
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS moving_avg_3d,
        CAST(round(CAST(avg_value - lag(avg_value) OVER (PARTITION BY city, parameter ORDER BY measured_date)
            AS DECIMAL(38, 8)), 2) AS DOUBLE) AS day_over_day_change,
        CASE WHEN avg_value > lag(avg_value) OVER (PARTITION BY city, parameter ORDER BY measured_date) THEN 'Worsening'
             WHEN avg_value < lag(avg_value) OVER (PARTITION BY city, parameter ORDER BY measured_date) THEN 'Improving'
             ELSE 'Stable' END AS trend
    FROM daily WHERE parameter = 'pm25'
),
ranking AS (
    SELECT *, CAST(rank() OVER (ORDER BY avg_pm25_30d DESC) AS BIGINT) AS pollution_rank
    FROM (
        SELECT city, country_code,
            CAST(round(CAST(avg(avg_value) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS avg_pm25_30d,
            CAST(round(CAST(max(avg_value) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS max_pm25_30d,
            CAST(round(CAST(min(avg_value) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS min_pm25_30d,
            CAST(round(CAST(avg(risk_score) AS DECIMAL(38, 8)), 1) AS DOUBLE) AS avg_risk_score,
            CAST(max(risk_score) AS BIGINT) AS max_risk_score,
            max(risk_label) AS current_risk_label,
            CAST(sum(hours_exceeding_who) AS BIGINT) AS total_hours_exceeding_who,
            CAST(count(DISTINCT measured_date) AS BIGINT) AS days_with_data
        FROM daily
        WHERE parameter = 'pm25' AND measured_date >= DATE '2025-04-10' - 30
        GROUP BY city, country_code
    )
)
