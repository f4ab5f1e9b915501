, station_days AS (
    SELECT location_id, measured_date, avg(value) AS pm25_mean FROM stg WHERE parameter = 'pm25' GROUP BY ALL
), latest AS (
    SELECT *, round(CAST(pm25_mean AS DECIMAL(38, 8)), 8) AS m FROM station_days
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY measured_date DESC) = 1
)
SELECT location_id, location_name, city, country_code, latitude, longitude, coordinates, measured_date AS latest_date,
    pm25_mean,
    CAST(CASE WHEN m <= 15 THEN 1 WHEN m <= 35 THEN 2 WHEN m <= 55 THEN 3 WHEN m <= 150 THEN 4 WHEN m <= 250 THEN 5
              WHEN m > 250 THEN 6 END AS BIGINT) AS risk_score,
    CASE WHEN m <= 15 THEN 'Good' WHEN m <= 35 THEN 'Moderate' WHEN m <= 55 THEN 'Unhealthy for Sensitive Groups'
         WHEN m <= 150 THEN 'Unhealthy' WHEN m <= 250 THEN 'Very Unhealthy' WHEN m > 250 THEN 'Hazardous' END AS risk_label
FROM dim_location LEFT JOIN latest USING (location_id)
