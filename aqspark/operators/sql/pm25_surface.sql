, stations AS (
    SELECT l.location_id, l.latitude, l.longitude, avg(value) AS mean FROM stg s JOIN dim_location l USING (location_id)
    WHERE parameter = 'pm25' AND measured_date = DATE '2025-03-20' AND NOT isnan(l.latitude) AND NOT isnan(l.longitude)
    GROUP BY ALL
), box AS (
    SELECT DISTINCT a AS lat_e2, (b + 17999 + 36000) % 36000 - 17999 AS lon_e2
    FROM (SELECT lat, lon, unnest(range(CAST(floor(lat * 100) AS BIGINT) - 24, CAST(floor(lat * 100) AS BIGINT) + 26)) AS a
          FROM city_centres),
         unnest(range(CAST(floor(lon * 100 - 24 / cos(radians(abs(lat) + 0.3))) AS BIGINT),
                      CAST(floor(lon * 100 + 26 / cos(radians(abs(lat) + 0.3))) AS BIGINT))) AS t(b)
    WHERE 2 * 6371008.8 * asin(sqrt(pow(sin(radians(lat - a / 100) / 2), 2)
        + cos(radians(lat)) * cos(radians(a / 100)) * pow(sin(radians(lon - b / 100) / 2), 2))) <= 25000
), pairs AS (
    SELECT lat_e2, lon_e2, mean, greatest(1, 2 * 6371008.8 * asin(sqrt(pow(sin(radians(latitude - lat_e2 / 100) / 2), 2)
        + cos(radians(latitude)) * cos(radians(lat_e2 / 100)) * pow(sin(radians(longitude - lon_e2 / 100) / 2), 2)))) AS d
    FROM box, stations
)
SELECT lat_e2, lon_e2, sum(mean / (d * d)) / sum(1 / (d * d)) AS pm25, count(*) AS stations,
    CAST(CASE WHEN pm25 <= 15 THEN 1 WHEN pm25 <= 35 THEN 2 WHEN pm25 <= 55 THEN 3 WHEN pm25 <= 150 THEN 4
              WHEN pm25 <= 250 THEN 5 ELSE 6 END AS BIGINT) AS risk_score
FROM pairs WHERE d <= 25000 GROUP BY lat_e2, lon_e2
