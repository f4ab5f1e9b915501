SELECT ingested_at, city, CAST(count(*) AS BIGINT) AS rows FROM air_readings GROUP BY ingested_at, city
UNION ALL
SELECT ingested_at, NULL, CAST(count(*) AS BIGINT) FROM air_readings GROUP BY ingested_at
