SELECT measurement_id, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM valid_raw WHERE measurement_id IS NOT NULL GROUP BY measurement_id
