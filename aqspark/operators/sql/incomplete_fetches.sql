, requests AS (
    SELECT DISTINCT cycle_at, r.id AS sensor_id FROM sensor_pages, unnest(results) AS t(r)
    WHERE r.id IS NOT NULL AND r.parameter.name IN ('pm25', 'pm10', 'pm1', 'pm4', 'no2', 'no', 'nox', 'o3', 'so2',
                                                    'co', 'co2', 'bc', 'temperature', 'humidity')
), landed AS (
    SELECT cycle_at, sensor_id, page, max(coalesce(len(results), 0)) AS n,
        max(CASE WHEN regexp_full_match(meta.found, '[0-9]+') THEN CAST(meta.found AS BIGINT) ELSE 0 END) AS found
    FROM measurement_pages GROUP BY ALL
), counted AS (
    SELECT cycle_at, sensor_id, count(*) AS pages, CAST(sum(n) AS BIGINT) AS received, max(found) AS expected
    FROM landed GROUP BY ALL
)
SELECT cycle_at, sensor_id, coalesce(pages, 0) AS pages, coalesce(received, 0) AS received, expected
FROM requests LEFT JOIN counted USING (cycle_at, sensor_id) WHERE pages IS NULL OR received < expected
