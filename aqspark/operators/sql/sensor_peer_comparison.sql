, standard AS (
    SELECT s.sensor_id, s.parameter, s.measured_at, l.city,
        CASE WHEN unit IN (chr(181) || 'g/m³', chr(956) || 'g/m³') THEN value
             WHEN unit = 'ppb' THEN value * molar_mass / 24.45
             WHEN unit = 'ppm' THEN 1000 * value * molar_mass / 24.45 END AS v
    FROM stg s JOIN dim_location l USING (location_id)
    LEFT JOIN (VALUES ('no2', 46.0055), ('nox', 46.0055), ('no', 30.006), ('o3', 47.998),
                      ('so2', 64.066), ('co', 28.010), ('co2', 44.010)) AS gas(parameter, molar_mass)
    ON s.parameter = gas.parameter
), hours AS (
    SELECT a.sensor_id, a.parameter, a.measured_at, any_value(a.v) AS v, avg(b.v) AS peers
    FROM standard a JOIN standard b
    ON a.city = b.city AND a.parameter = b.parameter AND a.measured_at = b.measured_at AND a.sensor_id <> b.sensor_id
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL
    GROUP BY ALL
)
SELECT sensor_id, parameter, count(*) AS hours, avg(v) AS mean_value, avg(peers) AS mean_peers,
    avg(v) / nullif(avg(peers), 0) AS ratio
FROM hours GROUP BY sensor_id, parameter
