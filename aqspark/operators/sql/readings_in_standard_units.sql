, standard AS (
    SELECT *, CASE WHEN unit IN (chr(181) || 'g/m³', chr(956) || 'g/m³') THEN value
                   WHEN unit = 'ppb' THEN value * molar_mass / 24.45
                   WHEN unit = 'ppm' THEN 1000 * value * molar_mass / 24.45 END AS value_ugm3
    FROM stg LEFT JOIN (VALUES ('no2', 46.0055), ('nox', 46.0055), ('no', 30.006), ('o3', 47.998),
                               ('so2', 64.066), ('co', 28.010), ('co2', 44.010)) AS gas(parameter, molar_mass)
    USING (parameter)
)
SELECT measurement_id, location_id, sensor_id, parameter, measured_at, value, unit,
    CAST(value_ugm3 AS DOUBLE) AS value_ugm3,
    coalesce(value_ugm3 > CASE parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25
                                         WHEN 'o3' THEN 60 WHEN 'so2' THEN 40 END, false) AS exceeds_who_threshold
FROM standard
