SELECT s.location_id, CAST(count(*) AS BIGINT) AS attribute_sets,
    CAST(count(DISTINCT s.location_name) AS BIGINT) AS names, CAST(count(DISTINCT s.city) AS BIGINT) AS cities,
    any_value(d.location_name) AS chosen_name
FROM (SELECT DISTINCT location_id, location_name, city, country_code, latitude, longitude FROM stg WHERE location_id IS NOT NULL) s
JOIN dim_location d ON s.location_id = d.location_id
GROUP BY s.location_id HAVING count(*) > 1
