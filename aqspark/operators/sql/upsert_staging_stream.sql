SELECT * FROM stg WHERE measurement_id IS NOT NULL
