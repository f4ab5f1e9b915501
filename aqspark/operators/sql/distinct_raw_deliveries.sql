SELECT DISTINCT * FROM air_readings
