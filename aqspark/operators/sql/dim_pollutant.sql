SELECT * FROM dim_pollutant
