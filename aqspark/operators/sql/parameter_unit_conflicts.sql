SELECT parameter, CAST(count(*) AS BIGINT) AS unit_count,
    list_sort(list(unit) FILTER (WHERE unit IS NOT NULL)) AS unit_list
FROM dim_pollutant GROUP BY parameter HAVING count(*) > 1
