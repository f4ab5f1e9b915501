, parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM topic_messages
), decoded AS (
    SELECT topic, topic_partition, topic_offset, published_at, payload,
        coalesce(doc IS NULL OR json_type(doc) <> 'OBJECT'
            OR (json_extract_string(doc, '$."ingested_at"') IS NOT NULL AND TRY_CAST(json_extract_string(doc, '$."ingested_at"') AS TIMESTAMPTZ) IS NULL)
            OR (json_extract_string(doc, '$."location_id"') IS NOT NULL AND TRY_CAST(json_extract_string(doc, '$."location_id"') AS BIGINT) IS NULL)
            OR (json_extract_string(doc, '$."latitude"') IS NOT NULL AND TRY_CAST(json_extract_string(doc, '$."latitude"') AS DOUBLE) IS NULL)
            OR (json_extract_string(doc, '$."longitude"') IS NOT NULL AND TRY_CAST(json_extract_string(doc, '$."longitude"') AS DOUBLE) IS NULL)
            OR (json_extract_string(doc, '$."sensor_id"') IS NOT NULL AND TRY_CAST(json_extract_string(doc, '$."sensor_id"') AS BIGINT) IS NULL)
            OR (json_extract_string(doc, '$."value"') IS NOT NULL AND TRY_CAST(json_extract_string(doc, '$."value"') AS DOUBLE) IS NULL)
            OR (json_extract_string(doc, '$."measured_at"') IS NOT NULL AND TRY_CAST(json_extract_string(doc, '$."measured_at"') AS TIMESTAMPTZ) IS NULL), true) AS bad,
        TRY_CAST(json_extract_string(doc, '$."ingested_at"') AS TIMESTAMPTZ) AS ingested_at,
        json_extract_string(doc, '$."city"') AS city,
        json_extract_string(doc, '$."country_code"') AS country_code,
        TRY_CAST(json_extract_string(doc, '$."location_id"') AS BIGINT) AS location_id,
        json_extract_string(doc, '$."location_name"') AS location_name,
        TRY_CAST(json_extract_string(doc, '$."latitude"') AS DOUBLE) AS latitude,
        TRY_CAST(json_extract_string(doc, '$."longitude"') AS DOUBLE) AS longitude,
        TRY_CAST(json_extract_string(doc, '$."sensor_id"') AS BIGINT) AS sensor_id,
        json_extract_string(doc, '$."parameter"') AS parameter,
        TRY_CAST(json_extract_string(doc, '$."value"') AS DOUBLE) AS value,
        json_extract_string(doc, '$."unit"') AS unit,
        TRY_CAST(json_extract_string(doc, '$."measured_at"') AS TIMESTAMPTZ) AS measured_at
    FROM parsed WHERE payload IS NOT NULL
)
SELECT topic, topic_partition, topic_offset, bad,
    CASE WHEN bad THEN NULL ELSE ingested_at END AS ingested_at, CASE WHEN bad THEN NULL ELSE city END AS city, CASE WHEN bad THEN NULL ELSE country_code END AS country_code, CASE WHEN bad THEN NULL ELSE location_id END AS location_id, CASE WHEN bad THEN NULL ELSE location_name END AS location_name, CASE WHEN bad THEN NULL ELSE latitude END AS latitude, CASE WHEN bad THEN NULL ELSE longitude END AS longitude, CASE WHEN bad THEN NULL ELSE sensor_id END AS sensor_id, CASE WHEN bad THEN NULL ELSE parameter END AS parameter, CASE WHEN bad THEN NULL ELSE value END AS value, CASE WHEN bad THEN NULL ELSE unit END AS unit, CASE WHEN bad THEN NULL ELSE measured_at END AS measured_at
FROM decoded
