"""Spark schemas at every boundary of the system."""

from __future__ import annotations

from pyspark.sql import types as T

#: The raw sink: one row per delivery of a reading.
RAW_SCHEMA = T.StructType([
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("measured_at", T.TimestampType()),
])
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

#: Landed topic records.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

_COORDS = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

#: Landed station listings.
LOCATION_PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("cycle_at", T.TimestampType()),
    T.StructField("page", T.LongType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("coordinates", _COORDS),
    ]))),
])

#: Landed sensor lists, one per station and cycle.
SENSOR_PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("cycle_at", T.TimestampType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("parameter", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("units", T.StringType()),
        ])),
    ]))),
])

#: Landed measurement pages, per sensor, cycle and page.
MEASUREMENT_PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("cycle_at", T.TimestampType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("page", T.LongType()),
    T.StructField("meta", T.StructType([T.StructField("found", T.StringType())])),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("value", T.DoubleType()),
        T.StructField("period", T.StructType([
            T.StructField("datetimeTo", T.StructType([
                T.StructField("utc", T.StringType()),
            ])),
        ])),
    ]))),
])

#: City centres the poller searches around.
CITY_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

#: Output columns of the staged readings, in order.
STAGING_COLUMNS = (
    "ingested_at", "measured_at", "measured_date", "measured_hour", "city",
    "country_code", "location_id", "location_name", "latitude", "longitude",
    "sensor_id", "parameter", "value", "unit", "measurement_id",
)

FACT_COLUMNS = (
    "measurement_id", "sensor_id", "location_id", "parameter", "measured_at",
    "measured_date", "measured_hour", "ingested_at", "city", "country_code",
    "location_name", "latitude", "longitude", "parameter_display_name",
    "parameter_category", "who_threshold", "is_pollutant", "value", "unit",
    "exceeds_who_threshold", "who_exceedance_ratio",
)

DAILY_COLUMNS = (
    "measured_date", "city", "country_code", "parameter",
    "parameter_display_name", "parameter_category", "who_threshold",
    "avg_value", "min_value", "max_value", "stddev_value", "avg_who_ratio",
    "hours_exceeding_who", "measurement_count", "risk_score", "risk_label",
)

MOVING_AVERAGE_COLUMNS = (
    "measured_date", "city", "country_code", "parameter", "avg_value",
    "risk_score", "risk_label", "moving_avg_7d", "moving_avg_3d",
    "day_over_day_change", "trend",
)

RANKING_COLUMNS = (
    "city", "country_code", "avg_pm25_30d", "max_pm25_30d", "min_pm25_30d",
    "avg_risk_score", "max_risk_score", "current_risk_label",
    "total_hours_exceeding_who", "days_with_data", "pollution_rank",
)
