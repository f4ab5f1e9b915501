"""Builders for small raw tables used by the tests."""

import datetime as dt

from aqspark.schemas import RAW_SCHEMA

UTC = dt.timezone.utc


def ts(day: int, hour: int, minute: int = 0, month: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute, tzinfo=UTC)


def raw_row(sensor_id=1, parameter="pm25", value=10.0, measured_at=None, ingested_at=None,
            city="A", country_code="AA", location_id=7, location_name="North",
            latitude=10.5, longitude=-20.25, unit="µg/m³"):
    return (ingested_at or ts(1, 11), city, country_code, location_id, location_name,
            latitude, longitude, sensor_id, parameter, value, unit,
            measured_at if measured_at is not None else ts(1, 10))


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
