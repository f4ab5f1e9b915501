"""Landed API pages: one row per listed station, sensor or reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqspark.functions import parse_instant


def _elements(pages: DataFrame, *keep: str) -> DataFrame:
    # explode drops NULL and empty arrays; NULL elements are dropped too.
    return (pages.select(*keep, F.explode("results").alias("r"))
            .where(F.col("r").isNotNull()))


def location_results(pages: DataFrame) -> DataFrame:
    """Station listings flattened to one row per listed station."""
    return _elements(pages, "fetch_id", "cycle_at", "page").select(
        "fetch_id", "cycle_at", "page",
        F.col("r.id").alias("location_id"),
        F.col("r.name").alias("name"),
        F.col("r.coordinates.latitude").alias("latitude"),
        F.col("r.coordinates.longitude").alias("longitude"),
    )


def sensor_results(pages: DataFrame) -> DataFrame:
    """Sensor lists flattened to one row per station sensor (names as landed)."""
    return _elements(pages, "fetch_id", "cycle_at", "location_id").select(
        "fetch_id", "cycle_at", "location_id",
        F.col("r.id").alias("sensor_id"),
        F.col("r.parameter.name").alias("parameter_name"),
        F.col("r.parameter.units").alias("units"),
    )


def measurement_results(pages: DataFrame) -> DataFrame:
    """Measurement pages flattened to one row per reading result."""
    utc = F.col("r.period.datetimeTo.utc")
    return _elements(pages, "fetch_id", "cycle_at", "sensor_id", "page", "meta").select(
        "fetch_id", "cycle_at", "sensor_id", "page",
        F.col("meta.found").cast("string").alias("found"),
        F.col("r.value").alias("value"),
        utc.alias("measured_utc"),
        parse_instant(utc).alias("measured_at"),
    )
