"""Staging: type, normalise, filter and deduplicate raw deliveries.

A reading (sensor, measuring hour, parameter) is delivered many times: every
poll cycle re-sends the last 20 hours, and corrections arrive later.  The
staged table keeps the latest valid delivery of each reading.

Re-sent rows mostly differ in nothing but their time of delivery.  They are
merged first, in a hashed aggregate: a task that reads millions of deliveries
then holds its readings, not every delivery.

Deduplication is a top-1-per-key window over what is left.  Spark plans a
partial top-1 (``WindowGroupLimit``) inside each task before the shuffle, so
the single group of readings without a parameter still moves only one row per
task.  The MD5 key is computed after
deduplication, on the survivors only; grouping on (sensor, instant,
parameter) forms exactly the same groups because the key text is an
injective encoding of that triple.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqspark import catalog
from aqspark.functions import (
    measurement_id,
    normalize_code,
    utc_date,
    utc_hour,
)
from aqspark.schemas import STAGING_COLUMNS

#: Columns carried through deduplication, besides the reading's identity.
_PAYLOAD = ("ingested_at", "city", "country_code", "location_id", "location_name",
            "latitude", "longitude", "sensor_id", "parameter", "value", "unit",
            "measured_at")


def typed_readings(raw: DataFrame) -> DataFrame:
    """Cast the raw columns to their types and normalise parameter and unit."""
    return raw.select(
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
        F.col("city").cast("string").alias("city"),
        F.col("country_code").cast("string").alias("country_code"),
        F.col("location_id").cast("bigint").alias("location_id"),
        F.col("location_name").cast("string").alias("location_name"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("sensor_id").cast("bigint").alias("sensor_id"),
        normalize_code(F.col("parameter").cast("string")).alias("parameter"),
        F.col("value").cast("double").alias("value"),
        normalize_code(F.col("unit").cast("string")).alias("unit"),
        F.col("measured_at").cast("timestamp").alias("measured_at"),
    )


def valid_condition(min_value: float | None = 0.0) -> Column:
    """The staging filter: a real value (not NULL or NaN) of at least
    ``min_value`` (no lower bound if None), a measuring time and a sensor."""
    cond = F.col("value").isNotNull() & ~F.isnan("value")
    if min_value is not None:
        cond = cond & (F.col("value") >= F.lit(float(min_value)))
    return cond & F.col("measured_at").isNotNull() & F.col("sensor_id").isNotNull()


def valid_readings(raw: DataFrame, min_value: float | None = 0.0) -> DataFrame:
    """Typed, normalised raw rows that pass the staging filter."""
    return typed_readings(raw).where(valid_condition(min_value))


def reading_key_columns() -> list[Column]:
    """Group key equivalent to the MD5 reading id.

    Rows without a parameter have a NULL id and all fall into one group, so
    their sensor and instant are blanked out of the key.
    """
    has_key = F.col("parameter").isNotNull()
    return [
        F.when(has_key, F.col("sensor_id")).alias("k_sensor"),
        F.when(has_key, F.col("measured_at")).alias("k_time"),
        F.col("parameter").alias("k_parameter"),
    ]


def winner_order() -> Column:
    """A struct whose minimum is the delivery that wins a reading.

    Latest ingested_at, then larger value, then smaller city (code-point
    order), then a known station; the remaining columns only make ties
    deterministic.
    """
    tie_break = []
    for c in _PAYLOAD:
        tie_break += [F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"p_{c}")]
    return F.struct(
        (-F.unix_micros("ingested_at")).alias("o_ingested"),
        (-F.col("value")).alias("o_value"),
        F.col("city").isNull().alias("o_no_city"),
        F.col("city").alias("o_city"),
        F.col("location_id").isNull().alias("o_no_station"),
        *tie_break,
    )


def winner_columns(winner: str = "w") -> list[Column]:
    """Unpack the payload of a ``winner_order`` struct."""
    return [F.col(f"{winner}.p_{c}").alias(c) for c in _PAYLOAD]


def winner_sort() -> list[Column]:
    """Sort order whose first row per reading is the winning delivery (the
    same order as ``winner_order``)."""
    order = [F.col("ingested_at").desc(), F.col("value").desc(), F.col("city").asc_nulls_last(),
             F.col("location_id").isNull().asc()]
    return order + [F.col(c).asc_nulls_last() for c in _PAYLOAD]


def merge_resent(valid: DataFrame, *figures: Column) -> DataFrame:
    """One row for all deliveries that are equal but for ``ingested_at``, with
    the latest one's and with ``figures`` over them.

    Of such deliveries only the latest can win a reading.  All figures must be
    of fixed size (no text or structs), or Spark sorts the deliveries instead of
    hashing them.
    """
    return (valid.groupBy(*[c for c in _PAYLOAD if c != "ingested_at"])
            .agg(F.max("ingested_at").alias("ingested_at"), *figures))


def latest_per_reading(valid: DataFrame) -> DataFrame:
    """Keep the winning delivery of each reading (raw column layout)."""
    keyed = merge_resent(valid).select(*_PAYLOAD, *reading_key_columns())
    by_reading = Window.partitionBy("k_sensor", "k_time", "k_parameter").orderBy(*winner_sort())
    return (keyed.withColumn("_rank", F.row_number().over(by_reading))
            .where(F.col("_rank") == 1)
            .select(*_PAYLOAD))


def with_reading_columns(df: DataFrame) -> DataFrame:
    """Add measured_date, measured_hour and measurement_id; staging order."""
    return df.select(
        "ingested_at", "measured_at",
        utc_date("measured_at").alias("measured_date"),
        utc_hour("measured_at").alias("measured_hour"),
        "city", "country_code", "location_id", "location_name", "latitude",
        "longitude", "sensor_id", "parameter", "value", "unit",
        measurement_id("sensor_id", "measured_at", "parameter").alias("measurement_id"),
    )


def stg_measurements(raw: DataFrame, min_value: float | None = 0.0) -> DataFrame:
    """The staged readings: latest valid delivery of each reading.

    ``min_value=None`` keeps negative values (NULL and NaN are still dropped).
    """
    return with_reading_columns(latest_per_reading(valid_readings(raw, min_value)))


def stg_with_frost(raw: DataFrame, coldest: float = -90.0) -> DataFrame:
    """Staged readings whose temperatures may be below zero."""
    least = F.when(F.col("parameter") == catalog.TEMPERATURE, coldest).otherwise(0.0)
    return with_reading_columns(latest_per_reading(valid_readings(raw, None).where(F.col("value") >= least)))


def merge_latest(existing: DataFrame, incoming_valid: DataFrame) -> DataFrame:
    """Upsert: combine staged rows with newly arrived valid rows.

    Picking the latest delivery is associative, so merging the current
    winners with new deliveries gives the same table as restaging all rows.
    """
    cols = list(_PAYLOAD)
    both = existing.select(*cols).unionByName(incoming_valid.select(*cols))
    return with_reading_columns(latest_per_reading(both))




def staging_order(df: DataFrame) -> DataFrame:
    """Select the staging columns in their published order."""
    return df.select(*STAGING_COLUMNS)
