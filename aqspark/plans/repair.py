"""Repair of the raw table after an outage of its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqspark.functions import normalize_code
from aqspark.operators.sizing import materialize
from aqspark.operators.staging import valid_condition, valid_readings
from aqspark.schemas import RAW_COLUMNS, RAW_SCHEMA
from aqspark.sources.messages import decode_messages, good_readings

_READING = ["sensor_id", "measured_at", "code"]


def lost_readings(msgs: DataFrame, raw: DataFrame) -> DataFrame:
    """Valid deliveries in the topic of readings that the raw table has no
    valid delivery of, as raw rows without exact repeats.

    A reading is a sensor, an instant and a normalised parameter.  Of the raw
    table, only its distinct readings are shuffled.
    """
    received = (valid_readings(raw).where(F.col("parameter").isNotNull())
                .select("sensor_id", "measured_at", F.col("parameter").alias("code")).distinct())
    sent = good_readings(decode_messages(msgs)).withColumn("code", normalize_code("parameter"))
    return (sent.where(valid_condition() & F.col("code").isNotNull())
            .join(received, _READING, "left_anti").select(*RAW_COLUMNS).distinct())


def recover_lost_readings(spark: SparkSession, msgs: DataFrame, table_path: str) -> DataFrame:
    """Append the lost readings to the stored raw table; returns the new rows.

    A second run finds nothing to append.
    """
    raw = spark.read.schema(RAW_SCHEMA).parquet(table_path)
    lost = materialize(lost_readings(msgs, raw))
    if not lost.isEmpty():
        lost.write.mode("append").parquet(table_path)
    return lost
