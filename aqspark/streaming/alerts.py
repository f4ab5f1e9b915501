"""Alerts on readings above their WHO limit, as raw rows stream in.

The stream keeps two small facts of every reading: its first delivery above the
limit, and its latest delivery.  Both are a minimum or maximum, so the order of
arrival, the batches and repeated rows make no difference.  After each
micro-batch, the alerts that changed are appended to a log; what the log says
last of a reading is its alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aqspark import catalog
from aqspark.functions import measurement_id, utc_date, who_threshold
from aqspark.operators.staging import valid_readings
from aqspark.streaming.storage import batch_name, write_batch

ALERT_COLUMNS = ("measurement_id", "sensor_id", "parameter", "measured_at", "alerted_at", "alert_value", "withdrawn")
_LOG_SCHEMA = ("measurement_id string, sensor_id bigint, parameter string, measured_at timestamp, "
               "alerted_at timestamp, alert_value double, withdrawn boolean, event string, version bigint, "
               "batch string, measured_date date")


def alert_states(raw: DataFrame) -> DataFrame:
    """The alert of every reading that a valid delivery puts above its limit."""
    limit = who_threshold("parameter")
    rows = valid_readings(raw).where(F.col("parameter").isin(*catalog.WHO_THRESHOLDS))
    above = F.when(F.col("value") > limit, F.struct("ingested_at", (-F.col("value")).alias("negated")))
    return (rows.groupBy("sensor_id", "parameter", "measured_at")
            .agg(F.min(above).alias("first"), F.max(F.struct("ingested_at", "value")).alias("latest"))
            .where(F.col("first").isNotNull())
            .select(measurement_id("sensor_id", "measured_at", "parameter").alias("measurement_id"),
                    "sensor_id", "parameter", "measured_at", F.col("first.ingested_at").alias("alerted_at"),
                    (-F.col("first.negated")).alias("alert_value"),
                    (F.col("latest.value") <= limit).alias("withdrawn")))


def _latest(log: DataFrame) -> DataFrame:
    state = F.struct(*ALERT_COLUMNS[1:])
    return (log.groupBy("measurement_id").agg(F.max_by(state, "version").alias("alert"))
            .select("measurement_id", "alert.*"))


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LOG_SCHEMA).parquet(path)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts as they stand, withdrawn ones included."""
    return _latest(_read_log(spark, path)).select(*ALERT_COLUMNS)


def log_changes(states: DataFrame, batch_id: int, path: str) -> None:
    """Append the alerts of ``states`` that differ from the log.

    ``event`` is ``raised`` for a new alert or one that a further correction
    brings back, ``withdrawn`` for one that a correction clears, and
    ``revised`` if only its time or value changed.  A batch that is run again
    replaces its own part of the log.
    """
    spark = states.sparkSession
    states = states.withColumn("measured_date", utc_date("measured_at")).persist()
    try:
        dates = [r[0] for r in states.select("measured_date").distinct().collect()]
        earlier = _latest(_read_log(spark, path).where(F.col("measured_date").isin(dates)
                                                       & (F.col("batch") != batch_name(spark, batch_id))))
        was = F.struct("alerted_at", "alert_value", "withdrawn")
        both = states.join(earlier.select("measurement_id", was.alias("was")), "measurement_id", "left")
        event = (F.when(~F.col("withdrawn") & F.coalesce(F.col("was.withdrawn"), F.lit(True)), "raised")
                 .when(F.col("withdrawn") & ~F.coalesce(F.col("was.withdrawn"), F.lit(False)), "withdrawn")
                 .otherwise("revised"))
        changed = both.where(~was.eqNullSafe(F.col("was"))).select(
            *ALERT_COLUMNS, event.alias("event"), F.lit(batch_id).cast("bigint").alias("version"), "measured_date")
        write_batch(changed.sortWithinPartitions("measured_date"), path, batch_id)
    finally:
        states.unpersist()


def start_alerts(raw_stream: DataFrame, path: str, checkpoint: str,
                 processing_time: str | None = None) -> StreamingQuery:
    """Keep the alert log at ``path`` current after every micro-batch.

    ``processing_time=None`` drains what has landed and stops.  The checkpoint
    holds the readings' state, so a restart raises no alert twice.
    """
    spark = raw_stream.sparkSession
    spark.createDataFrame([], _LOG_SCHEMA).drop("batch").write.mode("ignore").parquet(f"{path}/batch=none")
    writer = (alert_states(raw_stream).writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: log_changes(df, batch_id, path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
