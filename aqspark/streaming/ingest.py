"""Consumer: topic messages into the append-only raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aqspark.schemas import RAW_COLUMNS, RAW_SCHEMA
from aqspark.sources import messages
from aqspark.streaming.storage import read_if_exists, write_batch


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows to append, bad records to quarantine) of a message batch.

    Tombstones are skipped; good rows with a NULL value are dropped.
    """
    bad, cols = messages.decoded_columns(F.col("payload"))
    decoded = messages.skip_tombstones(batch).select(
        "topic", "topic_partition", "topic_offset", "published_at", "payload",
        bad.alias("bad"), *cols)
    good = decoded.where(~F.col("bad") & F.col("value").isNotNull()).select(*RAW_COLUMNS)
    quarantined = decoded.where(F.col("bad")).select(
        "topic", "topic_partition", "topic_offset", "published_at", "payload")
    return good, quarantined


def ingest_batch(batch: DataFrame, batch_id: int, raw_root: str, quarantine_root: str,
                 on_appended=None) -> None:
    """Append a micro-batch's good rows and quarantine its bad records.

    Empty outputs write nothing.  ``on_appended(rows, batch_id)`` lets a
    caller update derived tables from the rows just appended.
    """
    batch = batch.persist()
    try:
        good, quarantined = split_batch(batch)
        if not good.isEmpty():
            write_batch(good, raw_root, batch_id)
            if on_appended is not None:
                on_appended(good, batch_id)
        if not quarantined.isEmpty():
            write_batch(quarantined, quarantine_root, batch_id)
    finally:
        batch.unpersist()


def start_ingest(msgs: DataFrame, raw_root: str, quarantine_root: str, checkpoint: str,
                 processing_time: str | None = None, on_appended=None,
                 query_name: str | None = None) -> StreamingQuery:
    """Start the consumer stream.

    ``processing_time=None`` drains everything available and stops (a
    bounded run, final partial batch included); otherwise the stream keeps
    running on that trigger.  The checkpoint records consumed offsets, so a
    restart resumes where the last committed batch ended.  The raw table is
    created if there is none, so it can be read before the first good row.
    """
    spark = msgs.sparkSession
    if read_if_exists(spark, raw_root) is None:
        spark.createDataFrame([], RAW_SCHEMA).write.mode("ignore").parquet(f"{raw_root}/batch=none")
    writer = (msgs.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, raw_root, quarantine_root, on_appended))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    return writer.start()


def read_raw_table(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw table written by the consumer, without its batch column."""
    return spark.read.parquet(raw_root).select(*RAW_COLUMNS)


def quarantine_counts(msgs: DataFrame) -> DataFrame:
    """Streaming aggregate: tombstones, bad and good records and the highest
    offset per topic partition.  State is one row per partition."""
    cls = messages.message_class(F.col("payload"))
    return (msgs.select("topic", "topic_partition", "topic_offset", cls.alias("cls"))
            .groupBy("topic", "topic_partition")
            .agg(F.sum(F.when(F.col("cls") == "tombstone", 1).otherwise(0)).cast("bigint").alias("tombstones"),
                 F.sum(F.when(F.col("cls") == "bad", 1).otherwise(0)).cast("bigint").alias("bad"),
                 F.sum(F.when(F.col("cls") == "good", 1).otherwise(0)).cast("bigint").alias("good"),
                 F.max("topic_offset").alias("max_offset")))


def start_quarantine_counts(msgs: DataFrame, table_path: str, checkpoint: str,
                            processing_time: str | None = None) -> StreamingQuery:
    """Keep the running counts table current after every micro-batch."""
    def replace(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(table_path)

    writer = (quarantine_counts(msgs).writeStream.outputMode("complete")
              .foreachBatch(replace).option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    return writer.start()
