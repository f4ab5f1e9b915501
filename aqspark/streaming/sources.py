"""Streaming reads of landed tables and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aqspark.schemas import MESSAGE_SCHEMA
from aqspark.sources.messages import from_kafka


def landed_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed Parquet table, a folder of files or one file, in
    arrival order, from the first file on."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a single file only by a pattern, so the last character
    # becomes a class of its own; a folder of that name matches as well.
    path = path.rstrip("/")
    return reader.load(f"{path[:-1]}[{path[-1]}]")


def kafka_messages(spark: SparkSession, servers: str, topics: str,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to topics from the earliest offset, as landed messages."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return from_kafka(reader.load())


def read_messages(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                  options: dict[str, str] | None = None,
                  max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the message topic from its earliest position.

    ``fmt="kafka"`` reads a broker (``options`` carries
    ``kafka.bootstrap.servers`` and ``subscribe``); any other format streams
    landed message files under ``path``.  ``max_per_trigger`` caps one
    micro-batch (offsets for Kafka, files otherwise).
    """
    if fmt == "kafka":
        opts = dict(options or {})
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**opts)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return from_kafka(reader.load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt).options(**(options or {}))
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.load(path)
