"""The poller as a continuous job over the three landing folders.

One stream reads station listings, sensor lists and measurement pages, so no
page is passed over while another kind is still to come.  Each micro-batch adds
its pages to working copies.  Which stations count depends on all listings of a
cycle, so a cycle is published only once it is complete: when every kind of page
has reached a cycle that began ``settle`` later.  ``publish_open_cycles``
publishes the cycles that are still open, for when the poller has stopped.

A replayed batch writes its own folders again, and records published before are
left out, so nothing is published twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aqspark.functions import utc_date
from aqspark.operators import harvest
from aqspark.schemas import LOCATION_PAGE_SCHEMA, MEASUREMENT_PAGE_SCHEMA, SENSOR_PAGE_SCHEMA
from aqspark.sources import messages, pages
from aqspark.streaming.sources import landed_stream
from aqspark.streaming.storage import batch_name, read_if_exists, write_batch, write_named

POLL_INTERVAL = "15 minutes"
#: How long the pages of a cycle may keep landing.
SETTLE = dt.timedelta(hours=1)
PAGE_SCHEMAS = {"locations": LOCATION_PAGE_SCHEMA, "sensors": SENSOR_PAGE_SCHEMA,
                "measurements": MEASUREMENT_PAGE_SCHEMA}


def _stored_pages(spark: SparkSession, work_root: str, kind: str) -> DataFrame:
    schema = PAGE_SCHEMAS[kind]
    stored = read_if_exists(spark, f"{work_root}/{kind}")
    if stored is None or "cycle_date" not in stored.columns:
        return spark.createDataFrame([], schema).withColumn("cycle_date", utc_date("cycle_at"))
    return stored.select(*schema.fieldNames(), "cycle_date")


def _complete_until(spark: SparkSession, work_root: str, settle: dt.timedelta, without: str | None = None):
    """The latest complete cycle, or None if there is none, by what the batches
    (but for ``without``) have seen."""
    seen = read_if_exists(spark, f"{work_root}/seen")
    if seen is None:
        return None
    row = seen.where(~F.col("batch").eqNullSafe(F.lit(without))).agg(*(F.max(k).alias(k) for k in PAGE_SCHEMAS)).first()
    newest = tuple(row)
    return None if None in newest else min(newest) - settle


def _since(instant: dt.datetime | None) -> Column:
    """Dates from that of ``instant`` on, in any time zone."""
    return F.lit(True) if instant is None else F.col("cycle_date") >= F.lit(instant.date() - dt.timedelta(days=1))


def _publish(spark: SparkSession, centres: DataFrame, work_root: str, name: str, wanted: Column, send) -> None:
    """Publish the records of the wanted cycles that are not published yet."""
    landed = {kind: _stored_pages(spark, work_root, kind).where(wanted) for kind in PAGE_SCHEMAS}
    rows = harvest.harvest_readings(
        pages.location_results(landed["locations"]), pages.sensor_results(landed["sensors"]),
        pages.measurement_results(landed["measurements"]), centres)
    published = read_if_exists(spark, f"{work_root}/published")
    if published is not None:
        earlier = published.withColumnsRenamed({"ingested_at": "cycle_at"}).withColumn("cycle_date", utc_date("cycle_at")) \
            .where(wanted & (F.col("batch") != name)).withColumnRenamed("cycle_at", "ingested_at")
        rows = rows.exceptAll(earlier.select(*rows.columns))
    rows = rows.checkpoint()
    write_named(rows, f"{work_root}/published", name)
    sent = f"{work_root}/sent/{name}"
    if read_if_exists(spark, sent) is None:
        send(messages.encode_messages(rows))
        spark.createDataFrame([(name,)], "batch string").write.mode("overwrite").parquet(sent)


def publish_open_cycles(spark: SparkSession, centres: DataFrame, work_root: str, topic_root: str | None = None,
                        settle: dt.timedelta = SETTLE, publish=None) -> None:
    """Publish the cycles that no later one has completed.

    For a stream that has stopped and whose pages have all landed; pages of
    these cycles that land afterwards may change which stations count.
    """
    name = f"rest-{uuid.uuid4().hex[:12]}"
    _publish(spark, centres, work_root, name, _since(_complete_until(spark, work_root, settle)),
             (lambda msgs: publish(msgs, name)) if publish else
             (lambda msgs: write_named(msgs, topic_root, name)))


def start_harvest(spark: SparkSession, landing: dict[str, str], centres: DataFrame,
                  work_root: str, topic_root: str | None = None,
                  processing_time: str | None = POLL_INTERVAL,
                  publish=None, settle: dt.timedelta = SETTLE,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the poller stream.

    ``landing`` maps ``locations``, ``sensors`` and ``measurements`` to their
    landing folders.  Each micro-batch's messages go to ``publish(messages,
    batch_id)`` when given (for example ``plans.sinks.publish_messages`` to a
    broker), otherwise into a folder of their own under ``topic_root``.  A batch
    that is run again is not sent again once ``publish`` has returned.
    ``processing_time=None`` drains what has landed and stops.
    """
    if publish is None:
        if topic_root is None:
            raise ValueError("give topic_root or publish")

        def publish(msgs: DataFrame, batch_id: int) -> None:
            write_batch(msgs, topic_root, batch_id)

    def emit(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, batch_id)
        for kind in PAGE_SCHEMAS:
            own = batch.where(F.col(kind).isNotNull()).select(f"{kind}.*")
            write_named(own.withColumn("cycle_date", utc_date("cycle_at")), f"{work_root}/{kind}", name, ["cycle_date"])
        write_named(batch.agg(*(F.max(f"{kind}.cycle_at").alias(kind) for kind in PAGE_SCHEMAS)),
                    f"{work_root}/seen", name)
        until = _complete_until(spark, work_root, settle)
        if until is None:
            return
        # Cycles that this batch completes, and earlier ones that it adds to.
        before = _complete_until(spark, work_root, settle, without=name)
        cycle_at = F.coalesce(*(F.col(f"{kind}.cycle_at") for kind in PAGE_SCHEMAS))
        dates = [r[0] for r in batch.select(utc_date(cycle_at)).distinct().collect()]
        wanted = F.col("cycle_date").isin(dates) | _since(before)
        _publish(spark, centres, work_root, name, wanted & (F.col("cycle_at") <= F.lit(until)),
                 lambda msgs: publish(msgs, batch_id))

    streams = [landed_stream(spark, landing[kind], schema, max_files_per_trigger).select(F.struct("*").alias(kind))
               for kind, schema in PAGE_SCHEMAS.items()]
    writer = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
              .writeStream.foreachBatch(emit).option("checkpointLocation", f"{work_root}/_checkpoint"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
