"""A consumer stream fed batch by batch with replays, a correction, bad
records, a restart, a late reading and a new field."""

import datetime as dt
from pathlib import Path
from pyspark.sql import functions as F
from aqspark.sources import pages
from aqspark.streaming.harvest import publish_open_cycles, start_harvest
from aqspark.sources.tables import read_table

PUBLISHED = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def test_poller_custom_publisher(spark, sf0001, tmp_path):
    landing = {"locations": f"{sf0001}/location_pages.parquet",
               "sensors": f"{sf0001}/sensor_pages.parquet",
               "measurements": f"{sf0001}/measurement_pages.parquet"}
    sent = str(tmp_path / "sent")

    def publish(msgs, batch_id):
        msgs.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(sent)

    start_harvest(spark, landing, read_table(spark, sf0001, "city_centres"),
                  str(tmp_path / "work"), processing_time=None, publish=publish).awaitTermination()
    assert spark.read.parquet(sent).count() > 0
