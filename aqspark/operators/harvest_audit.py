"""What the poller missed, and what it should fetch next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqspark import catalog
from aqspark.operators.harvest import allowed_sensors, cycle_stations, nearest_per_group, stations_within


def incomplete_fetches(sensors: DataFrame, measurement_pages: DataFrame) -> DataFrame:
    """Sensor requests with no landed page, or with fewer results than the
    source reported.

    A page that landed again counts once, with the most results it brought.
    The reported number is the highest of the request's pages; text that is not
    a plain number counts as 0.
    """
    request = ["cycle_at", "sensor_id"]
    found = F.col("meta.found")
    landed = (measurement_pages.groupBy(*request, "page")
              .agg(F.max(F.coalesce(F.when(F.col("results").isNotNull(), F.size("results")), F.lit(0))).alias("results"),
                   F.max(F.coalesce(F.when(found.rlike(r"\A[0-9]+\z"), found.try_cast("bigint")), F.lit(0))).alias("found"))
              .groupBy(*request).agg(F.count("*").alias("pages"), F.sum("results").alias("received"),
                                     F.max("found").alias("expected")))
    requests = allowed_sensors(sensors).where(F.col("sensor_id").isNotNull()).select(*request).distinct()
    return (requests.join(landed, request, "left")
            .where(F.col("pages").isNull() | (F.col("received") < F.col("expected")))
            .select(*request, F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                    F.coalesce("received", F.lit(0)).cast("bigint").alias("received"), "expected"))


def plan_harvest(listings: DataFrame, sensors: DataFrame, centres: DataFrame, raw: DataFrame,
                 radius_m: float = catalog.STATION_RADIUS_M, per_city: int = catalog.STATIONS_PER_CITY,
                 lookback_hours: int = catalog.LOOKBACK_HOURS) -> DataFrame:
    """The narrowest range of hours that each sensor's next request must cover.

    A cycle wants the whole hours of its lookback; those that the raw table
    received before it need no second fetch.  Sensors that lack nothing are
    left out.
    """
    pairs = stations_within(cycle_stations(listings), centres, radius_m, keep=("cycle_at",))
    stations = nearest_per_group(pairs, ["cycle_at", "city"], per_city).select("cycle_at", "location_id").distinct()
    wanted = (allowed_sensors(sensors).where(F.col("sensor_id").isNotNull())
              .join(stations, ["cycle_at", "location_id"]).select("cycle_at", "sensor_id").distinct())
    hour = 3_600_000_000
    last = F.floor(F.unix_micros("cycle_at") / hour).cast("bigint")
    first = F.ceil(F.unix_micros("cycle_at") / hour - lookback_hours).cast("bigint")
    hours = wanted.select("*", F.explode(F.sequence(first, last)).alias("hour"))
    received = (raw.where(F.col("sensor_id").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
                          & (F.unix_micros("measured_at") % hour == 0))
                .groupBy("sensor_id", F.floor(F.unix_micros("measured_at") / hour).cast("bigint").alias("hour"))
                .agg(F.min("ingested_at").alias("received_at")))
    missing = (hours.join(received, ["sensor_id", "hour"], "left")
               .where(F.coalesce(F.col("received_at") >= F.col("cycle_at"), F.lit(True))))
    instant = lambda c: F.timestamp_micros(c * hour)
    return (missing.groupBy("cycle_at", "sensor_id")
            .agg(instant(F.min("hour")).alias("fetch_from"), instant(F.max("hour")).alias("fetch_to"),
                 F.count("*").alias("missing_hours")))
