"""Versions of a station's name and position, with the time each held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("location_name", "latitude", "longitude")


def station_history(raw: DataFrame) -> DataFrame:
    """One row per version of a station.

    What a poll cycle says of a station is the smallest value it delivers for
    each attribute; where it says nothing, the last value known holds.  A
    version lasts from its first cycle to the first of the next version, and a
    name or position that returns later begins a new one.  Repeated rows change
    nothing; rows without a station are left out.
    """
    def known(name):
        return F.min(F.col(name) if name == "location_name" else F.when(~F.isnan(name), F.col(name))).alias(name)

    cycles = (raw.where(F.col("location_id").isNotNull() & F.col("ingested_at").isNotNull())
              .groupBy("location_id", "ingested_at").agg(*map(known, ATTRIBUTES)))
    station = Window.partitionBy("location_id").orderBy("ingested_at")
    held = cycles.select("location_id", "ingested_at", *(F.last(a, ignorenulls=True).over(station).alias(a)
                                                         for a in ATTRIBUTES))
    now = F.struct(*ATTRIBUTES)
    versions = (held.withColumn("before", F.lag(now).over(station))
                .where(~F.col("before").eqNullSafe(now)))
    following = F.lead("ingested_at").over(station)
    return versions.select("location_id", F.col("ingested_at").alias("valid_from"), following.alias("valid_to"),
                           following.isNull().alias("is_current"), *ATTRIBUTES)
