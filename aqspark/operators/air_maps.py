"""Air quality in places and hours without a reading of their own."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqspark import catalog
from aqspark.functions import great_circle_m, risk_label, risk_score, round_half_up
from aqspark.operators.harvest import stations_within

#: Hours that a NowCast looks back on.
NOWCAST_HOURS = 12


def station_nowcast(stg: DataFrame) -> DataFrame:
    """The hourly PM2.5 NowCast of each station, with its risk band.

    The levels of the last twelve hours are averaged, each hour weighing less
    than the one after it; the more the levels differ, the less earlier hours
    weigh, down to half.  Two of the last three hours must have a level.  A level
    is handed to the twelve hours it counts for, so no series is held in a task.
    """
    levels = (stg.where((F.col("parameter") == catalog.PM25) & F.col("location_id").isNotNull())
              .groupBy("location_id", "measured_at").agg(F.avg("value").alias("level")))
    ahead = levels.select("location_id", "measured_at", "level",
                          F.explode(F.sequence(F.lit(0), F.lit(NOWCAST_HOURS - 1))).alias("age"))
    hours = (ahead.groupBy("location_id", (F.col("measured_at") + F.make_dt_interval(hours=F.col("age"))).alias("nowcast_at"))
             .agg(F.collect_list(F.struct("age", "level")).alias("past"), F.min("level").alias("low"),
                  F.max("level").alias("high"), F.count_if(F.col("age") < 3).alias("recent"))
             .where(F.col("recent") >= 2))
    weight = F.when(F.col("high") == 0, 1.0).otherwise(F.greatest(F.try_divide("low", "high"), F.lit(0.5)))

    def total(term):
        return F.aggregate(F.array_sort("past"), F.lit(0.0), lambda sum_, p: sum_ + term(p) * F.pow(F.col("weight"), p["age"]))

    cast = total(lambda p: p["level"]) / total(lambda p: F.lit(1.0))
    judged = round_half_up("nowcast", 8)
    return (hours.withColumn("weight", weight).withColumn("nowcast", cast)
            .select("location_id", "nowcast_at", "nowcast", F.size("past").cast("bigint").alias("hours"),
                    risk_score(judged).alias("risk_score"), risk_label(judged).alias("risk_label")))


def _grid_around(centres: DataFrame, radius_m: float) -> DataFrame:
    """Points at whole hundredths of a degree within the radius of a centre."""
    reach = radius_m / catalog.EARTH_RADIUS_M
    tall = math.degrees(reach)
    wide = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(reach)) / F.cos(F.radians("lat")))))

    def steps(middle, half):
        return F.explode(F.sequence(F.ceil((middle - half) * 100).cast("bigint"), F.floor((middle + half) * 100).cast("bigint")))

    rows = centres.select("lat", "lon", steps(F.col("lat"), F.lit(tall)).alias("lat_e2")) \
        .where(F.col("lat_e2").between(-9000, 9000))
    points = rows.select("lat", "lon", "lat_e2", steps(F.col("lon"), wide).alias("step"))
    near = great_circle_m(F.col("lat_e2") / 100, F.col("step") / 100, "lat", "lon") <= radius_m
    # The 180th meridian is written as 18000 only.
    return points.where(near).select("lat_e2", (F.pmod(F.col("step") + 17999, F.lit(36000)) - 17999).alias("lon_e2")).distinct()


def pm25_surface(stg: DataFrame, locations: DataFrame, centres: DataFrame, date: str | dt.date,
                 radius_m: float = catalog.STATION_RADIUS_M) -> DataFrame:
    """A day's PM2.5 on a fine grid around every city: the mean of the stations
    within the radius, weighted by the inverse square of their distance."""
    means = (stg.where((F.col("parameter") == catalog.PM25) & (F.col("measured_date") == F.lit(str(date)).cast("date")))
             .groupBy("location_id").agg(F.avg("value").alias("mean")))
    placed = locations.where(~F.isnan("latitude") & ~F.isnan("longitude")).join(means, "location_id").select(
        F.col("location_id").alias("city"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.lit(None).cast("string").alias("country"))
    grid = _grid_around(centres, radius_m).select(
        "lat_e2", "lon_e2", F.lit(0).alias("location_id"), (F.col("lat_e2") / 100).alias("latitude"),
        (F.col("lon_e2") / 100).alias("longitude"))
    pairs = stations_within(grid, placed.checkpoint(), radius_m, keep=("lat_e2", "lon_e2")) \
        .select("lat_e2", "lon_e2", "distance_m", F.col("city").alias("location_id")).join(means, "location_id")
    weight = 1 / F.pow(F.greatest("distance_m", F.lit(1.0)), 2)
    return (pairs.groupBy("lat_e2", "lon_e2")
            .agg((F.sum(F.col("mean") * weight) / F.sum(weight)).alias("pm25"), F.count("*").alias("stations"))
            .select("*", risk_score(round_half_up("pm25", 8)).alias("risk_score")))
